"""Jobs keep what they are given: new columns, earlier messages, odd payloads and bad bytes."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from trailflow.operators import archives
from trailflow.plans import landing, notify, tables
from trailflow.sources.messaging import folder_clients, publish


@pytest.fixture
def changed_hits(spark, sf001, scratch_dir):
    """A folder whose hit table lacks ``jornada`` and has a new column."""
    hits = spark.read.parquet(f"{sf001}/nav_hits.parquet").drop("jornada")
    hits.withColumn("extra_col", F.lit(1)).write.parquet(f"{scratch_dir}/nav_hits.parquet")
    return scratch_dir


def test_validation_looks_at_the_tables_own_columns(spark, changed_hits):
    found = {r.column: r.status for r in tables.validate_hit_columns(spark, changed_hits).collect()}
    assert found["jornada"] == "missing"
    assert found["extra_col"] == "extra"


def test_sinks_keep_new_columns(spark, changed_hits):
    for write in (landing.hits_to_new_catalog_table, landing.hits_to_new_parquet_folder):
        written = write(spark, changed_hits)
        assert written.where("extra_col = 1").count() == written.count() > 0


def test_a_later_run_adds_to_a_queue(spark, sf001, scratch_dir):
    for _ in range(2):
        clients = folder_clients(scratch_dir, replace_on_retry=True)
        report = notify.send_outbox_to_queue(spark, sf001, "q", clients)
    sent = report.where("status = 'sent'").count()
    received = spark.read.json(f"{scratch_dir}/q").groupBy("id").count()
    assert received.count() == sent
    assert received.where("count != 2").count() == 0


def test_a_failed_task_leaves_no_messages(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "m"), (2, None)], "msg_id bigint, message string").coalesce(1)
    with pytest.raises(Exception, match="must not be NULL"):
        publish(rows, folder_clients(scratch_dir), destination=None, fixed_destination="q")
    assert not glob.glob(os.path.join(scratch_dir, "q", "**"), include_hidden=True)[1:]


def test_clean_hits_have_the_raw_columns(spark, sf001, scratch_dir):
    bad = tables.split_hits(spark, sf001, f"{scratch_dir}/split")
    clean = tables.clean_hits(spark, f"{scratch_dir}/split")
    raw = spark.read.parquet(f"{sf001}/nav_hits.parquet")
    assert clean.columns == raw.columns
    assert clean.count() + bad.count() == raw.count()


def test_lines_with_invalid_bytes_are_quarantined(spark):
    # The member's second line is deliberately corrupted.
    member = b"a,b\n1,\xc3\xa9\n2,\xff\n3,x\n"
    rows = spark.createDataFrame([(1, member)], "k int, member binary")
    good, bad = archives.csv_lines(rows, ["k"], ["a", "b"])
    assert sorted((r.line_no, r.b) for r in good.collect()) == [(1, "é"), (3, "x")]
    assert [r.line_no for r in bad.collect()] == [2]


def test_broadcasts_are_bounded_in_rows_and_bytes(spark):
    from trailflow.runtime import broadcast_if_small

    rows = [(1, "x" * 1000, [("a" * 500, 1)], {"k": "v" * 500}, [1] * 100), (None,) * 5]
    schema = "id int, t string, l array<struct<s: string, n: int>>, m map<string, string>, a array<int>"
    df = spark.createDataFrame(rows, schema)

    def hinted(frame):
        return "broadcast" in frame._jdf.queryExecution().logical().toString().lower()

    assert hinted(broadcast_if_small(df))
    assert not hinted(broadcast_if_small(df, max_rows=1))
    assert not hinted(broadcast_if_small(df, max_bytes=2500))
    assert hinted(broadcast_if_small(df, max_bytes=4000))
    assert hinted(broadcast_if_small(df.limit(0)))
