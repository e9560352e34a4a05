"""Removing customers from a partitioned table, with runs that stop at every step."""

from __future__ import annotations

import os

import pytest

from trailflow.operators import purge

DDL = "hit_id bigint, customer_id bigint, note string, ym string"
#: Made-up hits: month 01 keeps some, 02 keeps all, 03 keeps none; one row is repeated.
ROWS = [
    (1, 10, "a", "202601"),
    (2, 99, "b", "202601"),
    (3, 11, None, "202601"),
    (3, 11, None, "202601"),
    (4, 10, "c", "202602"),
    (5, 99, "d", "202603"),
    (6, None, "e", "202603"),
]
KEPT = [row for row in ROWS if row[1] in (10, 11)]
REPORT = [("202601", 1, 3, True), ("202602", 0, 1, False), ("202603", 2, 0, True)]


@pytest.fixture
def table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    spark.createDataFrame(ROWS, DDL).write.partitionBy("ym").parquet(path)
    return path


def run(spark, path, journal):
    keep = spark.createDataFrame([(10,), (11,), (12,)], "customer_id bigint")
    report = purge.keep_rows_of(spark, path, DDL, keep, "customer_id", "ym", journal)
    return sorted(tuple(row) for row in report.collect())


def rows_in(spark, path):
    return sorted((tuple(r) for r in spark.read.schema(DDL).parquet(path).collect()), key=repr)


def test_only_partitions_with_removed_rows_are_rewritten(spark, scratch_dir, table):
    untouched = sorted(os.listdir(f"{table}/ym=202602"))
    assert run(spark, table, f"{scratch_dir}/first") == REPORT
    assert rows_in(spark, table) == sorted(KEPT, key=repr)
    assert sorted(os.listdir(f"{table}/ym=202602")) == untouched
    files = {month: sorted(os.listdir(f"{table}/ym={month}")) for month in ("202601", "202602")}
    again = run(spark, table, f"{scratch_dir}/second")
    assert [row[1] for row in again if row[1]] == []
    assert files == {month: sorted(os.listdir(f"{table}/ym={month}")) for month in files}


@pytest.mark.parametrize("stop_at", range(5))
def test_stopped_run_is_finished_by_the_next(spark, scratch_dir, table, monkeypatch, stop_at):
    """Stops before the kept rows, the plan, either partition or the final mark are written."""
    journal = f"{scratch_dir}/journal"
    write, written = purge.write_parquet, []

    def write_or_stop(df, path, *options):
        if len(written) == stop_at:
            if path.startswith(table):
                # A partition that is being replaced may be left without its old and new rows.
                df.limit(0).write.mode("overwrite").parquet(path)
            raise RuntimeError("stopped")
        written.append(path)
        write(df, path, *options)

    with monkeypatch.context() as patched:
        patched.setattr(purge, "write_parquet", write_or_stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run(spark, table, journal)
    assert run(spark, table, journal) == REPORT
    assert rows_in(spark, table) == sorted(KEPT, key=repr)
