from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trailflow.operators import checks
from trailflow.operators import navigation as nav
from trailflow.plans.landing import read_hits_folder
from trailflow.sources import tables
from trailflow.streaming import hits as hit_streams


def test_catalog_sink_evolves_and_replaces(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = spark.createDataFrame([(1, "a", "202609"), (2, "b", "202610")], "id bigint, s string, ym string")
    tables.write_table(first, "sinktest", "t1", path)
    more = spark.createDataFrame([(3, "c", 1.5, "202610")], "id bigint, s string, x double, ym string")
    tables.write_table(more, "sinktest", "t1", path)
    got = sorted(tuple(r) for r in spark.table("sinktest.t1").select("id", "s", "x", "ym").collect())
    assert got == [(1, "a", None, "202609"), (2, "b", None, "202610"), (3, "c", 1.5, "202610")]
    wrong = spark.createDataFrame([(4, 7, "202611")], "id bigint, s bigint, ym string")
    with pytest.raises(ValueError):
        tables.write_table(wrong, "sinktest", "t1", path)
    assert spark.table("sinktest.t1").count() == 3
    again = spark.createDataFrame([(9, "z", None, "202610")], "id bigint, s string, x double, ym string")
    tables.write_table(again, "sinktest", "t1", path, mode="replace")
    got = sorted(tuple(r) for r in spark.table("sinktest.t1").select("id", "ym").collect())
    assert got == [(1, "202609"), (9, "202610")]


def test_parquet_sink_modes_keep_month_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "hits")
    rows = spark.createDataFrame([(1, "202609"), (2, "202610")], "hit_id bigint, ym string")
    tables.write_parquet(rows, path)
    tables.write_parquet(rows, path, mode="append")
    assert spark.read.parquet(path).count() == 4
    tables.write_parquet(rows, path, mode="overwrite")
    back = spark.read.schema("hit_id bigint, ym string").parquet(path)
    assert back.count() == 2 and dict(back.dtypes)["ym"] == "string"
    assert {d for d in os.listdir(path) if d.startswith("ym=")} == {"ym=202609", "ym=202610"}
    files = [f for f in os.listdir(os.path.join(path, "ym=202609")) if f.endswith(".parquet")]
    assert files and all(".snappy." in f for f in files)


def test_partition_scan_reads_only_matching_folders(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "hits")
    tables.write_parquet(tables.read_raw(spark, sf001, "nav_hits"), path, ("ym",), "overwrite")
    ddl = "hit_id bigint, customer_id bigint, session string, hitnumber bigint, hitsnumber bigint, screen_name string, jornada string, hit_ts timestamp_ntz, loaded_at timestamp_ntz, ym string, device string, attrs string"
    tables.register_table(spark, "scantest", "hits", path, ddl, ("ym",))
    scan = tables.read_partitions(spark, "scantest", "hits", "ym", [202610])
    assert scan.inputFiles() and all("ym=202610" in f for f in scan.inputFiles())
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert scan.count() == read_hits_folder(spark, path).where("ym = '202610'").count()
    assert tables.read_partitions(spark, "scantest", "hits", "ym", ["209901"]).count() == 0
    report = {r.value: r.present for r in checks.check_partitions(spark, "scantest.hits", "ym", ["202610", 202609, "209901"]).collect()}
    assert report == {"202610": True, "202609": True, "209901": False}
    assert checks.check_partitions(spark, "scantest.hits", "ym").first().present
    assert not checks.check_partitions(spark, "scantest.hits", "session").first().present


def test_empty_registered_partition_is_absent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    df = spark.createDataFrame([(1, "a")], "id bigint, k string")
    tables.write_parquet(df, path, ("k",), "overwrite")
    tables.register_table(spark, "emptytest", "t", path, "id bigint, k string", ("k",))
    spark.sql("ALTER TABLE emptytest.t ADD PARTITION (k='b')")
    report = {r.value: r.present for r in checks.check_partitions(spark, "emptytest.t", "k", ["a", "b"]).collect()}
    assert report == {"a": True, "b": False}


def test_landing_reruns_add_nothing(spark, sf001, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    target = os.path.join(scratch_dir, "target")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    raw = tables.read_raw(spark, sf001, "nav_hits")
    raw.where("ym = '202609'").write.parquet(os.path.join(source, "a"))
    first = hit_streams.land_hits(spark, source + "/*", target, checkpoint).count()
    assert hit_streams.land_hits(spark, source + "/*", target, checkpoint).count() == first
    raw.where("ym <> '202609'").write.parquet(os.path.join(source, "b"))
    assert hit_streams.land_hits(spark, source + "/*", target, checkpoint).count() == raw.count()


def _brute_paths(hits, target, max_hops):
    out = []
    sessions = {}
    seen = set()
    for hid, cust, sess, num, screen in hits:
        if hid in seen or sess is None or num is None or num < 1:
            continue
        seen.add(hid)
        sessions.setdefault((cust, sess), []).append((num, hid, screen))
    for key, rows in sessions.items():
        rows.sort()
        for r in range(2, min(len(rows), max_hops + 1) + 1):
            prefix = rows[:r]
            if prefix[-1][2] != target:
                continue
            if any(prefix[j][0] != j + 1 for j in range(r - 1)):
                continue
            if any(p[2] is None for p in prefix):
                continue
            out.append((key[0], key[1], tuple(p[2] for p in prefix), r - 1))
    return sorted(out, key=repr)


hit_rows = st.lists(
    st.tuples(
        st.integers(1, 40),
        st.integers(1, 3),
        st.sampled_from(["s1", "s2", None]),
        st.one_of(st.none(), st.integers(-1, 8)),
        st.sampled_from(["A", "B", "T", None]),
    ),
    max_size=40,
)


@settings(max_examples=25, deadline=None)
@given(hit_rows)
def test_session_paths_equal_brute_force(spark, rows):
    # replayed hit ids carry identical values, as in the raw table
    by_id = {}
    for hid, cust, sess, num, screen in rows:
        by_id.setdefault(hid, (hid, cust, sess, num, screen))
    data = [by_id[r[0]] for r in rows]
    df = spark.createDataFrame(
        [(h, c, s, n, n, x) for h, c, s, n, x in data],
        "hit_id bigint, customer_id bigint, session string, hitnumber bigint, hitsnumber bigint, screen_name string",
    )
    got = sorted(((r.customer_id, r.session, tuple(r.path), r.path_length) for r in nav.session_paths(df, "T", 5).collect()), key=repr)
    assert got == _brute_paths(data, "T", 5)
