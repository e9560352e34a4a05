"""Physical plan shapes the jobs rely on at scale."""

from __future__ import annotations

from trailflow.operators import navigation as nav
from trailflow.sources.tables import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_paths_use_windows_only_and_limit_before_the_shuffle(spark, sf001):
    plan = _plan(nav.session_paths(read_raw(spark, sf001, "nav_hits"), "Apply for Credit 3"))
    assert "Join" not in plan
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("FileScan parquet") == 1


def test_customer_transitions_shuffle_hits_once(spark, sf001):
    df = nav.customer_transitions(read_raw(spark, sf001, "nav_hits"))
    initial = _plan(df)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Block heads travel as partial aggregates; with no customer spanning two blocks the
    # stitching branch is dropped at run time, leaving one shuffle of the hits.
    assert "partial_min" in initial
    assert final.count("Exchange hashpartitioning(customer_id") == 1


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(nav.session_paths(read_raw(spark, sf001, "nav_hits"), "x"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "hit_ts" not in scan and "attrs" not in scan and "device" not in scan


def test_session_transitions_read_hits_as_often_as_customer_transitions(spark, sf001):
    hits = read_raw(spark, sf001, "nav_hits")
    customers, sessions = (_plan(f(hits)) for f in (nav.customer_transitions, nav.session_transitions))
    assert sessions.count("FileScan parquet") == customers.count("FileScan parquet")
    assert sessions.count("Exchange hashpartitioning") == customers.count("Exchange hashpartitioning")


def test_lost_sessions_of_one_customer_are_split_evenly(spark, monkeypatch):
    monkeypatch.setattr(nav, "BLOCK_SIZE", 500)
    monkeypatch.setattr(nav, "SPLITS", 8)
    rows = spark.range(4000).selectExpr("1L as customer_id", "if(id % 9 = 0, null, id % 5) as hitnumber", "id * 1000000 as hit_id")
    rows = rows.union(spark.range(30).selectExpr("2L", "id", "id"))
    parts = nav.lost_hit_blocks(rows, ["customer_id"], ["hitnumber", "hit_id"])
    sizes = {(r.customer_id, r._part): r["count"] for r in parts.groupBy("customer_id", "_part").count().collect()}
    assert sizes.pop((2, 0)) == 30
    assert sum(sizes.values()) == 4000 and len(sizes) == 8 and max(sizes.values()) < 700
