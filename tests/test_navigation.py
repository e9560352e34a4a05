from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trailflow.operators import navigation as nav
from trailflow.plans import navigation as plans
from tests.oracle import assert_matches

HITS_DDL = "hit_id bigint, customer_id bigint, session string, hitnumber bigint, hitsnumber bigint, screen_name string"


def _hits(spark, rows):
    return spark.createDataFrame(rows, HITS_DDL)


def test_session_paths_edge_cases(spark):
    # customer, session, [(hitnumber, screen)] as hand-built cases
    cases = {
        (1, "s1"): [(1, "A"), (2, "B"), (3, "T")],
        (1, "s2"): [(1, "A"), (2, "T"), (3, "B"), (4, "T")],
        (2, "s3"): [(1, "T")],
        (2, "s4"): [(2, "A"), (3, "T")],
        (3, "s5"): [(1, "A"), (2, "B"), (7, "T")],
        (3, "s6"): [(1, "A"), (3, "B"), (4, "T")],
        (4, "s7"): [(1, "A"), (2, None), (3, "T")],
        (4, "s8"): [(0, "B"), (1, "A"), (2, "T")],
        (5, "s9"): [(1, "A"), (2, "A"), (3, "A"), (4, "A"), (5, "A"), (6, "T"), (7, "T")],
        (6, "shared"): [(1, "C"), (2, "B")],
        (7, "shared"): [(2, "B"), (3, "T")],
    }
    rows, hid = [], 0
    for (cust, sess), hits in cases.items():
        for number, screen in hits:
            hid += 1
            rows.append((hid, cust, sess, number, hid, screen))
    rows.append(rows[0])  # a replayed copy of the first hit
    got = nav.session_paths(_hits(spark, rows), "T", 5).collect()
    found = sorted((r.customer_id, r.session, tuple(r.path), r.path_length) for r in got)
    assert found == [
        (1, "s1", ("A", "B", "T"), 2),
        (1, "s2", ("A", "T"), 1),
        (1, "s2", ("A", "T", "B", "T"), 3),
        (3, "s5", ("A", "B", "T"), 2),
        (4, "s8", ("A", "T"), 1),
        (5, "s9", ("A", "A", "A", "A", "A", "T"), 5),
    ]


def test_session_paths_repeated_number(spark):
    rows = [(1, 1, "s", 1, 1, "A"), (2, 1, "s", 2, 2, "B"), (3, 1, "s", 2, 3, "T")]
    got = nav.session_paths(_hits(spark, rows), "T", 5).collect()
    assert [(tuple(r.path), r.path_length) for r in got] == [(("A", "B", "T"), 2)]


def test_transitions_hot_customer_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(nav, "BLOCK_SIZE", 3)
    rows = [(i, 9, "s", i, i, f"S{i % 4}") for i in range(1, 21)]
    rows += [(100 + i, 8, "t", i, i, "X") for i in range(1, 4)]
    rows.append(rows[5])
    df = _hits(spark, rows)
    got = sorted(tuple(r) for r in nav.customer_transitions(df).collect())
    want = sorted([(9, f"S{i % 4}", f"S{(i + 1) % 4}") for i in range(1, 20)] + [(8, "X", "X")] * 2)
    assert got == want
    sess = nav.session_transitions(df).collect()
    assert len(sess) == 21


def test_transitions_null_screens_and_sessions(spark):
    rows = [
        (1, 1, None, None, 1, "A"),
        (2, 1, None, 1, 2, None),
        (3, 1, None, 2, 3, "B"),
        (4, 1, "s", 1, 4, "C"),
    ]
    got = sorted(tuple(r) for r in nav.session_transitions(_hits(spark, rows)).collect())
    assert got == [(1, None, "B", None, 1)]
    cust = sorted((tuple(r) for r in nav.customer_transitions(_hits(spark, rows)).collect()), key=repr)
    assert cust == [(1, "B", "C"), (1, None, "B")]


@pytest.mark.parametrize(
    "job, sql",
    [
        (plans.credit_session_paths, plans.SESSION_PATHS_SQL),
        (plans.credit_path_counts, plans.SESSION_PATH_COUNTS_SQL),
        (plans.credit_path_length_distribution, plans.SESSION_PATH_LENGTH_DISTRIBUTION_SQL),
        (plans.credit_path_entry_edges, plans.SESSION_PATH_ENTRY_EDGES_SQL),
        (plans.conversion_rate_by_entry_screen, plans.CONVERSION_RATE_BY_ENTRY_SCREEN_SQL),
        (plans.credit_paths_by_segment, plans.CONVERSION_PATHS_BY_SEGMENT_SQL),
        (plans.customer_transitions, plans.CUSTOMER_TRANSITIONS_SQL),
        (plans.session_transitions, plans.SESSION_TRANSITIONS_SQL),
        (plans.screen_transition_matrix, plans.SCREEN_TRANSITION_MATRIX_SQL),
        (plans.screen_vertices, plans.SCREEN_VERTICES_SQL),
        (plans.journey_vertices, plans.JOURNEY_VERTICES_SQL),
        (plans.deduplicated_hits, plans.HITS_DEDUPLICATE_SQL),
        (plans.quarantined_hits, plans.HITS_QUARANTINE_SQL),
        (plans.late_hit_partitions, plans.LATE_HIT_PARTITIONS_SQL),
    ],
)
def test_navigation_jobs_match_sql(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), sf01, sql)


def test_session_paths_on_odd_rows(spark, data_dir):
    odd = f"{data_dir}/odd"
    assert_matches(plans.credit_session_paths(spark, odd), odd, plans.SESSION_PATHS_SQL)
    assert_matches(plans.customer_transitions(spark, odd), odd, plans.CUSTOMER_TRANSITIONS_SQL)


def test_hot_customer_share_matches_sql(spark, sf01, data_dir):
    assert_matches(plans.hot_customer_share(spark, sf01), sf01, plans.HOT_CUSTOMER_SHARE_SQL)
    odd = f"{data_dir}/odd"
    assert_matches(plans.hot_customer_share(spark, odd), odd, plans.HOT_CUSTOMER_SHARE_SQL)


def test_session_funnel_cases(spark):
    rows = [
        (1, 1, "a", 1, 1, "A"), (2, 1, "a", 2, 2, "T"), (3, 1, "a", 3, 3, "B"), (4, 1, "a", 4, 4, "T"),
        (5, 1, "b", 1, 5, "A"), (6, 1, "b", 2, 6, "B"), (7, 1, "b", 3, 7, "C"),
        (8, 2, "c", 1, 8, "A"), (9, 2, "c", 3, 9, "T"),
        (10, 2, "d", 2, 10, "A"), (11, 2, "d", 3, 11, "T"),
    ]
    got = {r.path_length: (r.n_sessions, r.n_converted) for r in nav.session_funnel(_hits(spark, rows), "T", 3).collect()}
    # a converts at hop 1; b walks 2 hops; c converts at hop 1 (the last hit's number is free); d never starts
    assert got == {1: (3, 2), 2: (1, 0), 3: (0, 0)}


def test_session_funnel_matches_sql(spark, sf01, data_dir):
    assert_matches(plans.credit_session_funnel(spark, sf01), sf01, plans.CREDIT_SESSION_FUNNEL_SQL)
    odd = f"{data_dir}/odd"
    assert_matches(plans.credit_session_funnel(spark, odd), odd, plans.CREDIT_SESSION_FUNNEL_SQL)


def test_target_with_a_quote_is_a_value_not_sql(spark):
    target = "O'Brien's \"offer\""
    rows = [(1, 1, "s", 1, 1, "Home"), (2, 1, "s", 2, 2, target)]
    got = nav.session_paths(_hits(spark, rows), target, 5).collect()
    assert [(tuple(r.path), r.path_length) for r in got] == [(("Home", target), 1)]


def test_late_hit_recompute_cost_matches_sql(spark, sf01, data_dir):
    assert_matches(plans.late_hit_recompute_cost(spark, sf01), sf01, plans.LATE_HIT_RECOMPUTE_COST_SQL)
    odd = f"{data_dir}/odd"
    assert_matches(plans.late_hit_recompute_cost(spark, odd), odd, plans.LATE_HIT_RECOMPUTE_COST_SQL)
