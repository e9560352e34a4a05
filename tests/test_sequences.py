"""Common walks, frequent sequences and shared sessions, against listing everything."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import pytest

from tests.oracle import assert_matches
from trailflow.operators import sequences
from trailflow.plans import engagement

HITS = "customer_id bigint, session string, hitnumber bigint, hit_id bigint, screen_name string"


def test_frequent_sequences_equal_counting_all_subsequences(spark):
    rng = random.Random(8)
    sessions = {
        (customer, session): [rng.choice("abcde") for _ in range(rng.randint(1, 7))]
        for customer in range(15)
        for session in ("s", "t")
    }
    rows, hit = [], 0
    for (customer, session), screens in sessions.items():
        for at, screen in enumerate(screens):
            hit += 1
            rows += [(customer, session, at if at else None, hit, screen)] * rng.randint(1, 2)
        rows += [(customer, session, 3, 10_000 + hit, None), (customer, None, 1, 20_000 + hit, "a")]
    rng.shuffle(rows)
    ordered = sequences.session_sequences(spark.createDataFrame(rows, HITS))
    assert {(r.customer_id, r.session): r.screens for r in ordered.collect()} == sessions
    supports = Counter()
    for screens in sessions.values():
        runs = (itertools.combinations(screens, k) for k in range(1, len(screens) + 1))
        supports.update(set(itertools.chain.from_iterable(runs)))
    found = sequences.frequent_sequences(ordered, one_in=10).collect()
    assert {tuple(r.screens): (r.n_sessions, r.share) for r in found} == {
        run: (n, n / 30) for run, n in supports.items() if n * 10 >= 30
    }
    assert len(found) == len({tuple(r.screens) for r in found})
    assert sequences.frequent_sequences(ordered.limit(0)).count() == 0


def test_groups_of_customers_with_one_popular_session(spark):
    rows = [(c, "popular", 1, c, "a") for c in range(100, 400)] + [(399, "x", 1, 1, "a"), (7, "x", 1, 2, "a")]
    rows += [(k, f"chain{j}", 1, 3, "a") for k in range(20, 30) for j in (k, k + 1)] + [(1, None, 1, 1, "a")]
    found = sequences.shared_session_groups(spark.createDataFrame(rows * 2, HITS)).collect()
    groups = {r.customer_id: (r.group_id, r.group_size, r.n_shared_sessions) for r in found}
    assert groups[7] == (7, 301, 1) and groups[399] == (7, 301, 2) and groups[100] == (7, 301, 1)
    assert groups[20] == (20, 10, 1) and groups[25] == (20, 10, 2)
    assert len(found) == 311


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_session_groups_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_matches(engagement.shared_session_groups(spark, root), root, engagement.SHARED_SESSION_GROUPS_SQL)
