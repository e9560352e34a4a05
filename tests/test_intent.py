"""Chances to reach the credit application: quality on later weeks, and no look into the future."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from trailflow.operators import intent
from trailflow.plans.navigation import CREDIT_TARGET, hits

AS_OF = dt.datetime(2026, 11, 15)


def ranking_quality(rows):
    """Chance that a random applicant outscores a random other customer, ties counting half."""
    yes, no = ([score for score, applied in rows if applied is wanted] for wanted in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


@pytest.fixture(scope="module")
def scores(spark, sf01):
    rows = intent.intent_scores(hits(spark, sf01), CREDIT_TARGET, AS_OF).collect()
    return {row.customer_id: row.score for row in rows}


def test_ranks_applicants_as_well_as_activity_does(spark, sf01, scores):
    seen = hits(spark, sf01).toPandas().drop_duplicates("hit_id")
    known = seen[(seen.hit_ts < AS_OF) & (seen.loaded_at < AS_OF)].groupby("customer_id").size()
    end = AS_OF + dt.timedelta(days=7)
    later = seen[(seen.hit_ts >= AS_OF) & (seen.hit_ts < end) & (seen.screen_name == CREDIT_TARGET)]
    applied = set(later.customer_id)
    assert set(scores) == set(known.index)
    assert all(0 <= score <= 1 for score in scores.values())
    by_model = ranking_quality([(scores[c], c in applied) for c in known.index])
    by_activity = ranking_quality([(n, c in applied) for c, n in known.items()])
    assert by_model >= by_activity - 0.05


def test_later_hits_change_no_score(spark, sf01, scores):
    early = hits(spark, sf01).where((F.col("hit_ts") < AS_OF) & (F.col("loaded_at") < AS_OF))
    again = intent.intent_scores(early, CREDIT_TARGET, AS_OF).collect()
    assert {row.customer_id: row.score for row in again} == pytest.approx(scores)


def test_labels_and_counts_use_only_what_was_loaded(spark):
    """Made-up hits: one loaded after the earlier date, one loaded after ``as_of``, one replayed."""
    def day(n):
        return AS_OF + dt.timedelta(days=n)

    rows = [
        (1, 1, "Home", day(-20), day(-20)),
        (1, 1, "Home", day(-20), day(-20)),
        (2, 1, "Home", day(-9), day(-3)),
        (3, 1, "Apply", day(-2), day(-2)),
        (4, 2, "Home", day(-8), day(-8)),
        (5, 2, "Apply", day(-1), day(1)),
    ]
    ddl = "hit_id long, customer_id long, screen_name string, hit_ts timestamp_ntz, loaded_at timestamp_ntz"
    found = intent.examples(spark.createDataFrame(rows, ddl), "Apply", AS_OF, 7, 1)
    counts = found.select("customer_id", "steps_back", "label", F.round(F.expm1("hits_all")).cast("int"))
    assert sorted(tuple(r) for r in counts.collect()) == [
        (1, 0, None, 3), (1, 1, 1.0, 1), (2, 0, None, 1), (2, 1, 0.0, 1)
    ]


def test_no_earlier_weeks_to_learn_from(spark):
    """A made-up first hit on the day before."""
    row = (1, 1, "Home", AS_OF - dt.timedelta(days=1), AS_OF - dt.timedelta(days=1))
    ddl = "hit_id long, customer_id long, screen_name string, hit_ts timestamp_ntz, loaded_at timestamp_ntz"
    for rows, expected in [([row], [(1, 0.5)]), ([], [])]:
        found = intent.intent_scores(spark.createDataFrame(rows, ddl), "Apply", AS_OF)
        assert [tuple(r) for r in found.collect()] == expected


def test_scores_after_the_session_observed_a_metric(spark):
    """Made-up hits: one customer applied a week ago, the other never."""
    watch = Observation("before-scores")
    spark.range(3).observe(watch, F.count(F.lit(1)).alias("n")).collect()
    assert watch.get["n"] == 3
    moments = [AS_OF - dt.timedelta(days=n) for n in (9, 3)]
    rows = [
        (customer * 10 + k, customer, screen, at, at)
        for customer, screen in [(1, "Apply"), (2, "Home")]
        for k, at in enumerate(moments)
    ]
    ddl = "hit_id long, customer_id long, screen_name string, hit_ts timestamp_ntz, loaded_at timestamp_ntz"
    scores = dict(intent.intent_scores(spark.createDataFrame(rows, ddl), "Apply", AS_OF).collect())
    assert scores[1] > 0.5 > scores[2]
