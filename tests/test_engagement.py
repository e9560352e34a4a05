"""Dwell times, visits, answers to messages and screen spellings."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from tests.oracle import assert_matches, normalized
from trailflow.functions.times import time_slot
from trailflow.operators.quantiles import exact_quantiles
from trailflow.plans import engagement
from trailflow.sources.tables import read_as_is, write_parquet


@pytest.mark.parametrize(
    "job, sql",
    [
        (engagement.screen_dwell_times, engagement.SCREEN_DWELL_TIMES_SQL),
        (engagement.customer_visits, engagement.CUSTOMER_VISITS_SQL),
        (engagement.notification_response_rate, engagement.NOTIFICATION_RESPONSE_RATE_SQL),
        (engagement.screen_spellings, engagement.SCREEN_SPELLINGS_SQL),
    ],
)
def test_jobs_match_sql(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), sf01, sql, digits=6)


def test_exact_quantiles_equal_sorting(spark):
    rng = random.Random(3)
    groups = {"one": [7], "two": [1, 1000], "ties": [5] * 40 + [6] * 3}
    groups["many"] = [rng.randrange(-500, 5000) for _ in range(999)]
    rows = spark.createDataFrame([(g, v) for g in groups for v in groups[g]], "g string, v bigint")
    shares = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    for width in (1, 100, 10**6):
        found = exact_quantiles(rows, "g", "v", shares, width).collect()
        assert {r.g: r.n for r in found} == {g: len(v) for g, v in groups.items()}
        for row in found:
            assert np.allclose(row[2:], np.quantile(groups[row.g], list(shares.values())))


def test_time_slots_before_and_after_1970(spark):
    times = [dt.datetime(1969, 12, 31, 23, 59), dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1, 1)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    slots = rows.select(time_slot(rows.t, dt.timedelta(minutes=30)))
    assert [r[0] for r in slots.collect()] == [-1, 0, 2]


def test_visits_end_after_more_than_the_gap(spark, scratch_dir):
    start = dt.datetime(2026, 3, 1, 10, 7)
    minutes = [0, 30, 60, 91, 200, 200]
    rows = [
        (k, 1, f"s{k}" if k else None, "Home", start + dt.timedelta(minutes=m), start + dt.timedelta(days=1))
        for k, m in enumerate(minutes)
    ]
    schema = (
        "hit_id bigint, customer_id bigint, session string, screen_name string, "
        "hit_ts timestamp_ntz, loaded_at timestamp_ntz"
    )
    write_parquet(spark.createDataFrame(rows + rows[:2], schema), f"{scratch_dir}/nav_hits.parquet", (), "error")
    visits = engagement.customer_visits(spark, scratch_dir).orderBy("started_at").collect()
    assert [(v.n_hits, v.n_sessions, v.converted) for v in visits] == [
        (3, 2, False),
        (1, 1, False),
        (2, 2, False),
    ]


def test_conformed_hits_keep_every_row_and_need_no_second_run(spark, sf001, scratch_dir):
    output = os.path.join(scratch_dir, "nav_hits.parquet")
    names = {r.screen_name: r.usual_name for r in engagement.conform_screen_names(spark, sf001, output).collect()}
    raw = read_as_is(spark, sf001, "nav_hits")
    written = read_as_is(spark, scratch_dir, "nav_hits")
    assert written.columns == raw.columns
    at = raw.columns.index("screen_name")
    wanted = [(*r[:at], names.get(r[at]), *r[at + 1 :]) for r in raw.collect()]
    assert normalized([tuple(r) for r in written.collect()]) == normalized(wanted)
    assert all(r.screen_name == r.usual_name for r in engagement.screen_spellings(spark, scratch_dir).collect())
