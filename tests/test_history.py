"""Row histories from snapshots, and reminders of abandoned applications. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from trailflow.operators import history
from trailflow.plans import reminders

DAYS = [dt.date(2026, 1, n) for n in range(1, 6)]


def test_history_gives_back_every_snapshot(spark, scratch_dir):
    snapshots = [
        [(1, "a"), (2, None), (2, None)],
        [(1, "b"), (2, None), (3, "c")],
        [],
        [(1, "a"), (3, "C")],
    ]
    for day, rows in zip(DAYS, snapshots):
        history.apply_snapshot(spark.createDataFrame(rows, "id long, name string"), day, scratch_dir)
    schema = spark.createDataFrame([], "id long, name string").schema
    found = [tuple(row) for row in history.row_history(spark, scratch_dir, schema).collect()]
    assert len(found) == 6 and (2, None, DAYS[0], DAYS[2]) in found
    for day, rows in zip(DAYS, snapshots):
        valid = [row[:2] for row in found if row[2] <= day and (row[3] is None or row[3] > day)]
        assert sorted(valid, key=repr) == sorted(set(rows), key=repr)
    with pytest.raises(ValueError):
        early = dt.date(2025, 12, 31)
        history.apply_snapshot(spark.createDataFrame([(1, "a")], schema), early, scratch_dir)


def test_run_stopped_before_its_record_leaves_no_trace(spark, scratch_dir, monkeypatch):
    first = spark.createDataFrame([(1, "a")], "id long, name string")
    second = spark.createDataFrame([(1, "b")], "id long, name string")
    history.apply_snapshot(first, DAYS[0], scratch_dir)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(history, "commit_run", stop)
        history.apply_snapshot(second, DAYS[1], scratch_dir)
    expected = [(1, "a", DAYS[0], None)]
    assert [tuple(r) for r in history.row_history(spark, scratch_dir, first.schema).collect()] == expected
    for _ in range(2):
        history.apply_snapshot(second, DAYS[1], scratch_dir)
        rows = history.row_history(spark, scratch_dir, first.schema).collect()
        assert sorted(map(tuple, rows), key=repr) == [(1, "a", DAYS[0], DAYS[1]), (1, "b", DAYS[1], None)]


def test_second_run_reminds_nobody(spark, sf01, scratch_dir):
    path = f"{scratch_dir}/outbox"
    spark.read.parquet(f"{sf01}/outbox.parquet").write.parquet(path)
    before = spark.read.parquet(path).count()
    due = reminders.queue_reminders(spark, sf01, path).count()
    assert due > 0 and reminders.queue_reminders(spark, sf01, path).count() == 0
    after = spark.read.parquet(path)
    assert after.count() == before + due
    assert after.where(after.message == reminders.REMINDER).select("msg_id").distinct().count() == due


def test_who_is_reminded(spark):
    now, begun = dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 8)
    later, old = dt.datetime(2026, 1, 9), dt.datetime(2026, 1, 1)
    start, target = " apply for credit 1", "Apply for Credit 3"
    hits = [(1, start, begun, begun), (2, start, begun, begun), (2, target, later, later)]
    hits += [(3, start, begun, begun), (3, target, later, now), (4, start, old, old), (5, start, begun, begun)]
    hits += [(6, start, begun, begun), (7, start, begun, begun), (7, None, None, begun)]
    holders = [(k, {5: None}.get(k, True), "push") for k in range(1, 8)]
    topic = reminders.ALERT_TOPIC
    outbox = [(1, topic, 6, "hello", later), (2, topic, 7, "", later), (3, "other", 7, "hello", later)]
    found = reminders.abandoned_applications(
        spark.createDataFrame(hits, "customer_id long, screen_name string, hit_ts timestamp_ntz, loaded_at timestamp_ntz"),
        spark.createDataFrame(holders, "holder_id long, marketing_opt_in boolean, preferred_channel string"),
        spark.createDataFrame(outbox, "msg_id long, topic string, customer_id long, message string, created_at timestamp_ntz"),
        now,
        dt.timedelta(days=7),
    )
    assert sorted(row.customer_id for row in found.collect()) == [1, 3, 7]
