"""Session paths from streamed hits: late hits, replays and runs that stop midway."""

from __future__ import annotations

import random

import pytest

from trailflow import schemas
from trailflow.operators import navigation as nav
from trailflow.runtime import session_settings
from trailflow.streaming import files
from trailflow.streaming import hits as hit_stream
from trailflow.streaming import paths as stream
from trailflow.streaming.files import batch_folder

TARGET = "Apply"


def made_up_hits(seed: int) -> list[tuple]:
    """(hit_id, customer, session, number, screen) of made-up sessions with gaps, NULLs and replays."""
    rng = random.Random(seed)
    rows = []
    for customer in range(1, 13):
        for session in ["a", "b", None]:
            for number in range(rng.randint(0, 1), rng.randint(2, 9)):
                screen = rng.choice([TARGET, TARGET, "Home", "Loans", "Help"])
                rows.append(
                    (
                        len(rows),
                        customer,
                        session,
                        None if rng.random() < 0.03 else number + (rng.random() < 0.05),
                        None if rng.random() < 0.03 else screen,
                    )
                )
    rows += rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return rows


def arrive(spark, rows, source):
    columns = ["hit_id", "customer_id", "session", "hitnumber", "screen_name"]
    ddl = "hit_id bigint, customer_id bigint, session string, hitnumber bigint, screen_name string"
    hits = spark.createDataFrame(rows, ddl)
    known = {f.name: f.dataType for f in schemas.struct(schemas.NAV_HITS).fields}
    missing = [f"cast(null as {t.simpleString()}) as {c}" for c, t in known.items() if c not in columns]
    hits.selectExpr(*columns, *missing).coalesce(1).write.mode("append").parquet(source)


def as_rows(df):
    return sorted((r.customer_id, r.session, r.path_length, tuple(r.path)) for r in df.collect())


def test_late_hits_correct_earlier_paths(spark, scratch_dir):
    rows = made_up_hits(3)
    source = f"{scratch_dir}/source"
    third = len(rows) // 3
    for part in (rows[:third], rows[third : 2 * third], rows[2 * third :]):
        arrive(spark, part, source)
        found = stream.maintain_session_paths(
            spark, source, f"{scratch_dir}/changes", f"{scratch_dir}/checkpoint", TARGET
        )
        landed = spark.read.parquet(source)
        assert as_rows(found) == as_rows(nav.session_paths(landed, TARGET))
    assert found.count() > 10


def test_run_stopped_between_output_and_commit(spark, scratch_dir, monkeypatch):
    rows = made_up_hits(4)
    places = [f"{scratch_dir}/{name}" for name in ("source", "changes", "checkpoint")]
    arrive(spark, rows[::2], places[0])
    stream.maintain_session_paths(spark, *places, TARGET)
    arrive(spark, rows[1::2], places[0])

    def run_then_stop(changed, write, checkpoint, mode):
        def write_and_stop(batch, batch_id):
            write(batch, batch_id)
            raise RuntimeError("stopped")

        run_batches(changed, write_and_stop, checkpoint, mode)

    run_batches = stream.run_batches
    with monkeypatch.context() as patched:
        patched.setattr(stream, "run_batches", run_then_stop)
        with pytest.raises(Exception, match="stopped"):
            stream.maintain_session_paths(spark, *places, TARGET)
    assert spark.read.parquet(batch_folder(places[1], 1)).count() > 0
    found = stream.maintain_session_paths(spark, *places, TARGET)
    assert as_rows(found) == as_rows(nav.session_paths(spark.read.parquet(places[0]), TARGET))


@pytest.mark.parametrize(
    ("key", "usual"),
    [
        ("spark.sql.files.maxPartitionBytes", "32m"),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"),
    ],
)
def test_streamed_tasks_read_little_unless_the_session_says_otherwise(spark, scratch_dir, key, usual):
    source = f"{scratch_dir}/source"
    seen = []

    def note(batch, batch_id):
        seen.append(batch.sparkSession.conf.get(key))

    spark.range(3).write.parquet(source)
    files.run_batches(files.file_stream(spark, source, "id bigint"), note, f"{scratch_dir}/first")
    with session_settings(spark, {key: "5m"}):
        files.run_batches(files.file_stream(spark, source, "id bigint"), note, f"{scratch_dir}/second")
    assert seen == [usual, "5m"]
    assert key not in spark.conf.getAll


HEAP_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


@pytest.mark.parametrize(("chosen", "used"), [(None, "RocksDB"), (HEAP_STORE, "HDFSBacked")])
def test_seen_ids_are_kept_on_disk_unless_the_session_says_otherwise(spark, scratch_dir, chosen, used):
    rows = made_up_hits(5)
    places = [f"{scratch_dir}/{name}" for name in ("source", "target", "checkpoint")]
    key = "spark.sql.streaming.stateStore.providerClass"
    arrive(spark, rows[::2], places[0])
    with session_settings(spark, {key: chosen} if chosen else {}):
        hit_stream.dedupe_hit_stream(spark, *places)
    arrive(spark, rows, places[0])
    found = hit_stream.dedupe_hit_stream(spark, *places)
    assert sorted(r.hit_id for r in found.collect()) == sorted({row[0] for row in rows})
    for batch in (0, 1):
        with open(f"{places[2]}/offsets/{batch}") as log:
            assert f"{used}StateStoreProvider" in log.read()
