"""Incremental processing of files arriving in a folder, with Structured Streaming.

Every job reads its source folder as a file stream with a declared schema and keeps its progress
in a checkpoint folder, so each run processes only files not committed by an earlier run, and a
run stopped midway resumes without losing or repeating work. Runs use the ``availableNow``
trigger: process what has arrived, in one or more micro-batches, then stop.

Jobs that must revise earlier results (late hits inside a session, restated cost lines, archive
members that win a key later) write per-batch outputs idempotently — a replayed batch replaces
its own output — and expose the current result as a view over those outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trailflow.runtime import session_settings

#: Hits take about 15 times as much memory as in their files, and writes and windows sort them there.
SMALL_READS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
#: Keeps state on the executors' disks, not in their heap, where each remembered id takes about 450 bytes.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Counting the state's rows would look up every key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream(
    spark: SparkSession, source: str, ddl: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; progress is kept in ``checkpoint``.

    Each task reads few enough bytes to hold its rows in memory, and state is kept on disk, unless the
    session sets its own sizes or state store. A checkpoint stays with the store that it began with.
    """
    spark = SparkSession.active()
    chosen = spark.conf.getAll
    usual = {**SMALL_READS, **STATE_STORE}
    with session_settings(spark, {k: v for k, v in usual.items() if k not in chosen}):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming run failed: {query.exception()}")


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Hand each micro-batch and its id to ``handle``; the handler must be idempotent per id."""
    run_available(stream.writeStream.outputMode(output_mode).foreachBatch(handle), checkpoint)


def batch_folder(root: str, batch_id: int) -> str:
    """The output folder owned by one micro-batch; a replay of the batch overwrites it."""
    return f"{root.rstrip('/')}/batch={batch_id}"
