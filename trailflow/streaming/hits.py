"""Streaming and incremental jobs over screen hits arriving as files.

- ``land_hits``: append newly arrived hit files to a ym-partitioned folder, exactly once.
- ``dedupe_hit_stream``: emit each hit id once, at its first arrival, across restarts.
- ``refresh_month_paths``: keep month partitions of session paths correct as hits land.
- ``maintain_session_results``: keep per-session results such as transition counts current when
  late hits land inside sessions, by recomputing only the sessions a batch touches.

Session paths need only a session's first hits; ``streaming.paths`` keeps those as state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from trailflow import schemas
from trailflow.operators import navigation as nav
from trailflow.streaming.files import batch_folder, file_stream, run_available, run_batches

#: Buckets of (customer, session) used to lay out landed hits for session lookups.
SESSION_BUCKETS = 64
#: What puts a session's hits in order and says which screens they show.
SESSION_COLUMNS = ("customer_id", "session", "hitnumber", "hit_id", "screen_name")


def land_hits(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append hit files that arrived since the last committed run to ``target`` by ``ym``.

    The file sink commits each micro-batch in its metadata log together with the checkpoint,
    so rows land exactly once however often the job is stopped and rerun. Returns the target.
    """
    stream = file_stream(spark, source, schemas.NAV_HITS, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").partitionBy("ym").option("path", target)
    run_available(writer, checkpoint)
    return spark.read.schema(schemas.NAV_HITS).parquet(target).select(
        *schemas.column_names(schemas.NAV_HITS)
    )


def dedupe_hit_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Emit every hit id once, at its first arrival; later replays are dropped.

    Seen ids are kept in the streaming state store (checkpointed), with no watermark, so a
    replay is recognised however late it comes. Output is append-only Parquet.
    """
    stream = file_stream(spark, source, schemas.NAV_HITS, max_files_per_trigger)
    writer = (
        stream.dropDuplicates(["hit_id"])
        .writeStream.format("parquet")
        .partitionBy("ym")
        .option("path", target)
    )
    run_available(writer, checkpoint)
    return spark.read.schema(schemas.NAV_HITS).parquet(target).select(
        *schemas.column_names(schemas.NAV_HITS)
    )


def refresh_month_paths(
    spark: SparkSession,
    source: str,
    landed: str,
    target: str,
    checkpoint: str,
    target_screen: str,
    max_hops: int = 5,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``target`` equal to the session paths of each month over all arrived hits.

    Each micro-batch lands its rows under ``landed`` (partitioned by ym and batch, replaced on
    replay), collects the months it touched — a handful of values — and recomputes only those
    months from every landed hit of the month, overwriting each month's folder in ``target``.
    Other months are untouched; a run with no new files does nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ym", "batch")
            .parquet(landed)
        )
        months = sorted(r.ym for r in batch.select("ym").distinct().collect() if r.ym is not None)
        if not months:
            return
        hits = (
            spark.read.schema(f"{schemas.NAV_HITS}, batch bigint")
            .parquet(landed)
            .where(F.col("ym").isin(months))
        )
        paths = nav.session_paths(hits, target_screen, max_hops, groups=("ym",))
        for month in months:
            (
                paths.where(F.col("ym") == month)
                .drop("ym")
                .write.mode("overwrite")
                .parquet(f"{target.rstrip('/')}/ym={month}")
            )

    run_batches(file_stream(spark, source, schemas.NAV_HITS, max_files_per_trigger), handle, checkpoint)
    return spark.read.schema(
        "customer_id bigint, session string, path array<string>, path_length int, ym string"
    ).parquet(target)


def _session_bucket() -> F.Column:
    return F.pmod(F.xxhash64("customer_id", "session"), F.lit(SESSION_BUCKETS)).cast("int")


def maintain_session_results(
    spark: SparkSession,
    source: str,
    landed: str,
    snapshots: str,
    checkpoint: str,
    compute: Callable[[DataFrame], DataFrame],
    result_ddl: str,
    max_files_per_trigger: int | None = None,
    columns: Sequence[str] = SESSION_COLUMNS,
) -> None:
    """Recompute ``compute(hits)`` for every session a micro-batch touches.

    Hits land under ``landed`` partitioned by a (customer, session) bucket and the batch id.
    For the sessions in a batch, all their landed hits are read back (only their buckets are
    listed), ``compute`` runs on their ``columns``, and the rows — plus one marker row per session,
    so a session whose results vanished is recorded too — are written as that batch's snapshot. The
    current result of a session is its latest snapshot (``latest_session_results``).
    ``compute`` must return ``customer_id, session`` and the columns of ``result_ddl``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        buckets = _land_sessions(batch, batch_id, landed)
        if not buckets:
            return
        hits = _touched_hits(spark, landed, buckets, batch_id, columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Once they are all kept, Spark knows that sessions lie together and shuffles them no more.
            hits.count()
            _write_snapshot(hits, compute, result_ddl, batch_folder(snapshots, batch_id))
        finally:
            hits.unpersist()

    run_batches(file_stream(spark, source, schemas.NAV_HITS, max_files_per_trigger), handle, checkpoint)


def _land_sessions(batch: DataFrame, batch_id: int, landed: str) -> list[int]:
    """Write the batch's hits that have a session; returns the buckets that received some."""
    written = Observation("landed-buckets")
    (
        batch.where(F.col("session").isNotNull())
        .withColumn("bucket", _session_bucket())
        .observe(written, F.collect_set("bucket").alias("buckets"))
        .withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "batch")
        .parquet(landed)
    )
    return written.get.get("buckets") or []


def _touched_hits(
    spark: SparkSession, landed: str, buckets: list[int], batch_id: int, columns: Sequence[str]
) -> DataFrame:
    """All landed hits of the sessions that the batch touched: those whose last batch it is."""
    last = F.max("batch").over(Window.partitionBy("customer_id", "session"))
    return (
        spark.read.schema(f"{schemas.NAV_HITS}, bucket int, batch bigint")
        .parquet(landed)
        .where(F.col("bucket").isin(buckets) & F.col("customer_id").isNotNull())
        .select(*columns, "batch")
        .withColumn("_last", last)
        .where(F.col("_last") == batch_id)
        .select(*columns)
    )


def _write_snapshot(
    hits: DataFrame, compute: Callable[[DataFrame], DataFrame], result_ddl: str, folder: str
) -> None:
    """Write the results of the sessions in ``hits`` and a marker row for each session."""
    rows = compute(hits).withColumn("_marker", F.lit(False))
    names = schemas.column_names(result_ddl)
    markers = hits.select("customer_id", "session").distinct().select(
        "customer_id",
        "session",
        *[F.lit(None).cast(schemas.struct(result_ddl)[n].dataType).alias(n) for n in names],
        F.lit(True).alias("_marker"),
    )
    (
        rows.select("customer_id", "session", *names, "_marker")
        .unionByName(markers)
        .write.mode("overwrite")
        .parquet(folder)
    )


def latest_session_results(spark: SparkSession, snapshots: str, result_ddl: str) -> DataFrame:
    """Current per-session results: the rows of each session's latest snapshot."""
    snap = spark.read.schema(
        f"customer_id bigint, session string, {result_ddl}, _marker boolean, batch bigint"
    ).parquet(snapshots)
    latest = F.max("batch").over(Window.partitionBy("customer_id", "session"))
    return (
        snap.withColumn("_latest", latest)
        .where((F.col("batch") == F.col("_latest")) & ~F.col("_marker"))
        .drop("_marker", "batch", "_latest")
    )


EDGES_DDL = "src string, dst string, n bigint"


def session_edge_results(hits: DataFrame) -> DataFrame:
    """``compute`` for ``maintain_session_results``: per-session within-session edge counts."""
    edges = nav.session_transitions(hits).where(
        F.col("src").isNotNull() & F.col("session").isNotNull()
    )
    return edges.groupBy("customer_id", "session", "src", "dst").agg(
        F.count(F.lit(1)).alias("n")
    )


def transition_counts(session_edges: DataFrame) -> DataFrame:
    """Total (src, dst) counts over current per-session edge counts."""
    return session_edges.groupBy("src", "dst").agg(F.sum("n").cast("bigint").alias("n"))
