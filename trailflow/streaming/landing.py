"""Streaming jobs for billing lines, outbox messages and archive uploads arriving as files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow import schemas
from trailflow.functions.paths import escapes_root, prefixed_key
from trailflow.operators import archives, costs
from trailflow.plans.notify import outbox_decisions
from trailflow.sources.messaging import Client, publish
from trailflow.sources.objects import write_objects
from trailflow.streaming.files import batch_folder, file_stream, run_available, run_batches

ROLLUP_DDL = (
    "month_start date, service string, account_id string, currency string, "
    "amount decimal(28,6), n_lines bigint"
)


def maintain_cost_rollup(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly totals by service, account and currency, kept current as line items arrive.

    Restated lines are dropped by a streaming de-duplication on ``line_id`` (state kept in the
    checkpoint), and the totals are a streaming aggregation, so lines of earlier months that
    arrive late update their month. Each micro-batch rewrites the (small) result table whole.
    """
    stream = file_stream(spark, source, schemas.COST_ITEMS, max_files_per_trigger)
    totals = (
        stream.dropDuplicates(["line_id"])
        .withColumn("month_start", F.trunc("usage_date", "month"))
        .groupBy(*costs.GROUP)
        .agg(F.sum("amount").cast(costs.MONEY).alias("amount"), F.count(F.lit(1)).alias("n_lines"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_batches(totals, handle, checkpoint, output_mode="complete")
    return spark.read.schema(ROLLUP_DDL).parquet(target)


def publish_outbox_stream(
    spark: SparkSession,
    source: str,
    reports: str,
    checkpoint: str,
    client_factory: Callable[[], Client],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Publish accepted outbox messages as they arrive, at least once each.

    A micro-batch is published before its report is written and before the checkpoint commits
    it, so a stop at any point replays the batch rather than losing it. Returns one report row
    per message id.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        decided = outbox_decisions(batch)
        publish(decided.where(F.col("status") == "sent"), client_factory)
        decided.select("msg_id", "topic", "status").write.mode("overwrite").parquet(
            batch_folder(reports, batch_id)
        )

    run_batches(file_stream(spark, source, schemas.OUTBOX, max_files_per_trigger), handle, checkpoint)
    return (
        spark.read.schema("msg_id bigint, topic string, status string, batch bigint")
        .parquet(reports)
        .dropDuplicates(["msg_id"])
        .drop("batch")
    )


MEMBER_DDL = (
    "archive_id bigint, member_index int, member_name string, target_key string, "
    "n_bytes bigint, sha256 string"
)


def expand_archive_stream(
    spark: SparkSession,
    source: str,
    out: str,
    store_root: str,
    checkpoint: str,
    prefix: str = "unzipped/",
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Expand zip uploads as they arrive; returns (current member report, quarantine).

    Each micro-batch records its members and unreadable archives under ``out``. A member's bytes
    are stored when it is the greatest (archive_id, member_index) seen so far for its target key,
    so a later upload of a smaller id never overwrites a winner, and an earlier winner is
    replaced when a greater one arrives. ``written`` in the report is computed over all
    members recorded so far.
    """
    members_root = f"{out.rstrip('/')}/members"
    quarantine_root = f"{out.rstrip('/')}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Parsed once per batch and reused by the three writes below.
        entries = archives.zip_entries(batch, ["archive_id"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            m = archives.members(entries).withColumn(
                "target_key", prefixed_key(prefix, F.col("member_name"))
            )
            m.drop("member").write.mode("overwrite").parquet(batch_folder(members_root, batch_id))
            archives.unreadable(entries, ["archive_id"]).join(
                batch.select("archive_id", "path"), "archive_id"
            ).write.mode("overwrite").parquet(batch_folder(quarantine_root, batch_id))
            winners = (
                member_report(spark, members_root)
                .where("written")
                .select("archive_id", "member_index")
            )
            write_objects(
                m.join(winners, ["archive_id", "member_index"], "left_semi").select(
                    "target_key", "member"
                ),
                store_root,
                "target_key",
                "member",
                check_unique=False,
            )
        finally:
            entries.unpersist()

    run_batches(file_stream(spark, source, schemas.ARCHIVES, max_files_per_trigger), handle, checkpoint)
    quarantine = spark.read.schema("archive_id bigint, path string, batch bigint").parquet(
        quarantine_root
    )
    return member_report(spark, members_root), quarantine.drop("batch")


def member_report(spark: SparkSession, members_root: str) -> DataFrame:
    """All recorded members with ``written`` decided over every member seen so far."""
    recorded = spark.read.schema(f"{MEMBER_DDL}, batch bigint").parquet(members_root).drop("batch")
    rank = F.struct("archive_id", "member_index")
    last = recorded.groupBy("target_key").agg(F.max(rank).alias("_last"))
    return (
        recorded.join(last, "target_key")
        .withColumn("written", ~escapes_root(F.col("member_name")) & (rank == F.col("_last")))
        .select(
            "archive_id", "member_index", "member_name", "target_key", "n_bytes", "sha256", "written"
        )
    )
