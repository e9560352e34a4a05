"""Removing rows from a partitioned Parquet table, safe to stop at any point and run again.

Only partitions that hold such rows are rewritten. What they keep is first written to a journal folder
with a plan of the partitions to replace. Once the plan is complete, a restart replaces them from the
journal, so a partition that was half replaced is whole again afterwards.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailflow.runtime import broadcast_if_small, cut_lineage
from trailflow.sources.tables import write_parquet


def _is_complete(path: str) -> bool:
    """Whether Spark finished writing a folder."""
    fs, folder = pafs.FileSystem.from_uri(path)
    return fs.get_file_info(f"{folder}/_SUCCESS").type == pafs.FileType.File


def write_plan(table: DataFrame, keep: DataFrame, key: str, partition: str, journal: str) -> None:
    """Write the rows to keep in changed partitions to ``journal``, and then the plan itself."""
    # Keys are looked up once each, however many rows a key has.
    counts = table.groupBy(partition, key).agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts, "rows-of-keys")
    gone = counts.select(key).distinct().join(keep.select(key), key, "left_anti")
    gone = broadcast_if_small(cut_lineage(gone, "keys-to-remove"))
    marked = counts.join(gone.withColumn("gone", F.lit(True)), counts[key].eqNullSafe(gone[key]), "left")
    plan = cut_lineage(
        marked.groupBy(partition).agg(
            F.sum(F.when(F.col("gone"), F.col("n")).otherwise(0)).alias("n_removed"),
            F.sum(F.when(F.col("gone"), 0).otherwise(F.col("n"))).alias("n_kept"),
        ),
        "removal-plan",
    )
    changed = F.broadcast(plan.where("n_removed > 0").select(partition))
    kept = table.join(changed, partition, "left_semi")
    kept = kept.join(gone, kept[key].eqNullSafe(gone[key]), "left_anti")
    write_parquet(kept.select(*table.columns), f"{journal}/kept", (partition,), "overwrite")
    write_parquet(plan, f"{journal}/plan", (), "overwrite")


def replace_partition(rows: DataFrame, path: str) -> None:
    """Overwrite one partition's folder with ``rows``, which may be none."""
    write_parquet(rows, path, (), "overwrite")


def keep_rows_of(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keep: DataFrame,
    key: str,
    partition: str,
    journal: str,
) -> DataFrame:
    """Remove all rows from the table at ``path`` whose ``key`` isn't in ``keep``; NULL never is.

    ``schema`` has all columns of the table, ``partition`` its string partition column, which is never
    NULL. ``journal`` is a folder for this removal alone: call again with the same one after a stop, and
    with a new one for the next removal. Readers should wait until the call returns.

    Returns ``n_removed``, ``n_kept`` and ``rewritten`` for each partition.
    """
    if not _is_complete(f"{journal}/plan"):
        write_plan(spark.read.schema(schema).parquet(path), keep, key, partition, journal)
    plan = spark.read.parquet(f"{journal}/plan")
    kept = spark.read.schema(schema).parquet(f"{journal}/kept")
    if not _is_complete(f"{journal}/done"):
        # One row per partition that changes, as many as there are folders to replace.
        for row in plan.where("n_removed > 0").select(partition).sort(partition).collect():
            value = row[partition]
            rows = kept.where(F.col(partition) == value).drop(partition)
            replace_partition(rows, f"{path.rstrip('/')}/{partition}={value}")
        write_parquet(plan.limit(0), f"{journal}/done", (), "overwrite")
    return plan.select(partition, "n_removed", "n_kept", (F.col("n_removed") > 0).alias("rewritten"))
