"""Every version of a table's rows, kept from successive snapshots of the whole table.

Each snapshot is applied in a run of its own. A run writes the versions that are valid after it and
those that ended with it, and records itself as its last step. What a stopped run left behind is never
read, so it can simply be started again.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from trailflow.sources.progress import commit_run, committed_runs
from trailflow.sources.tables import write_parquet


def applied_snapshots(spark: SparkSession, path: str) -> list[tuple[dt.date, str]]:
    """Date and run of each snapshot applied to the history at ``path``, in order."""
    log = f"{path}/runs"
    fs, folder = pafs.FileSystem.from_uri(log)
    if fs.get_file_info(folder).type == pafs.FileType.NotFound:
        return []
    # One short row per snapshot.
    runs = [json.loads(row["details"]) for row in committed_runs(spark, log).collect()]
    return sorted((dt.date.fromisoformat(run["as_of"]), run["run"]) for run in runs)


def row_history(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to``, which is NULL for those still valid.

    ``schema`` has the columns of the snapshots. The rows valid on a date are those with
    ``valid_from`` up to it and ``valid_to`` NULL or later.
    """
    dates = [StructField("valid_from", DateType()), StructField("valid_to", DateType())]
    returned = StructType([*schema.fields, *dates])
    runs = [run for _, run in applied_snapshots(spark, path)]
    if not runs:
        return spark.createDataFrame([], returned)
    parts = [StructField("run", StringType()), StructField("ended", BooleanType())]
    stored = StructType([*returned.fields, *parts])
    versions = spark.read.schema(stored).parquet(f"{path}/versions")
    current = F.col("run").isin(runs) & (F.col("ended") | (F.col("run") == runs[-1]))
    return versions.where(current).select(*returned.names)


def apply_snapshot(snapshot: DataFrame, as_of: dt.date, path: str) -> None:
    """Bring the history at ``path`` up to the whole table as it was on ``as_of``.

    A version is a row with all its values; NULL equals NULL. It ends when a snapshot lacks it, and a
    row that comes back later starts a new one. Repeated rows count once. Snapshots are applied in
    order of their dates; one whose date has been applied changes nothing.
    """
    spark = snapshot.sparkSession
    applied = applied_snapshots(spark, path)
    if as_of in [date for date, _ in applied]:
        return
    if applied and as_of < applied[-1][0]:
        raise ValueError(f"snapshots up to {applied[-1][0]} are applied, {as_of} comes too late")
    valid = row_history(spark, path, snapshot.schema).where(F.col("valid_to").isNull()).drop("valid_to")
    rows = valid.withColumn("found", F.lit(False)).unionByName(
        snapshot.withColumns({"valid_from": F.lit(None).cast("date"), "found": F.lit(True)})
    )
    date, run = F.lit(as_of), uuid.uuid4().hex
    merged = rows.groupBy(*snapshot.columns).agg(
        F.coalesce(F.min("valid_from"), date).alias("valid_from"),
        F.when(~F.max("found"), date).alias("valid_to"),
    )
    merged = merged.withColumns({"run": F.lit(run), "ended": F.col("valid_to").isNotNull()})
    write_parquet(merged, f"{path}/versions", ("run", "ended"))
    commit_run(spark, f"{path}/runs", "apply-snapshot", {"as_of": as_of.isoformat(), "run": run})
