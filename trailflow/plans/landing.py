"""Jobs that land screen hits in Parquet folders and catalog tables, and the session-path job.

The session-path job is the whole batch pipeline: resolve the hit table in the catalog, read one
month partition, find session paths to the target screen, write them as a Snappy Parquet catalog
table partitioned by month, and commit the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow import schemas
from trailflow.operators import navigation as nav
from trailflow.plans.navigation import CREDIT_TARGET
from trailflow.runtime import fresh_path
from trailflow.sources import progress
from trailflow.sources.tables import (
    month_value,
    read_as_is,
    read_partitions,
    read_table,
    write_parquet,
    write_table,
)

HIT_COLUMNS = schemas.column_names(schemas.NAV_HITS)
PATH_COLUMNS = ["customer_id", "session", "path", "path_length"]


def in_hit_order(df: DataFrame) -> DataFrame:
    """Hit columns in the raw table's order (catalog tables list partition columns last)."""
    return df.select(*HIT_COLUMNS, *[c for c in df.columns if c not in HIT_COLUMNS])


def read_hits_folder(spark: SparkSession, path: str) -> DataFrame:
    """A hit folder partitioned by ``ym``, read with the declared types (``ym`` stays a string)."""
    return in_hit_order(spark.read.schema(schemas.NAV_HITS).parquet(path))


def session_conversion_paths_job(
    spark: SparkSession,
    source_database: str,
    source_table: str,
    month: int | str,
    output_database: str,
    output_table: str,
    output_path: str,
    target: str = CREDIT_TARGET,
    max_hops: int = 5,
) -> DataFrame:
    """Session paths to ``target`` for one month, written to a month-partitioned catalog table.

    Only the ``ym = month`` partition of the source is read. The month's output partition is
    replaced, so a rerun gives the same table. The run is committed to the output's progress
    log at the end. Returns the month's rows read back from the output table.
    """
    ym = month_value(month)
    hits = read_partitions(spark, source_database, source_table, "ym", [ym])
    paths = nav.session_paths(hits, target, max_hops).withColumn("ym", F.lit(ym))
    write_table(paths, output_database, output_table, output_path, ("ym",), mode="replace")
    progress.commit_run(
        spark,
        f"{output_path.rstrip('/')}_progress",
        "session_conversion_paths",
        {"source": f"{source_database}.{source_table}", "month": ym, "target": target},
    )
    return (
        read_table(spark, output_database, output_table)
        .where(F.col("ym") == ym)
        .select(*PATH_COLUMNS)
    )


def write_hits_parquet(
    spark: SparkSession,
    root: str,
    path: str,
    mode: str = "append",
    partition_by: tuple[str, ...] = ("ym",),
) -> DataFrame:
    """Write raw hits as Snappy Parquet partitioned by month; return the folder read back."""
    hits = read_as_is(spark, root, "nav_hits")
    write_parquet(hits, path, partition_by, mode)
    return spark.read.schema(hits.schema).parquet(path).select(*hits.columns)


def write_hits_table(
    spark: SparkSession,
    root: str,
    database: str,
    table: str,
    path: str,
    mode: str = "append",
) -> DataFrame:
    """Write raw hits into a month-partitioned catalog table; return the table read back."""
    hits = read_as_is(spark, root, "nav_hits")
    write_table(hits, database, table, path, ("ym",), mode)
    found = read_table(spark, database, table)
    return found.select(*hits.columns, *(c for c in found.columns if c not in hits.columns))


def hits_to_new_parquet_folder(spark: SparkSession, root: str) -> DataFrame:
    """``write_hits_parquet`` into a fresh folder under the work folder."""
    return write_hits_parquet(spark, root, fresh_path(spark, "hits-parquet"))


def hits_to_new_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """``write_hits_table`` into a fresh table and folder under the work folder."""
    path = fresh_path(spark, "hits-table")
    table = "hits_" + path.rsplit("-", 1)[-1]
    return write_hits_table(spark, root, "landing", table, path)


# A fresh sink read back holds exactly the raw hits.
HITS_READ_BACK_SQL = "SELECT * FROM nav_hits"
