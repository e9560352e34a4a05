"""Table checks that return report DataFrames: column sets and partition presence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def check_columns(df: DataFrame, expected: Sequence[str], exact: bool = True) -> DataFrame:
    """Compare a table's column names with ``expected``; reads only the analysed schema.

    One row per name in either set: ``column, status, passed`` with status ``ok``, ``missing``
    (expected only) or ``extra`` (table only). Names compare case-sensitively; order, repeats
    and types are ignored. ``passed`` holds when nothing is missing and, if ``exact``, nothing
    is extra.
    """
    want, have = set(expected), set(df.columns)
    rows = [(c, "ok") for c in sorted(want & have)]
    rows += [(c, "missing") for c in sorted(want - have)]
    rows += [(c, "extra") for c in sorted(have - want)]
    passed = not (want - have) and (not exact or not (have - want))
    report = [(c, s, passed) for c, s in rows]
    return df.sparkSession.createDataFrame(report, "column string, status string, passed boolean")


def columns_match(df: DataFrame, expected: Sequence[str], exact: bool = True) -> bool:
    """Whether ``check_columns`` passes."""
    want, have = set(expected), set(df.columns)
    return not (want - have) and (not exact or not (have - want))


def check_partitions(
    spark: SparkSession, table: str, key: str, values: Sequence[object] | None = None
) -> DataFrame:
    """Whether partition values of catalog ``table`` hold rows: ``value string, present``.

    Requested values are cast to the key's type and compared in Spark, with the filter on the
    partition column, so only matching partitions are listed and read. A registered partition
    without rows is absent. Without values, one row with ``value`` NULL says whether ``key`` is
    a partition column of the table.
    """
    if not values:
        is_key = any(c.name == key and c.isPartition for c in spark.catalog.listColumns(table))
        return spark.createDataFrame([(None, is_key)], "value string, present boolean")
    data = spark.table(table)
    key_type = data.schema[key].dataType
    asked = spark.createDataFrame(
        [(str(v),) for v in dict.fromkeys(values)], "value string"
    ).withColumn("_typed", F.col("value").cast(key_type))
    typed = [F.lit(str(v)).cast(key_type) for v in values]
    found = data.where(F.col(key).isin(typed)).select(F.col(key).alias("_typed")).distinct()
    found = found.withColumn("_hit", F.lit(True))
    return asked.join(F.broadcast(found), "_typed", "left").select(
        "value", F.coalesce("_hit", F.lit(False)).alias("present")
    )
