"""Table sources and sinks: raw Parquet folders, catalog tables, partition-pruned reads.

Readers return lazy DataFrames, so Catalyst pushes filters and column pruning into the scan.
Sinks write Snappy Parquet and keep the catalog definition in step with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow import schemas


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under a folder holding one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root``; known tables are read with their declared schema."""
    reader = spark.read
    ddl = schemas.TABLES.get(name)
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(root, name))


def read_as_is(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` with the columns its files have, new ones included."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Resolve a table registered in the catalog by database and name."""
    return spark.table(f"`{database}`.`{table}`")


def month_value(month: int | str) -> str:
    """A ``yyyyMM`` partition value from a bare number (202311) or a string ('202311')."""
    text = str(month).strip()
    if len(text) != 6 or not text.isdigit():
        raise ValueError(f"expected a yyyyMM month, got {month!r}")
    return text


def read_partitions(
    spark: SparkSession, database: str, table: str, column: str, values: Sequence[int | str]
) -> DataFrame:
    """Read only the partitions of a catalog table whose ``column`` is one of ``values``.

    The values are compared as strings, the type of ``yyyyMM`` partition keys, so the filter is
    resolved against the catalog's partition list and only matching folders are listed and read.
    """
    wanted = [str(v) for v in values]
    return read_table(spark, database, table).where(F.col(column).isin(wanted))


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    ddl: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Register existing Parquet data at ``path`` as an external catalog table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({ddl}) USING parquet{parts} "
        f"LOCATION '{path}'"
    )
    if partition_by:
        spark.sql(f"ALTER TABLE `{database}`.`{table}` RECOVER PARTITIONS")


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ("ym",), mode: str = "append"
) -> None:
    """Write Snappy-compressed Parquet, one subfolder per partition value.

    ``mode`` is ``append``, ``overwrite`` or ``error`` (fail if the folder already has data).
    """
    if mode not in ("append", "overwrite", "error"):
        raise ValueError(f"mode must be append, overwrite or error, got {mode!r}")
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _ddl_of(df: DataFrame, columns: Sequence[str]) -> str:
    fields = {f.name: f for f in df.schema.fields}
    return ", ".join(f"`{c}` {fields[c].dataType.simpleString()}" for c in columns)


def write_table(
    df: DataFrame,
    database: str,
    table: str,
    path: str,
    partition_by: Sequence[str] = ("ym",),
    mode: str = "append",
) -> None:
    """Write ``df`` into a partitioned catalog table, creating or updating its definition.

    ``append`` adds rows; ``replace`` overwrites only the partitions present in ``df``. Input
    columns the table lacks are added as nullable columns first; a column whose type differs
    from the table's is rejected before anything is written.
    """
    spark = df.sparkSession
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be append or replace, got {mode!r}")
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        data_cols = [c for c in df.columns if c not in partition_by]
        (
            df.limit(0)
            .select(*data_cols, *partition_by)
            .write.format("parquet")
            .option("path", path)
            .option("compression", "snappy")
            .partitionBy(*partition_by)
            .saveAsTable(f"{database}.{table}")
        )
    # Types compare without nullability flags, which Parquet tables do not keep.
    current = {f.name: f.dataType.simpleString() for f in spark.table(name).schema.fields}
    changed = [
        f.name
        for f in df.schema.fields
        if f.name in current and current[f.name] != f.dataType.simpleString()
    ]
    if changed:
        raise ValueError(f"column types differ from {database}.{table}: {changed}")
    added = [c for c in df.columns if c not in current]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl_of(df, added)})")
    order = spark.table(name).columns
    aligned = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in order])
    aligned = aligned.select(
        *[
            F.col(f.name).cast(f.dataType).alias(f.name)
            for f in spark.table(name).schema.fields
        ]
    )
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    try:
        if mode == "replace":
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        aligned.write.option("compression", "snappy").insertInto(name, overwrite=mode == "replace")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    spark.catalog.refreshTable(f"{database}.{table}")
