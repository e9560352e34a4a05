"""Session-level helpers: the shared work folder, lineage cuts and fresh output locations.

Jobs that write intermediate or final data put it under the folder the cluster names in
``spark.checkpoint.dir`` (a shared filesystem on a real cluster). Nothing here falls back to a
machine-local temporary folder: when the setting is missing the caller must provide one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

#: Largest row count a derived lookup table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
#: Largest size of its values, about as they lie in memory.
BROADCAST_MAX_BYTES = 128 * 2**20


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise ValueError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work folder for one run of a job."""
    return f"{work_dir(spark)}/trailflow/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and return a plan reading it.

    Used by iterative operators whose plans would otherwise grow with every iteration. The
    table survives the loss of any executor, and writing it runs the plan once (an eager
    reliable checkpoint runs it twice: once to count, once to write).
    """
    spark = df.sparkSession
    path = fresh_path(spark, f"lineage-{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def written_for_now(df: DataFrame, name: str = "step") -> Iterator[DataFrame]:
    """``cut_lineage`` for the duration of a block; the table written for it is deleted afterwards.

    Nothing that still reads the table may leave the block.
    """
    import pyarrow.fs as pafs

    path = fresh_path(df.sparkSession, f"lineage-{name}")
    df.write.parquet(path)
    yield df.sparkSession.read.schema(df.schema).parquet(path)
    fs, folder = pafs.FileSystem.from_uri(path)
    fs.delete_dir(folder)


def value_bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes, by its content where its length varies."""
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        fixed = isinstance(kind.elementType, (NumericType, BooleanType, DatetimeType))
        sizes = F.transform(value, lambda x: value_bytes(x, kind.elementType).cast("bigint"))
        size = F.size(value) * 8 if fixed else F.aggregate(sizes, F.lit(0).cast("bigint"), add)
    elif isinstance(kind, StructType):
        size = reduce(add, (value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(0))
    elif isinstance(kind, MapType):
        keys, values = ArrayType(kind.keyType), ArrayType(kind.valueType)
        size = value_bytes(F.map_keys(value), keys) + value_bytes(F.map_values(value), values)
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(0)) + 8


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``df`` with a broadcast hint if it has at most so many rows and bytes, else unchanged.

    Both are measured (one job), so the broadcast side has a proven size; larger tables fall back
    to a shuffle join. Materialise ``df`` first if it is expensive.
    """
    row = reduce(add, (value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(row.cast("bigint"))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def small_iterations(work_bound: int, work_per_partition: int = 1_000_000) -> dict[str, str]:
    """Settings for loops of many small jobs, each touching at most ``work_bound`` rows.

    Re-planning every tiny stage at run time costs more than it saves there, and the shuffle
    width follows the bound (one partition per ``work_per_partition`` rows), so a loop over a
    few thousand rows runs a few tasks per stage while a large graph still spreads out.
    """
    partitions = max(1, min(4096, work_bound // work_per_partition + 1))
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(partitions),
    }


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``trailflow`` importable by the executors' Python workers, once per context.

    Operators that run Python on executors (zip reading, object writes, message clients, fetch
    functions) call this first. The package is zipped into the shared work folder and added
    with ``addPyFile``, so it reaches every executor whatever the workers' own path holds.
    """
    import io
    import os
    import zipfile

    import pyarrow.fs as pafs

    sc = spark.sparkContext
    context = f"{sc.applicationId}"
    if context in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, names in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("trailflow", os.path.relpath(full, package_dir))
                    zf.write(full, arc)
    target = f"{fresh_path(spark, 'pyfiles')}/trailflow.zip"
    fs, path = pafs.FileSystem.from_uri(target)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(context)
