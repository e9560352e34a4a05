"""Order-dependent building blocks that stay balanced when one key holds a large share of rows.

A plain ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to one task, so a hot
key (a shared kiosk login, a bot) becomes one straggler that sorts and spills a large slice of
the table. ``next_in_sequence`` splits each key into blocks, contiguous runs of its order, so the
window runs per (key, block); the last row of each block is then linked to the first row of the
key's next non-empty block through a table with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_block"
_HEAD = "_head"
_NEXT_HEAD = "_next_head"


def numeric_block(order_col: str, size: int) -> Column:
    """Block number ``floor(order / size)``; NULL and negative numbers belong to block 0.

    They sort first. A block of their own would make most keys span two blocks.
    """
    number = F.floor(F.col(order_col) / F.lit(size)).cast("bigint")
    return F.greatest(F.coalesce(number, F.lit(0)), F.lit(0)).cast("bigint")


def next_in_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    carry: Sequence[str],
    output: str = "next",
    distinct_on: str | None = None,
) -> DataFrame:
    """Add struct column ``output`` holding the ``carry`` columns of each row's successor.

    Rows are grouped by ``keys`` (NULL keys form their own group) and ordered by the ``order``
    columns ascending, NULLs first (Spark's default), which must give a total order. ``block``
    must be non-decreasing along ``order`` within a key; rows of one key and block are windowed
    together. ``output`` is NULL for the last row of a key.

    When ``distinct_on`` names a column that ends ``order``, rows repeating its value next to
    each other (replayed copies, identical in every column) are dropped first, within the same
    window and without another shuffle.
    """
    keys = list(keys)
    carried = F.struct(*[F.col(c) for c in carry])
    x = df.withColumn(_BLOCK, block)
    w = Window.partitionBy(*keys, _BLOCK).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    if distinct_on is not None:
        repeated = F.lag(F.col(distinct_on)).over(w) == F.col(distinct_on)
        x = (
            x.withColumn("_copy", F.coalesce(repeated, F.lit(False)))
            .where(~F.col("_copy"))
            .drop("_copy")
        )
    x = x.withColumn(output, F.lead(carried).over(w))

    # First row of every (key, block), found with a map-side partial aggregate on the input:
    # the minimum of the order columns followed by the carried values. Replayed copies are
    # identical, so they do not change the minimum.
    order_cols = [f"_o{i}" for i in range(len(order))]
    firsts = (
        df.withColumn(_BLOCK, block)
        .select(
            *keys,
            _BLOCK,
            # (is not NULL, value) sorts NULL first, as the window does.
            *[F.struct(F.col(c).isNotNull(), F.col(c)).alias(n) for c, n in zip(order, order_cols)],
            carried.alias(_HEAD),
        )
        .groupBy(*keys, _BLOCK)
        .agg(F.min(F.struct(*order_cols, _HEAD)).alias("_first"))
        .select(*keys, _BLOCK, F.col(f"_first.{_HEAD}").alias(_HEAD))
    )
    links = (
        firsts.withColumn(
            _NEXT_HEAD, F.lead(_HEAD).over(Window.partitionBy(*keys).orderBy(_BLOCK))
        )
        .where(F.col(_NEXT_HEAD).isNotNull())
        .select(*[F.col(k).alias(f"_link_{i}") for i, k in enumerate(keys)], _BLOCK, _NEXT_HEAD)
        .withColumnRenamed(_BLOCK, "_link_block")
    )

    inner = x.where(F.col(output).isNotNull())
    tails = x.where(F.col(output).isNull())
    cond = [tails[k].eqNullSafe(links[f"_link_{i}"]) for i, k in enumerate(keys)]
    cond.append(tails[_BLOCK].eqNullSafe(links["_link_block"]))
    stitched = (
        tails.join(links, on=cond, how="left")
        .withColumn(output, F.col(_NEXT_HEAD))
        .select(*x.columns)
    )
    return inner.unionByName(stitched).drop(_BLOCK)

