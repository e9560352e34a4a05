"""Joins and rankings that stay balanced when few keys hold most rows, or all rows share one order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailflow.runtime import broadcast_if_small, cut_lineage

#: A key is hot if it has more than one in so many of all rows, so at most so many keys are hot.
HOT_SHARE = 10_000


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``lookup`` on ``key``, where ``count`` tells how often it occurs.

    ``lookup`` has one row per key. Hot keys are broadcast: by their share there are never more than
    ``HOT_SHARE``, however many rows there are. All others meet in a shuffle, in which no key has
    many rows. Both inputs are read twice and should be materialised. Null keys are left out.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    hot = lookup.where(F.col(count) * HOT_SHARE > total)
    rest = lookup.where(F.col(count) * HOT_SHARE <= total)
    frequent = rows.join(F.broadcast(hot), key)
    cold = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key)
    return frequent.unionByName(cold)


def join_copied(rows: DataFrame, wide: DataFrame, key: str, per_copy: int = 500) -> DataFrame:
    """Inner join of ``rows`` with ``wide``, whose rows are unique in ``key`` and large.

    A wide row that many rows need is copied once for every ``per_copy`` of them, and they are dealt
    to its copies, so no task gets all rows of a frequent key. ``rows`` is read twice.
    """
    needed = rows.groupBy(key).agg(F.floor(F.count(F.lit(1)) / per_copy).alias("_copies"))
    needed = broadcast_if_small(cut_lineage(needed, "copies"))
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies"))).alias("_copy")
    copies = wide.join(needed, key).select(*wide.columns, each)
    dealt = rows.join(needed, key).withColumn(
        "_copy", F.pmod(F.xxhash64(*rows.columns), F.col("_copies") + 1)
    )
    return dealt.drop("_copies").join(copies, [key, "_copy"]).drop("_copy")


def with_first_ranks(
    rows: DataFrame, order: Sequence[Column], most: int, output: str = "rank"
) -> DataFrame:
    """``rows`` with their rank 1, 2, ... in ``order`` over the whole table; null beyond ``most``.

    The rows are dealt to ranges of the order. A range's first rank follows from the sizes of those
    before it, so each is ranked on its own, and only those that reach the first ``most`` ranks are.
    ``rows`` is read twice and should be materialised.
    """
    dealt = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    dealt = cut_lineage(dealt, "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    placed = dealt.join(F.broadcast(starts), "_range")
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_start")
    head = placed.where(F.col("_start") < most).withColumn(output, rank)
    head = head.withColumn(output, F.when(F.col(output) <= most, F.col(output)).cast("bigint"))
    tail = placed.where(F.col("_start") >= most).withColumn(output, F.lit(None).cast("bigint"))
    return head.unionByName(tail).drop("_range", "_start")
