"""Exact quantiles per group that never gather a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.runtime import broadcast_if_small, cut_lineage


def exact_quantiles(
    rows: DataFrame, group: str, value: str, quantiles: Mapping[str, float], width: int
) -> DataFrame:
    """``group``, ``n`` and one double per entry of ``quantiles`` (name to share).

    The quantile at share q is the value at position q * (n - 1) in ascending order, linear between
    neighbours. ``value`` is a bigint without NULLs. A histogram with bins of ``width`` tells which
    bins hold the wanted positions, and only their values are ranked. So a group may have any
    number of rows: tasks see its bins, and the distinct values of one bin.
    """
    rows = cut_lineage(rows.select(F.col(group).alias("g"), F.col(value).alias("v")), "values")
    rows = rows.withColumn("bin", F.floor(F.col("v") / width))
    bins = rows.groupBy("g", "bin").agg(F.count(F.lit(1)).alias("size"))
    upto = Window.partitionBy("g").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.select(
        "g",
        "bin",
        (F.sum("size").over(upto) - F.col("size")).alias("start"),
        F.sum("size").over(upto).alias("end"),
        F.sum("size").over(Window.partitionBy("g")).alias("n"),
    )
    places = {name: (F.col("n") - 1) * share for name, share in quantiles.items()}
    wanted = F.lit(False)
    for place in places.values():
        wanted |= (F.col("start") <= F.ceil(place)) & (F.col("end") > F.floor(place))
    bins = cut_lineage(bins.where(wanted).drop("end"), "quantile-bins")
    values = (
        rows.join(broadcast_if_small(bins), ["g", "bin"])
        .groupBy("g", "bin", "start", "n", "v")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    within = Window.partitionBy("g", "bin").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumn("end", F.col("start") + F.sum("size").over(within)).withColumn(
        "start", F.col("end") - F.col("size")
    )

    def at(place: F.Column) -> F.Column:
        return F.max(F.when((F.col("start") <= place) & (place < F.col("end")), F.col("v")))

    found = ranked.groupBy("g", "n").agg(
        *(at(F.floor(place)).alias(f"{name}_low") for name, place in places.items()),
        *(at(F.ceil(place)).alias(f"{name}_high") for name, place in places.items()),
    )
    return found.select(
        F.col("g").alias(group),
        "n",
        *(
            (
                F.col(f"{name}_low")
                + (F.col(f"{name}_high") - F.col(f"{name}_low")) * (place - F.floor(place))
            ).alias(name)
            for name, place in places.items()
        ),
    )
