"""Graph measures on the weighted screen graph: hop distance and reach probability to a target.

Both run as iterative Spark jobs over edge tables whose size is bounded by the number of
distinct screen pairs. Every iteration is cut from its lineage with a reliable checkpoint, so
plans stay small however many iterations the graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trailflow.runtime import BROADCAST_MAX_ROWS, cut_lineage, session_settings, small_iterations


def _screens(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(F.col("src").alias("screen"))
        .union(pairs.select(F.col("dst").alias("screen")))
        .distinct()
    )


def hops_to_target(pairs: DataFrame, target: str, max_iterations: int = 10_000) -> DataFrame:
    """Fewest edges from each screen to ``target``; see ``_hops_to_target``."""
    edges = cut_lineage(
        pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct(),
        "hops",
    )
    with session_settings(pairs.sparkSession, small_iterations(edges.count())):
        return cut_lineage(_hops_to_target(edges, target, max_iterations), "hops")


def _hops_to_target(edges: DataFrame, target: str, max_iterations: int) -> DataFrame:
    """Fewest edges from each screen to ``target`` over directed ``src, dst`` pairs.

    Breadth-first search backwards from the target: each round joins the current frontier with
    the edges into it and drops screens already reached. Returns ``screen, hops int`` for every
    screen occurring in ``pairs``, NULL where the target is unreachable.
    """
    spark = edges.sparkSession
    frontier = spark.createDataFrame([(target, 0)], "screen string, hops int")
    levels = [frontier]
    reached = frontier
    for k in range(1, max_iterations + 1):
        step = (
            edges.join(frontier, edges["dst"] == frontier["screen"])
            .select(F.col("src").alias("screen"))
            .distinct()
            .join(reached.select("screen"), "screen", "left_anti")
            .withColumn("hops", F.lit(k).cast("int"))
        )
        found = Observation(f"hops-{k}")
        step = cut_lineage(step.observe(found, F.count(F.lit(1)).alias("n")), "hops")
        if not found.get.get("n"):
            return _screens(edges).join(reached, "screen", "left").select("screen", "hops")
        levels.append(step)
        reached = levels[0]
        for lv in levels[1:]:
            reached = reached.unionByName(lv)
        frontier = step
    raise RuntimeError(f"screens remain to be reached after {max_iterations} hops")


def reach_probability(
    matrix: DataFrame, target: str, tolerance: float = 1e-13, max_squarings: int = 64
) -> DataFrame:
    """Reach probability of ``target`` from each screen; see ``_reach_probability``."""
    m = cut_lineage(matrix.select("src", "dst", F.col("p").cast("double").alias("p")), "reach")
    # Every power of the matrix has at most (screens + 1)^2 entries, and a squaring forms at
    # most (screens + 1)^3 products.
    screens = _screens(m).count()
    bound = (screens + 1) ** 2
    with session_settings(matrix.sparkSession, small_iterations((screens + 1) ** 3)):
        return cut_lineage(
            _reach_probability(m, target, tolerance, max_squarings, bound <= BROADCAST_MAX_ROWS),
            "reach",
        )


def _reach_probability(
    matrix: DataFrame, target: str, tolerance: float, max_squarings: int, small: bool
) -> DataFrame:
    """Probability that a walk following ``p(src, dst)`` from each screen ever reaches ``target``.

    This is the least non-negative solution of ``prob(target) = 1`` and
    ``prob(s) = sum_d p(s, d) prob(d)``. The target is made absorbing and the transition
    matrix ``Q`` is squared repeatedly: after ``j`` squarings ``Q^(2^j)[s, target]`` is the
    chance of having arrived within ``2^j`` steps, which increases to the answer. A screen
    with no path to the target never gains a target entry, so its probability is exactly 0.
    Squaring stops once the target column changes by less than ``tolerance``. The matrix is
    bounded by the number of screen pairs; it is broadcast to the squaring join when its row
    count allows. Returns ``screen, prob double`` for every screen occurring in ``matrix``.
    """
    spark = matrix.sparkSession
    q = matrix.where(F.col("src") != F.lit(target)).select(
        "src", "dst", F.col("p").cast("double").alias("p")
    )
    absorbing = spark.createDataFrame([(target, target, 1.0)], "src string, dst string, p double")
    m = cut_lineage(q.unionByName(absorbing), "reach")
    parts = int(matrix.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for i in range(max_squarings):
        a = m.repartition(parts, "src").select(
            F.col("src"), F.col("dst").alias("_mid"), F.col("p").alias("_pa")
        )
        b = m.select(F.col("src").alias("_mid"), F.col("dst"), F.col("p").alias("_pb"))
        if small:
            b = F.broadcast(b)
        squared = a.join(b, "_mid").groupBy("src", "dst").agg(
            F.sum(F.col("_pa") * F.col("_pb")).alias("p")
        )
        # The change of the target column is observed while the squared matrix is written.
        old = m.where(F.col("dst") == F.lit(target)).select(
            F.col("src").alias("_s"), F.col("p").alias("_old")
        )
        if small:
            old = F.broadcast(old)
        delta = F.when(
            F.col("dst") == F.lit(target), F.abs(F.col("p") - F.coalesce("_old", F.lit(0.0)))
        )
        watch = Observation(f"reach-{i}")
        observed = (
            squared.join(old, (squared["src"] == old["_s"]) & (squared["dst"] == F.lit(target)), "left")
            .withColumn("_delta", delta)
            .observe(watch, F.max("_delta").alias("change"))
            .select("src", "dst", "p")
        )
        m = cut_lineage(observed, "reach")
        change = watch.get.get("change")
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"reach probabilities still change after {max_squarings} squarings")
    col = m.where(F.col("dst") == F.lit(target)).select(
        F.col("src").alias("screen"), F.col("p").alias("_prob")
    )
    return (
        _screens(matrix)
        .join(col, "screen", "left")
        .select("screen", F.coalesce("_prob", F.lit(0.0)).cast("double").alias("prob"))
    )
