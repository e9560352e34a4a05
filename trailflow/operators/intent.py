"""Chance that a customer reaches a screen soon, learnt from what earlier weeks led to."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.operators.models import saved_model
from trailflow.operators.navigation import dedupe_hits
from trailflow.runtime import cut_lineage

#: Activity is counted over these last days, and over all time.
SPANS = (7, 30, None)
FEATURES = [f"{kind}_{span or 'all'}" for span in SPANS for kind in ("hits", "arrivals")]


def _known(as_of: dt.datetime) -> Column:
    """Whether a hit had happened and was loaded by ``as_of``."""
    return (F.col("hit_ts") < F.lit(as_of)) & (F.col("loaded_at") < F.lit(as_of))


def examples(hits: DataFrame, target: str, as_of: dt.datetime, days: int, weeks_back: int) -> DataFrame:
    """Each customer's activity as known at ``as_of`` and at ``weeks_back`` earlier dates.

    The dates lie ``days`` apart. ``label`` is whether the customer then reached ``target`` within
    ``days``, as far as known at ``as_of``; it is NULL at ``as_of`` itself. All dates are counted in one
    pass over the hits. Returns ``customer_id, steps_back, label`` and ``FEATURES``.
    """
    within = dt.timedelta(days=days)
    known = dedupe_hits(
        hits.where(_known(as_of)).select(
            "hit_id", "customer_id", "hit_ts", "loaded_at", (F.col("screen_name") == target).alias("arrival")
        )
    )
    sums = []
    for back in range(weeks_back + 1):
        date = as_of - back * within
        for span in SPANS:
            recent = F.col("hit_ts") >= F.lit(date - dt.timedelta(days=span)) if span else F.lit(True)
            counted = _known(date) & recent
            sums.append(F.count_if(counted).alias(f"hits_{span or 'all'}_{back}"))
            sums.append(F.count_if(counted & F.col("arrival")).alias(f"arrivals_{span or 'all'}_{back}"))
        soon = (F.col("hit_ts") >= F.lit(date)) & (F.col("hit_ts") < F.lit(date + within))
        sums.append(F.count_if(soon & F.col("arrival")).alias(f"soon_{back}"))
    customers = cut_lineage(known.groupBy("customer_id").agg(*sums), "activity")
    dates = [
        customers.where(F.col(f"hits_all_{back}") > 0).select(
            "customer_id",
            F.lit(back).alias("steps_back"),
            F.when(F.lit(back > 0), (F.col(f"soon_{back}") > 0).cast("double")).alias("label"),
            *[F.log1p(f"{name}_{back}").alias(name) for name in FEATURES],
        )
        for back in range(weeks_back + 1)
    ]
    return reduce(DataFrame.unionByName, dates)


def intent_scores(
    hits: DataFrame, target: str, as_of: dt.datetime, days: int = 7, weeks_back: int = 4
) -> DataFrame:
    """Chance from 0 to 1 that each customer known at ``as_of`` reaches ``target`` within ``days``.

    The model learns from ``weeks_back`` earlier dates what activity came before an arrival, and knows
    at each date only what was loaded by then. If there was no hit by any of them, all scores are 0.5.
    """
    rows = examples(hits, target, as_of, days, weeks_back)
    past, present = rows.where("steps_back > 0"), rows.where("steps_back = 0")
    if past.isEmpty():
        return present.select("customer_id", F.lit(0.5).alias("score"))
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.001)]
    model = saved_model(hits.sparkSession, Pipeline(stages=stages).fit(past), "intent-model")
    scored = model.transform(present)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("score"))
