"""Models over navigation data: a first-order next-screen model and a session conversion model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.runtime import fresh_path


def next_screen(matrix: DataFrame) -> DataFrame:
    """Maximum-likelihood next screen per ``src`` from transition counts ``src, dst, n``.

    ``predicted`` is the dst with the largest count, ties going to the smallest dst; ``p`` is
    its share of the ``n_src`` edges leaving ``src``.
    """
    best = matrix.groupBy("src").agg(
        F.min(F.struct((-F.col("n")).alias("_neg"), F.col("dst"))).alias("_best"),
        F.sum("n").cast("bigint").alias("n_src"),
    )
    return best.select(
        "src",
        F.col("_best.dst").alias("predicted"),
        ((-F.col("_best._neg")) / F.col("n_src")).cast("double").alias("p"),
        "n_src",
    )


def first_screens(hits: DataFrame, count: int = 3) -> DataFrame:
    """Screens at hit numbers 1..``count`` of each (customer, session), by aggregation.

    Returns ``customer_id, session, screen_1 .. screen_<count>``; a missing hit gives NULL.
    """
    h = hits.where(F.col("session").isNotNull() & F.col("hitnumber").between(1, count))
    aggs = [
        F.min(F.when(F.col("hitnumber") == k, F.struct("hit_id", "screen_name"))).alias(f"_h{k}")
        for k in range(1, count + 1)
    ]
    out = h.groupBy("customer_id", "session").agg(*aggs)
    return out.select(
        "customer_id",
        "session",
        *[F.col(f"_h{k}.screen_name").alias(f"screen_{k}") for k in range(1, count + 1)],
    )


def saved_model(spark: SparkSession, fitted: PipelineModel, name: str) -> PipelineModel:
    """``fitted`` as saved in the work folder and loaded again, to score with.

    It is the artefact a scoring job would load, and unlike the fitted object it carries no training
    summary tied to the session, which can't be sent to tasks once the session has observed a metric.
    """
    location = fresh_path(spark, name)
    fitted.write().save(location)
    return PipelineModel.load(location)


def conversion_model(
    sessions: DataFrame,
    categorical: list[str],
    label: str = "label",
    test_share: float = 0.2,
) -> DataFrame:
    """Train a logistic model of ``label`` on one-hot ``categorical`` columns and score all rows.

    Sessions are split into training and held-out sets by a hash of their key, so the split is
    stable across runs. Returns every session with ``score`` and ``held_out``. ``sessions`` is read
    several times; write it to a table first if it is expensive.
    """
    in_test = F.pmod(F.xxhash64("customer_id", "session"), F.lit(1000)) < int(test_share * 1000)
    filled = sessions.fillna("(none)", subset=categorical).withColumn("held_out", in_test)
    stages = [
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_i" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_v" for c in categorical], outputCol="features"),
        LogisticRegression(labelCol=label, featuresCol="features", maxIter=50, regParam=0.01),
    ]
    fitted = Pipeline(stages=stages).fit(filled.where(~F.col("held_out")))
    model = saved_model(sessions.sparkSession, fitted, "conversion-model")
    return model.transform(filled).select(
        "customer_id",
        "session",
        F.col(label).cast("int").alias(label),
        F.element_at(vector_to_array(F.col("probability")), 2).alias("score"),
        "held_out",
    )


def ranking_quality(scored: DataFrame, label: str = "label") -> float:
    """Area under the ROC curve of ``score`` on the held-out rows: 0.5 is chance, 1 is perfect."""
    judge = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="score")
    return judge.evaluate(scored.where("held_out"))
