"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder with the tables
``labels`` and ``benchmark``. All stages but the last return the columns of ``documents``. Between
stages the documents are written to the shared work folder, so that a lost executor costs one
stage's tasks at most. Documents without an id are never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.llm import byte_pairs, containment, exact_duplicates, similarity_join, toxicity
from trailflow.llm.queries import documents, labelled_documents, ranks_path
from trailflow.runtime import broadcast_if_small, cut_lineage


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``rejected``."""
    ids = cut_lineage(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not.

    The model learns from the labelled documents of the whole table, so that it doesn't depend on
    what earlier stages keep.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = toxicity.score_toxicity(docs, labelled_documents(documents(spark, sf_dir), labels))
    return without(docs, scores.where("predicted = 1"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    return without(docs, exact_duplicates.exact_duplicates(docs).where("not kept"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id."""
    classes = similarity_join.similar_documents(docs)
    return without(docs, classes.where(F.col("doc_id") != F.col("class_id")))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, containment.contained_items(docs, items))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return byte_pairs.encode(docs, ranks_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
