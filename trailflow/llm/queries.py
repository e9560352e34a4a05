"""The corpus operators applied to the tables ``documents``, ``labels``, ``benchmark``, ``embeddings``.

Each function takes the session and the folder that holds the tables as Parquet. Tokenizer files
come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.llm import (
    byte_pairs,
    containment,
    exact_duplicates,
    fingerprints,
    language,
    line_templates,
    passages,
    secrets,
    similarity_join,
    target_sampling,
    token_counts,
    toxicity,
    vector_codes,
)
from trailflow.runtime import broadcast_if_small, cut_lineage


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no model learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the ``lang`` column of those not held out."""
    docs = documents(spark, folder)
    found = language.identify_languages(docs, docs.where(~held_out(docs["doc_id"])))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def token_id_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the bytes."""
    encoded = byte_pairs.encode(documents(spark, folder), ranks_path())
    return byte_pairs.decode(encoded, ranks_path()).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return containment.contained_items(documents(spark, folder), items)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that occur in several documents, and which of them to remove."""
    return passages.repeated_passages(documents(spark, folder))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and their places as ``kind:start:end``."""
    found = secrets.find_secrets(documents(spark, folder))

    def joined(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    base = F.filter("secrets", lambda s: ~s["learned"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of greedy longest-match tokens of every document."""
    return token_counts.count_tokens(documents(spark, folder), ranks_path())


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays among those with the same text."""
    return exact_duplicates.exact_duplicates(documents(spark, folder))


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near copies and the number of similar documents."""
    return similarity_join.similar_documents(documents(spark, folder))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the labelled documents that aren't held out."""
    known = labels.select("doc_id", "toxic").where(
        F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))
    )
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of those not held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = toxicity.score_toxicity(docs, labelled_documents(docs, labels))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "evidence"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the component of near duplicates it is in."""
    found = fingerprints.near_duplicates(documents(spark, folder))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def vector_code_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector in hexadecimal, its error and that of all vectors with its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    codes, books = vector_codes.compress(vectors, keep=("label",))
    codes = cut_lineage(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    return codes.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The importance of every document for a corpus like the benchmark, and which are drawn."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return target_sampling.resample(documents(spark, folder), items)
