"""Exact deduplication over an extendible-hash index kept in the shared work folder.

A text's key is a 64-bit hash. The index directory starts with one bucket; as long as a bucket
holds more keys than its capacity, the directory doubles and the bucket splits by one more bit.
The outcome doesn't depend on the order in which keys arrive, so it is computed at once from a
histogram of key prefixes. Equal texts are found by grouping on key and text, so texts that only
share a key stay apart, and each distinct text has one entry. The directory then lays the entries out
in files. Copies are counted before they are shuffled, so a text with very many copies is no hot spot.

Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.runtime import cut_lineage, fresh_path

#: Keys that a bucket may hold before it splits.
BUCKET_CAPACITY = 1_000_000
#: The directory has at most 2 ** MOST_BITS buckets.
MOST_BITS = 12


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """``prefix``, ``bits``, ``bucket``: where the keys that start with ``prefix`` are kept.

    ``keys`` has a ``key`` column. A bucket is named by its ``bits`` leading bits, moved up so
    that buckets sort as their keys do. A bucket that is still too full at ``MOST_BITS`` stays so.
    """
    prefixes = keys.groupBy(key_prefix(F.col("key")).alias("prefix")).count()
    # For each depth of the directory, the load of the bucket that each prefix falls into.
    depths = prefixes.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS))))
    width = F.expr(f"cast(power(2, {MOST_BITS} - bits) as int)")
    named = depths.withColumn("bucket", F.col("prefix") - F.col("prefix") % width)
    load = F.sum("count").over(Window.partitionBy("bits", "bucket"))
    fits = named.withColumn("load", load).where(
        (F.col("load") <= capacity) | (F.col("bits") == MOST_BITS)
    )
    return fits.groupBy("prefix").agg(
        F.min("bits").alias("bits"), F.min_by("bucket", "bits").alias("bucket")
    )


def key_prefix(key: F.Column) -> F.Column:
    """The leading bits of a key, by which the directory is addressed."""
    return F.shiftrightunsigned(key, 64 - MOST_BITS).cast("int")


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """One row per document: which equal text stays, and how many there are.

    Columns: the id, ``keep_id`` (the largest id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` (lowercase hex of the UTF-8 bytes). Texts are equal if their bytes are; a null
    text counts as empty. Rows that repeat an id with the same text count as documents of their
    own and are kept or dropped together. A null id stays only if all equal texts have null ids.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    texts = docs.select(docs[id_column].alias("id"), text.alias("text"))
    key, digest = F.xxhash64("text"), F.sha2("text", 256)
    rows = cut_lineage(
        texts.select("id", key.alias("key"), digest.alias("digest")), "duplicate-keys"
    )
    entries = (
        texts.groupBy(key.alias("key"), "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", digest.alias("digest"), "keep_id", "group_size")
    )
    index = write_index(entries, bucket_directory(rows, capacity))
    found = rows.join(index, ["key", "digest"])
    return found.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def write_index(entries: DataFrame, directory: DataFrame) -> DataFrame:
    """Write the entries into bucket files of the shared folder and return a plan reading them.

    The directory has at most 2 ** MOST_BITS rows, so every task can hold it. Each file covers a
    range of buckets in key order, and its statistics let readers skip it.
    """
    spark = entries.sparkSession
    path = fresh_path(spark, "duplicate-index")
    placed = entries.withColumn("prefix", key_prefix(F.col("key"))).join(
        F.broadcast(directory), "prefix"
    )
    (
        placed.drop("prefix", "bits")
        .repartitionByRange("bucket", "key")
        .sortWithinPartitions("bucket", "key")
        .write.parquet(path)
    )
    return spark.read.parquet(path).drop("bucket")
