"""Benchmark decontamination: find short test items inside long documents.

An item is contained if enough of its five-word shingles occur in a document. Comparing whole
signatures fails here, because a document has far more shingles than an item. So the search is
one-sided: an item is represented by its smallest shingle hashes (its MinHash sketch), and a
document that holds the item must hold some of them. Items are partitioned by size. For each size
the sketch is as large as needed to miss a contained item at most once in a million, and documents
too short to hold an item of that size are passed over. All pairs found are then verified by exact
containment.

Only DataFrame operations are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailflow.llm.scripts import SPACELESS
from trailflow.runtime import broadcast_if_small, cut_lineage

#: Share of an item's shingles that a document must hold.
CONTAINED = 0.8
SHINGLE_WORDS = 5
#: How often the sketches may miss an item that is contained to the least degree that counts.
MISS_RATE = 1e-6


def words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased; single characters in scripts without spaces."""
    spaced = F.regexp_replace(F.lower(text), f"([{SPACELESS}])", " $1 ")
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of all runs of ``size`` words; none for shorter texts."""
    return F.transform(
        F.array(words(text)),
        lambda w: F.when(
            F.size(w) >= size,
            F.array_distinct(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(1))),
                    lambda at: F.xxhash64(*(F.try_element_at(w, at + k) for k in range(size))),
                )
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )[0]


def documents_with_phrases(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Pairs ``doc, item`` where ``text`` holds all words of an item of one to four words in a row.

    Documents are cut into runs of just the lengths that such items have. Returns None without items.
    """
    short = items.withColumn("n_words", F.size(words(F.col("text"))))
    short = cut_lineage(short.where(F.col("n_words").between(1, SHINGLE_WORDS - 1)), "short-items")
    lengths = sorted(row.n_words for row in short.select("n_words").distinct().collect())
    if not lengths:
        return None
    runs = F.concat(*[shingles(F.col("text"), n) for n in lengths])
    whole = F.coalesce(*[F.when(F.col("n_words") == n, shingles(F.col("text"), n)) for n in lengths])
    phrases = short.select("item", F.explode(whole).alias("hash"))
    held = texts.select("doc", F.explode(runs).alias("hash"))
    return held.join(broadcast_if_small(phrases), "hash").select("doc", "item").distinct()


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINED,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The pairs of document and item where the document holds the item: both ids, ``containment``.

    Containment is the share of the item's distinct shingles that occur in the document, at least
    ``threshold``. Words are runs of letters and digits, or single characters in scripts without
    spaces; case, punctuation and white space don't count. An item of fewer than five words is held by
    documents with all its words in a row. Null and empty texts and null ids are in no pair. Repeated
    ids count as one document with all of their texts, and repeated rows change nothing.
    """
    items = items.select(items[item_id].alias("item"), items[item_text].alias("text")).where(
        F.col("item").isNotNull()
    )
    tests = cut_lineage(
        items.select("item", shingles(F.col("text")).alias("hashes"))
        .where(F.size("hashes") > 0)
        .withColumn("n_item", F.size("hashes")),
        "test-items",
    )
    # Whoever lacks at most 1 - threshold of n shingles holds one of any sketch of this size.
    never = F.col("n_item") - F.ceil(F.col("n_item") * threshold) + 1
    rarely = math.ceil(math.log(MISS_RATE) / math.log(1 - threshold)) if threshold < 1 else 1
    sketch = F.slice(F.array_sort("hashes"), 1, F.least(never, F.lit(rarely)).cast("int"))
    sketches = tests.select("item", "n_item", F.explode(sketch).alias("hash"))
    texts = docs.select(docs[id_column].alias("doc"), docs[text_column].alias("text")).where(
        F.col("doc").isNotNull()
    )
    held = texts.select("doc", shingles(F.col("text")).alias("hashes"))
    found = (
        held.select("doc", F.size("hashes").alias("n_doc"), F.explode("hashes").alias("hash"))
        .join(broadcast_if_small(sketches), "hash")
        .where(F.col("n_doc") >= F.col("n_item") * threshold)
        .select("doc", "item")
        .distinct()
    )
    candidates = cut_lineage(found, "contained-candidates")
    suspects = broadcast_if_small(candidates.select("doc").distinct())
    wanted = tests.select("item", "n_item", F.explode("hashes").alias("hash"))
    shared = (
        texts.join(suspects, "doc", "left_semi")
        .select("doc", F.explode(shingles(F.col("text"))).alias("hash"))
        .join(broadcast_if_small(wanted), "hash")
        .groupBy("doc", "item", "n_item")
        .agg(F.count_distinct("hash").alias("n_shared"))
    )
    share = F.col("n_shared") / F.col("n_item")
    pairs = (
        shared.join(candidates, ["doc", "item"], "left_semi")
        .where(share >= threshold)
        .select("doc", "item", share.alias("containment"))
    )
    phrases = documents_with_phrases(texts, items)
    if phrases is not None:
        pairs = pairs.unionByName(phrases.withColumn("containment", F.lit(1.0)))
        # An id that has both a short and a long text counts once.
        pairs = pairs.groupBy("doc", "item").agg(F.max("containment").alias("containment"))
    return pairs.select(
        F.col("doc").alias(id_column), F.col("item").alias(item_id), "containment"
    )
