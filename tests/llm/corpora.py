"""Small invented corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int, syllables: str = "ba ke lo mi nu ra se ti vo du") -> str:
    """Made-up words, different for each seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(words)
    )


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """A documents table of these ids and texts, with columns that clash with working names."""
    rows = [(i, t, None, None, None) for i, t in texts]
    df = spark.createDataFrame(rows, SCHEMA)
    clashing = ("id", "key", "hash", "same", "at", "prefix", "size", "kept", "score", "component")
    return df.selectExpr("*", *(f"'x' as {name}" for name in clashing))


#: Null and empty texts, one without words, a very long one, ties and a null id.
ODD_TEXTS: list[tuple[int | None, str | None]] = [
    (1, None),
    (2, ""),
    (3, "?!"),
    (4, "word"),
    (5, prose(1, 30_000)),
    (6, "same text here, twice"),
    (7, "same text here, twice"),
    (7, "same text here, twice"),
    (None, "a text without an id"),
]
