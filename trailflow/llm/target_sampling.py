"""Importance resampling: draw documents whose words are distributed as in a target corpus.

Documents are bags of hashed features: all runs of one to three words, by CRC-32. A bucket of
features that is more frequent in the target than in the documents speaks for a document, and
documents are drawn without replacement with a probability that grows with the product of these
ratios (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Words are split into head and tail. The checksum states of frequent words are broadcast, and those
of pairs of the most frequent ones lie ready in a table, so most features take a few array lookups:
the CRC of a text followed by a word is a linear function of the text's CRC, combined with the
word's own. Features with any other word take their CRC directly from their bytes. Both give the
exact checksum, so the choice of head words affects nothing but speed.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.operators.balanced import with_first_ranks
from trailflow.runtime import cut_lineage, ship_package

BUCKETS = 10_000
#: Longest runs of words that are features.
LONGEST = 3
#: A word is frequent if it is more than one in so many of all words, so at most so many are. Then
#: the longest of them in bytes, and how many of the foremost have a table of their pairs.
HEAD_SHARE = 2**18
HEAD_BYTES = 32
PAIRED_WORDS = 2**10
#: Distinct words that a task counts before it forgets the rarer half.
COUNTED_WORDS = 2**19
#: Texts are handled together up to about so many bytes.
BATCH_BYTES = 2**20

#: Lower-cases A-Z, and turns all other ASCII characters but digits and letters into spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return (text or b"").translate(WORD_BYTES).split()


def shift_tables(longest: int) -> np.ndarray:
    """``[n, k, b]``: what byte ``k`` with value ``b`` of a CRC becomes after ``n`` more bytes."""
    tables = np.zeros((longest + 1, 4, 256), np.uint32)
    for n in range(longest + 1):
        zeros = bytes(n)
        own = zlib.crc32(zeros)
        for k in range(4):
            tables[n, k] = [zlib.crc32(zeros, b << 8 * k) ^ own for b in range(256)]
    return tables


class HeadVocabulary:
    """CRC states of frequent words, the most frequent first, and of pairs of the foremost."""

    def __init__(self, words: list[bytes]) -> None:
        self.places = {word: at for at, word in enumerate(words)}
        self.states = np.array([zlib.crc32(w) for w in words], np.uint32)
        self.endings = np.array([zlib.crc32(b" " + w) for w in words], np.uint32)
        self.sizes = np.array([len(w) + 1 for w in words], np.int64)
        self.shifts = shift_tables(HEAD_BYTES + 1)
        self.paired = min(len(words), PAIRED_WORDS)
        first, second = np.divmod(np.arange(self.paired**2), max(self.paired, 1))
        self.pairs = self.followed(self.states[first], second)

    def followed(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states of texts that go on with a space and a head word."""
        tables, size = self.shifts, self.sizes[words]
        found = self.endings[words]
        for k in range(4):
            found = found ^ tables[size, k, (states >> np.uint32(8 * k)) & np.uint32(255)]
        return found

    def features(self, words: list[bytes], owner: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length of runs, the owner and the bucket of every run within one owner's words."""
        places = np.array(list(map(self.places.get, words, repeat(-1))), np.int64)
        found, states = [], np.zeros(0, np.uint32)
        for size in range(1, min(LONGEST, len(words)) + 1):
            count = len(words) - size + 1
            last = places[size - 1 :]
            head = np.all([places[k : k + count] >= 0 for k in range(size)], axis=0)
            if size == 1:
                states = np.zeros(count, np.uint32)
                states[head] = self.states[last[head]]
            elif size == 2:
                states, before = np.zeros(count, np.uint32), states[:count]
                ready = head & (np.maximum(places[:count], last) < self.paired)
                states[ready] = self.pairs[places[:count][ready] * self.paired + last[ready]]
                rest = head & ~ready
                states[rest] = self.followed(before[rest], last[rest])
            else:
                states, before = np.zeros(count, np.uint32), states[:count]
                states[head] = self.followed(before[head], last[head])
            inside = owner[:count] == owner[size - 1 :]
            for at in np.flatnonzero(inside & ~head).tolist():
                states[at] = zlib.crc32(b" ".join(words[at : at + size]))
            found.append((owner[:count][inside], (states[inside] % BUCKETS).astype(np.int64)))
        return found


def gathered(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes], np.ndarray]]:
    """Runs of rows of about ``BATCH_BYTES``: first row, row count, words, and each word's row."""
    start, size, words, counts = 0, 0, [], []
    for at, text in enumerate(batch.column(batch.num_columns - 1)):
        text = text.as_py()
        found = words_of(text)
        words += found
        counts.append(len(found))
        size += len(text or b"")
        if size >= BATCH_BYTES or at == batch.num_rows - 1:
            yield start, len(counts), words, np.repeat(np.arange(len(counts)), counts)
            start, size, words, counts = at + 1, 0, [], []


def frequent_words(texts: DataFrame) -> list[bytes]:
    """The frequent words of ``text``, the most frequent first.

    Every task counts all of its words. It forgets the rarer half when they get too many, and leaves
    out those that are far from frequent in its own rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        total = 0
        for batch in batches:
            for _, _, words, _ in gathered(batch):
                total += len(words)
                counts.update(words)
                if len(counts) > COUNTED_WORDS:
                    counts = Counter(dict(counts.most_common(COUNTED_WORDS // 2)))
        often = {w: n for w, n in counts.items() if len(w) <= HEAD_BYTES and n * HEAD_SHARE * 4 > total}
        # The total goes along as the count of no word.
        yield pa.record_batch(
            [pa.array([*often, None], pa.binary()), pa.array([*often.values(), total], pa.int64())],
            ["word", "n"],
        )

    counts = texts.select("text").mapInArrow(count, "word binary, n bigint")
    counts = cut_lineage(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.where("word is null").agg(F.sum("n")).first()[0] or 0
    often = counts.where(F.col("word").isNotNull() & (F.col("n") * HEAD_SHARE > total)).collect()
    return [bytes(row["word"]) for row in sorted(often, key=lambda row: (-row["n"], row["word"]))]


def bucket_totals(texts: DataFrame, head) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, words, owner in gathered(batch):
                for _, buckets in head.value.features(words, owner):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(held), pa.array(totals[held])], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    rows = texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and source."""
    above = (target + 1.0) * (float(source.sum()) + BUCKETS)
    below = (source + 1.0) * (float(target.sum()) + BUCKETS)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """Every document's importance, and the rank of those drawn to resemble ``target``.

    Columns: the id, ``n_features``, ``weight`` (summed gains of its features, in thousandths),
    ``score`` (the weight plus Gumbel noise from ``seed`` and the id, whose highest values are a
    weighted draw without replacement) and ``rank``. ``percent`` of the documents with at least
    ``least_words`` words are drawn and ranked from 1 by score, the smaller id first among equals;
    others have a null rank. Null and empty texts have no features and weigh 0. Rows with a null id
    count in all totals, but have no score and are never drawn. Repeated rows count each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        docs[id_column].alias("id"), docs[text_column].cast("string").cast("binary").alias("text")
    )
    wanted = target.select(target[target_text].cast("string").cast("binary").alias("text"))
    head = spark.sparkContext.broadcast(HeadVocabulary(frequent_words(texts)))
    gains = bucket_gains(bucket_totals(texts, head), bucket_totals(wanted, head))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count, words, owner in gathered(batch):
                features, weight = np.zeros(count, np.int64), np.zeros(count)
                for owners, buckets in head.value.features(words, owner):
                    features += np.bincount(owners, minlength=count)
                    weight += np.bincount(owners, gains[buckets], count)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(start, count),
                        pa.array(np.bincount(owner, minlength=count)),
                        pa.array(features),
                        pa.array(weight.astype(np.int64)),
                    ],
                    ["id", "n_words", "n_features", "weight"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    weights = texts.mapInArrow(
        weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32)))
    scored = weights.withColumn("score", F.col("weight") + noise).withColumn(
        "drawable", (F.col("n_words") >= least_words) & F.col("id").isNotNull()
    )
    scored = cut_lineage(scored, "weights")
    draws = percent * scored.where(F.col("n_words") >= least_words).count() // 100
    order = [F.desc("drawable"), F.desc("score"), F.col("id")]
    ranked = with_first_ranks(scored, order, draws)
    rank = F.when(F.col("drawable"), F.col("rank"))
    return ranked.select(
        F.col("id").alias(id_column), "n_features", "weight", "score", rank.alias("rank")
    )
