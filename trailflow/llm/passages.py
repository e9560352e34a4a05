"""Substring deduplication: passages that several documents share, wherever they stand.

Shared passages start and end in the middle of other text, so line breaks don't tell where. Every
window of some words counts as a paragraph, and its MinHash is the lowest hash among its runs of
words. Neighbouring paragraphs mostly share their MinHash, so it is written once for all of them.
Documents whose paragraphs collide are joined: each with the first document of the collision. Both
texts are then followed from there, across changed words, to the longest passage whose exact Jaccard
similarity is high enough.

The first document of a collision may share less with another than a third one does. So the
paragraphs next to each passage found are banded as well, with several MinHash values, and documents
that collide there are joined in turn, until no new pair comes up. Every document costs a few rows in
each round, however many share its text.

What documents keep for each other is clustered by components; the first document that has a passage
keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.operators.components import connected_components
from trailflow.llm.words import SHINGLE_WORDS, by_slices, minhashes, shingle_hashes, word_hashes
from trailflow.operators.balanced import join_copied
from trailflow.runtime import broadcast_if_small, cut_lineage, ship_package, written_for_now

SIMILAR = 0.8
#: Words of a paragraph, and the least that a shared passage has.
PARAGRAPH_WORDS = 22
#: Words of the runs whose hashes a paragraph's MinHash is taken from.
RUN_WORDS = 11
#: Words in either document among which the text may agree again after a change.
CHANGED_WORDS = 48
#: Words beside a passage in which it may go on in other documents, and their MinHash values, of which
#: one has to be equal. If two thirds of the runs are shared, all four differ in one of 80 cases.
BESIDE_WORDS = 24
BANDS = 4
#: Largest size of the pairs to compare that every task may hold.
BROADCAST_PAIRS = 2**25


def paragraph_places(runs: np.ndarray) -> np.ndarray:
    """Where the lowest hash of each paragraph stands, the first if equal."""
    size = PARAGRAPH_WORDS - RUN_WORDS + 1
    if len(runs) < size:
        return np.zeros(0, int)
    windows = np.lib.stride_tricks.sliding_window_view(runs, size)
    places = windows.argmin(axis=1) + np.arange(len(windows))
    return places[np.diff(places, prepend=-1) > 0]


def paragraph_keys(texts: DataFrame) -> DataFrame:
    """``id, at, key``: the MinHash of every paragraph and where it stands."""

    def keys_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        ats, keys = [np.zeros(0, int)], [np.zeros(0, np.uint64)]
        for text in map(pa.StringScalar.as_py, batch.column(1)):
            runs = shingle_hashes(word_hashes(text), RUN_WORDS)
            ats.append(paragraph_places(runs))
            keys.append(runs[ats[-1]])
        rows = np.repeat(np.arange(batch.num_rows), list(map(len, ats[1:])))
        at, key = pa.array(np.concatenate(ats), pa.int32()), np.concatenate(keys).view(np.int64)
        return pa.record_batch([batch.column(0).take(pa.array(rows)), at, key], ["id", "at", "key"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(by_slices(keys_of, 64), f"id {kind}, at int, key bigint")


def colliding_pairs(places: DataFrame) -> DataFrame:
    """``id, other, seeds`` of rows ``id, at, key``: each with the first that has the key, and where."""
    firsts = (
        places.groupBy("key")
        .agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last"))
        .where("first.id != last")
        .drop("last")
    )
    firsts = cut_lineage(firsts, "first-places")
    # Few places collide. What every task may hold are the keys alone, to find those places.
    colliding = places.join(broadcast_if_small(firsts.select("key")), "key", "left_semi")
    return (
        colliding.join(firsts, "key")
        .where(F.col("id") != F.col("first.id"))
        .groupBy("id", F.col("first.id").alias("other"))
        .agg(F.collect_set(F.struct("at", F.col("first.at").alias("to"))).alias("seeds"))
    )


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values are equal."""
    size, done = min(len(a), len(b)), 0
    step = 64
    while done < size:
        differ = a[done : min(done + step, size)] != b[done : min(done + step, size)]
        if differ.any():
            return done + int(differ.argmax())
        done += step
        step *= 2
    return size


class Alignment:
    """Follows two texts side by side from any place on; what comes after a run is found once."""

    def __init__(self, a: np.ndarray, b: np.ndarray, shingles: tuple[np.ndarray, np.ndarray]) -> None:
        self.a, self.b, self.shingles = a, b, shingles
        self.after: dict[tuple[int, int], tuple[int, int, int] | None] = {}

    def blocks(self, i: int, j: int) -> list[tuple[int, int, int]]:
        """Start in ``a``, start in ``b`` and length of the runs that agree, from ``i, j`` on.

        Between two runs lie at most ``CHANGED_WORDS`` words in each. Later runs have a shingle at
        least.
        """
        block: tuple[int, int, int] | None = (i, j, agreeing(self.a[i:], self.b[j:]))
        blocks = []
        while block:
            blocks.append(block)
            end = block[0] + block[2], block[1] + block[2]
            if end not in self.after:
                self.after[end] = self.next_block(*end)
            block = self.after[end]
        return blocks

    def next_block(self, x: int, y: int) -> tuple[int, int, int] | None:
        """The nearest run that agrees after the places ``x, y``."""
        left, right = self.shingles
        most = CHANGED_WORDS + 1
        i, j = np.nonzero(left[x : x + most, None] == right[y : y + most])
        if not len(i):
            return None
        best = int((i + j).argmin())
        x, y = x + int(i[best]), y + int(j[best])
        return x, y, agreeing(self.a[x:], self.b[y:])


def whole_passage(
    forward: Alignment, backward: Alignment, i: int, j: int, threshold: float
) -> tuple[int, int, int, int]:
    """Start and end in ``a`` and in ``b`` of the longest similar passage around an equal run.

    ``backward`` aligns the reversed texts. The Jaccard similarity m / (p + q - m) of p and q shingles with m in common reaches the threshold
    t if (1 + t) m - t (p + q) isn't negative, which is a sum over the runs and what lies between.
    """

    def reach(texts: Alignment, i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        x, y, size = (np.array(texts.blocks(i, j)) - (i, j, 0)).T
        shared = np.cumsum(size) - (SHINGLE_WORDS - 1) * np.arange(len(size))
        ends = np.stack([x + size, y + size], axis=1)
        return ends, (1 + threshold) * shared - threshold * ends.sum(axis=1)

    after, gain = reach(forward, i, j)
    before, other_gain = reach(backward, len(forward.a) - i, len(forward.b) - j)
    # The first run ends in the middle of the passage, so its last shingles count once.
    own = (SHINGLE_WORDS - 1) * (threshold - 1)
    best = np.maximum.accumulate(gain[::-1])[::-1]
    last = np.searchsorted(-best, other_gain + own + 1e-9, side="right") - 1
    sizes = np.where(last >= 0, after[last, 0] + before[:, 0], -1)
    k = int(sizes.argmax())
    (left, other_left), (right, other_right) = before[k], after[last[k]]
    return i - int(left), i + int(right), j - int(other_left), j + int(other_right)


def passages_of_pair(
    a: np.ndarray, b: np.ndarray, seeds: np.ndarray, threshold: float
) -> list[tuple[int, int, int, int]]:
    """The passages around equal words that start at each ``(i, j)`` of ``seeds``, each once."""
    shingles = shingle_hashes(a), shingle_hashes(b)
    forward = Alignment(a, b, shingles)
    backward = Alignment(a[::-1], b[::-1], (shingles[0][::-1], shingles[1][::-1]))
    found, covered = [], 0
    for i, j in seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))].tolist():
        if i + SHINGLE_WORDS <= covered:
            continue
        if np.array_equal(a[i : i + SHINGLE_WORDS], b[j : j + SHINGLE_WORDS]):
            found.append(whole_passage(forward, backward, i, j, threshold))
            covered = max(covered, found[-1][1])
    return found


def beside(words: np.ndarray, start: int, end: int) -> np.ndarray:
    """MinHash values of the words before a passage and of those after it; 0 where there are few."""
    values = np.zeros((2, BANDS), np.int64)
    for side, part in enumerate((words[max(start - BESIDE_WORDS, 0) : start], words[end : end + BESIDE_WORDS])):
        if len(part) >= SHINGLE_WORDS:
            values[side] = minhashes(shingle_hashes(part), BANDS)
    return values.ravel()


def compared(texts: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """``id, start, end, other, from, to, beside``: what each of ``pairs`` shares, and what is next to it."""
    kind = texts.schema["id"].dataType.simpleString()
    unique = texts.join(broadcast_if_small(pairs.select(F.col("other").alias("id")).distinct()), "id")
    unique = unique.groupBy(F.col("id").alias("other")).agg(F.min("text").alias("held"))
    own = texts.join(broadcast_if_small(pairs.select("id").distinct()), "id")
    own = own.join(broadcast_if_small(pairs, max_bytes=BROADCAST_PAIRS), "id")
    both = join_copied(own, unique, "other")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, sides = [], []
        other, b = None, np.zeros(0, np.uint64)
        for at in range(batch.num_rows):
            seeds = batch.column(4)[at].values
            places = np.stack([seeds.field(k).to_numpy() for k in (0, 1)], axis=1)
            a = word_hashes(batch.column(2)[at].as_py())
            # Pairs with one document mostly come one after another.
            if at == 0 or batch.column(1)[at].as_py() != other:
                other, b = batch.column(1)[at].as_py(), word_hashes(batch.column(3)[at].as_py())
            for found in passages_of_pair(a, b, places, threshold):
                rows.append((at, *found))
                sides.append(beside(a, *found[:2]))
        table = np.array(rows, np.int64).reshape(-1, 5)
        ids, others = (batch.column(k).take(pa.array(table[:, 0])) for k in (0, 1))
        start, end, begin, to = (pa.array(table[:, k].astype(np.int32)) for k in range(1, 5))
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * 2 * BANDS)
        values = pa.ListArray.from_arrays(ends, pa.array(np.array(sides, np.int64).ravel()))
        return pa.record_batch(
            [ids, start, end, others, begin, to, values],
            ["id", "start", "end", "other", "from", "to", "beside"],
        )

    columns = f"id {kind}, start int, end int, other {kind}, from int, to int, beside array<bigint>"
    rows = both.select("id", "other", "text", "held", "seeds")
    return rows.mapInArrow(by_slices(compare, 64), columns)


def places_beside(found: DataFrame) -> DataFrame:
    """``id, at, key``: equal keys where passages end at one place of a third document and go on alike.

    ``at`` is where the shared words next to that end start.
    """
    band = found.select("id", "start", "end", "other", "from", "to", F.posexplode("beside").alias("band", "value"))
    before = F.col("band") < BANDS
    return band.where("value != 0").select(
        "id",
        F.when(before, F.col("start")).otherwise(F.col("end") - SHINGLE_WORDS).alias("at"),
        F.xxhash64("other", F.when(before, F.col("from")).otherwise(F.col("to")), "band", "value").alias("key"),
    )


def uncovered(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` without the values beside them where no further document has to be looked for.

    That is where another passage found covers the next word, and where an earlier one ended at the
    same word: there, the last document compared has added nothing.
    """
    known = found.select("id", F.col("start").alias("a"), F.col("end").alias("b"), F.col("turn").alias("then"))
    known = known.distinct()
    keys = ["id", "start", "end", "turn"]
    ends = rows.select(*keys).distinct().join(known, "id").groupBy(*keys).agg(
        F.max(F.expr("(a < start and b >= start) or (a = start and then < turn)")).alias("no_start"),
        F.max(F.expr("(b > end and a <= end) or (b = end and then < turn)")).alias("no_end"),
    )
    zeros = F.array_repeat(F.lit(0).cast("bigint"), BANDS)
    before, after = F.slice("beside", 1, BANDS), F.slice("beside", BANDS + 1, BANDS)
    left = F.concat(
        F.when(F.col("no_start"), zeros).otherwise(before), F.when(F.col("no_end"), zeros).otherwise(after)
    )
    return rows.join(ends, keys).withColumn("beside", left)


def copied_passages(texts: DataFrame, threshold: float) -> DataFrame:
    """``id, start, end, other, from, to``: passages of a document and where ``other`` has them."""
    with written_for_now(paragraph_keys(texts), "paragraphs") as places:
        pairs = cut_lineage(colliding_pairs(places), "pairs")
    done, found = pairs.select("id", "other"), None
    later = texts
    turn = 0
    while not pairs.isEmpty():
        rows = compared(later, pairs, threshold).withColumn("turn", F.lit(turn))
        rows = cut_lineage(rows, "compared")
        if found is None:
            # Later pairs are among the documents that share something with a first one.
            sharing = broadcast_if_small(rows.select("id").distinct())
            later = cut_lineage(texts.join(sharing, "id", "left_semi"), "sharing-texts")
        found = rows if found is None else found.union(rows)
        more = colliding_pairs(places_beside(uncovered(rows, found)))
        turn += 1
        pairs = cut_lineage(more.join(broadcast_if_small(done), ["id", "other"], "left_anti"), "pairs")
        done = done.union(pairs.select("id", "other"))
    if found is None:
        found = compared(texts, pairs, threshold)
    return found.drop("beside", "turn").where(F.col("end") - F.col("start") >= PARAGRAPH_WORDS).distinct()


def repeated_passages(
    docs: DataFrame,
    threshold: float = SIMILAR,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per passage that a document shares with others: where it is, and whether it goes.

    Columns: the id, ``word_start`` and ``word_end`` (numbers of words from 0, the end exclusive),
    ``passage_id`` (equal for copies of one passage), ``keep_id`` (the smallest id of a document
    that has the passage) and ``removed``, which is true in all other documents. Passages have at
    least ``PARAGRAPH_WORDS`` words, and those of a document can overlap: a word goes if any of them
    is removed. Repeats within one document stay. Shorter texts, null and empty ones,
    and rows with a null id have no rows. Rows that repeat an id count as one document, which
    should have one text.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where(
        "id is not null and text is not null"
    )
    copies = cut_lineage(copied_passages(texts, threshold), "copies")
    # What a document keeps for others is one passage as far as it overlaps.
    places = copies.select("other", "from", "to").distinct()
    before = Window.partitionBy("other").orderBy("from", "to")
    reached = F.max("to").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("from") >= reached), F.col("from"))
    places = places.withColumn("begin", begins).withColumn(
        "begin", F.last("begin", ignorenulls=True).over(before)
    )
    places = cut_lineage(places.withColumn("passage", F.xxhash64("other", "begin")), "places")
    kept = places.groupBy("passage", F.col("other").alias("id")).agg(
        F.min("begin").alias("start"), F.max("to").alias("end")
    )
    removed = copies.join(places, ["other", "from", "to"]).select("id", "start", "end", "passage")
    removed = cut_lineage(removed, "removed")
    # A passage kept for others that is itself a copy leads on to the one that it repeats.
    wider = removed.select(
        "id", F.col("start").alias("a"), F.col("end").alias("b"), F.col("passage").alias("origin")
    )
    inside = kept.join(wider, "id").where("a <= start and end <= b")
    inside = cut_lineage(inside.select("passage", "origin").distinct(), "chains")
    groups = connected_components(inside, "passage", "origin").withColumnRenamed("node", "passage")
    kept = kept.join(broadcast_if_small(inside.select("passage").distinct()), "passage", "anti")
    rows = removed.withColumn("removed", F.lit(True)).unionByName(
        kept.withColumn("removed", F.lit(False))
    )
    rows = rows.join(broadcast_if_small(groups), "passage", "left").withColumn(
        "passage_id", F.coalesce("component", "passage")
    )
    rows = cut_lineage(rows.drop("component", "passage"), "passages")
    keeps = rows.where("not removed").groupBy("passage_id").agg(F.min("id").alias("keep_id"))
    return rows.join(broadcast_if_small(keeps), "passage_id").select(
        F.col("id").alias(id_column),
        F.col("start").alias("word_start"),
        F.col("end").alias("word_end"),
        "passage_id",
        "keep_id",
        "removed",
    )
