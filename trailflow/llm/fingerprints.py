"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Each fingerprint bit is the majority of that bit among the hashes of the text's word runs, so that
similar texts get similar fingerprints (Charikar, "Similarity estimation techniques from rounding
algorithms", 2002).

Fingerprints within the radius agree on some blocks of bits, so only those with equal blocks are
compared. The comparison is bit-sliced: 64 fingerprints lie across one word per bit, and an exclusive
or with one bit of another fingerprint gives one bit of 64 distances. Carry-save counters, one word
per binary digit, add these up. Words are abandoned as soon as all their distances exceed the radius,
which for unrelated texts takes few bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.operators.components import connected_components, local_components
from trailflow.llm.similarity_join import by_groups
from trailflow.llm.words import by_slices
from trailflow.operators.balanced import join_counted
from trailflow.runtime import broadcast_if_small, cut_lineage, ship_package

BITS = 64
#: Fingerprints that differ in at most so many bits are linked.
RADIUS = 4
SHINGLE_WORDS = 4
SEED = 42
#: Unrelated fingerprints that may share a group on average, and the most that one task compares
#: with each other. Larger groups are dealt out.
USUAL_GROUP = 256
LARGEST_GROUP = 4096
#: Words of 64 fingerprints that are compared at a time, and bits between checks for abandoned ones.
COMPARED_WORDS = 2**16
CHECKED_BITS = 8
ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes | None) -> int:
    """A bit is set if it is set in over half of the hashes of all runs of four words.

    Only A-Z is lower-cased, and ASCII white space parts words. A text with fewer words is one run;
    one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(SHINGLE_WORDS, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(first, last, strict=True)], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 2**14):
        part = hashes[at : at + 2**14, None].view(np.uint8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``id`` and ``fingerprint``, as a signed number, of rows ``id, text`` with binary texts."""

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(text.as_py()) for text in batch.column(1)]
        return pa.record_batch(
            [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
            ["id", "fingerprint"],
        )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(by_slices(read), f"id {kind}, fingerprint bigint")


def block_masks(count: int, radius: int) -> list[int]:
    """Bits on which fingerprints within the radius agree, for at least one of the masks.

    Bits are cut into the fewest blocks for which ``count`` random fingerprints form small groups.
    """
    blocks = radius + 1
    while count > USUAL_GROUP * 2 ** (BITS * (blocks - radius) / blocks) and blocks < 3 * radius + 1:
        blocks += 1
    bounds = [round(BITS * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]


def compared_words(
    first: np.ndarray, last: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every row with each of its words from ``first`` up to ``last``, a bounded number at a time."""
    counts = last - first
    ends = np.cumsum(counts)
    start = 0
    while start < len(counts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + COMPARED_WORDS, side="right")))
        rows = np.repeat(np.arange(start, stop), counts[start:stop])
        yield rows, np.arange(len(rows)) - (ends[rows] - counts[rows] - done) + first[rows]
        start = stop


def linked_rows(values: np.ndarray, group: np.ndarray, asks: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first one that it is linked with, itself if there is none.

    Groups are numbered from 0 in row order. In each, rows that ``ask`` come first and are compared
    with all later rows.
    """
    sizes = np.bincount(group)
    words = -(-sizes // 64)
    word_start, row_start = np.cumsum(words) - words, np.cumsum(sizes) - sizes
    places = word_start[group] * 64 + np.arange(len(values)) - row_start[group]
    held = np.full(int(words.sum()) * 64, -1)
    held[places] = np.arange(len(values))
    bits = np.zeros((BITS, len(held)), np.uint8)
    bits[:, places] = np.unpackbits(values[:, None].view(np.uint8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    empty = np.packbits(held < 0, bitorder="little").view(np.uint64)
    digits = (radius + 1).bit_length()
    # Counters start so far up that they run over when the distance exceeds the radius.
    full = 2**digits - radius - 1

    asking = np.flatnonzero(asks)
    labels = np.arange(len(values))
    for rows, word in compared_words(places[asking] // 64, (word_start + words)[group[asking]]):
        rows = asking[rows]
        beyond = empty[word]
        counters = [np.full(len(word), ALL if full >> k & 1 else 0, np.uint64) for k in range(digits)]
        for bit in range(BITS):
            carry = planes[bit][word] ^ (np.uint64(0) - (values[rows] >> np.uint64(bit) & np.uint64(1)))
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            beyond |= carry
            if bit % CHECKED_BITS == CHECKED_BITS - 1:
                near = beyond != ALL
                rows, word, beyond = rows[near], word[near], beyond[near]
                counters = [counter[near] for counter in counters]
        close = np.unpackbits((~beyond)[:, None].view(np.uint8), axis=1, bitorder="little")
        at, lane = np.nonzero(close)
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        labels = local_components(
            len(values),
            np.concatenate([rows[at], moved]),
            np.concatenate([held[word[at] * 64 + lane], labels[moved]]),
        )
    return labels


def links_in_groups(members: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links that join all rows within the radius, of ``group, share, asks, id, fingerprint``.

    Rows that ask are compared with all others of their group and share.
    """

    def compare(frame: pd.DataFrame, group: np.ndarray) -> pd.DataFrame:
        values = frame["fingerprint"].to_numpy().view(np.uint64)
        first = linked_rows(values, group, frame["asks"].to_numpy(), radius)
        linked = first != np.arange(len(first))
        ids = frame["id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    kind = members.schema["id"].dataType.simpleString()
    keys = ["group", "share"]
    return (
        members.select(*keys, "asks", "id", "fingerprint")
        .repartition(*keys)
        .sortWithinPartitions(*keys, F.desc("asks"))
        .mapInPandas(by_groups(compare, keys), f"a {kind}, b {kind}")
        .distinct()
    )


def dealt(rows: DataFrame, asking: DataFrame) -> DataFrame:
    """The rows of large groups in shares, each with all rows of the group that ask.

    ``rows`` has ``group, id, fingerprint, share, shares``, and ``asking`` also ``turn``: so many
    rows ask at a time.
    """
    turns = asking.select("group", "turn").distinct()
    answering = rows.join(turns, "group").select("group", "turn", "share", "id", "fingerprint")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share")
    placed = asking.select("group", "turn", every, "id", "fingerprint").withColumn("asks", F.lit(True))
    both = placed.unionByName(answering.withColumn("asks", F.lit(False)))
    return both.withColumn("group", F.xxhash64("group", "turn")).drop("turn")


def fingerprint_links(kinds: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links that join all of the different ``id, fingerprint`` within the radius.

    Small groups are compared as a whole. A large one mostly holds variants of one text, so first a
    share of it is compared with all. That joins most of its rows, and then only those that are still
    apart from the largest component are compared with all others. So the work grows with the size of
    such a group, not with its square, and no link between components is lost.
    """
    masks = block_masks(kinds.count(), radius)
    mask = F.explode(F.array(*map(F.lit, masks))).alias("mask")
    keyed = kinds.select("id", "fingerprint", mask).select(
        F.xxhash64("mask", F.col("mask").bitwiseAND(F.col("fingerprint"))).alias("group"),
        "id",
        "fingerprint",
    )
    sizes = keyed.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    large = cut_lineage(sizes.where(F.col("size") > LARGEST_GROUP), "large-groups")
    small = keyed.join(broadcast_if_small(large), "group", "left_anti")
    whole = small.withColumns({"share": F.lit(0).cast("bigint"), "asks": F.lit(True)})
    links = cut_lineage(links_in_groups(whole, radius), "fingerprint-links")
    if large.isEmpty():
        return links
    shares = F.ceil(F.col("size") / LARGEST_GROUP)
    crowded = keyed.join(broadcast_if_small(large.withColumn("shares", shares)), "group")
    crowded = crowded.withColumn("share", F.pmod(F.xxhash64("id"), F.col("shares"))).drop("size")
    crowded = cut_lineage(crowded, "crowded")
    leaders = crowded.where("share = 0").withColumn("turn", F.lit(0).cast("bigint"))
    links = links.union(cut_lineage(links_in_groups(dealt(crowded, leaders), radius), "leader-links"))
    found = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    placed = crowded.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = cut_lineage(placed, "placed")
    parts = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("size"))
    main = parts.groupBy("group").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    apart = placed.join(broadcast_if_small(main), "group").where("component != main")
    rest = apart.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / LARGEST_GROUP).alias("turns"))
    apart = apart.join(broadcast_if_small(rest), "group").withColumn(
        "turn", F.pmod(F.xxhash64("id", F.lit(1)), F.col("turns"))
    )
    return links.union(links_in_groups(dealt(crowded, apart), radius))


def near_duplicates(
    docs: DataFrame, radius: int = RADIUS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (a signed 64-bit number) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and those linked
    directly or through others share a ``component_id``, the smallest id among them. Null and empty
    texts and those without words have fingerprint 0 and are linked like any other. Rows with a null
    id are left out. Rows that repeat an id each have a row, and link what their texts link.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        docs[id_column].alias("id"), docs[text_column].cast("string").cast("binary").alias("text")
    )
    known = cut_lineage(fingerprints(texts.where("id is not null")), "fingerprints")
    kinds = known.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    kinds = cut_lineage(kinds, "different-fingerprints")
    links = fingerprint_links(kinds.select("id", "fingerprint"), radius)
    classes = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    placed = kinds.join(classes, "id", "left").select(
        "fingerprint", "copies", F.coalesce("component", "id").alias("component_id")
    )
    found = join_counted(known, cut_lineage(placed, "classes"), "fingerprint", "copies")
    return found.select(F.col("id").alias(id_column), "fingerprint", "component_id")
