"""Set similarity join: all documents whose word shingles have a high Jaccard similarity.

The join follows chosen paths. Each document is embedded as a fixed number of MinHash values. A
run picks one or two of them at random and splits the documents into nodes that share the picked
value. Small nodes are compared by brute force; larger ones are split again, down to a depth from
which they are compared in blocks, as very similar documents can't be told apart by splitting.
Similar documents part ways at a split with a probability of one minus their similarity, so runs
are repeated until the target recall.

Runs compare embeddings only and give candidates. Their groups are then compared exactly, each
pair once, which also finds links inside a group that all runs have missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.operators.components import connected_components, local_components
from trailflow.llm.words import by_slices, minhashes, shingle_hashes, word_hashes
from trailflow.runtime import broadcast_if_small, cut_lineage, ship_package

SIMILAR = 0.8
#: Share of the pairs at the threshold that the runs alone must find.
RECALL = 0.999
#: MinHash values of an embedding.
VALUES = 64
#: Nodes of at most this many documents are compared by brute force; larger ones in such blocks.
SMALL_NODE = 200
#: Splits after which a large node is compared all the same.
DEEPEST = 4
#: By so many standard deviations may the embeddings understate a similarity.
DEVIATIONS = 4


def by_groups(
    function: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], keys: list[str]
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function for partitions sorted by ``keys``.

    ``function`` gets many whole groups at once and the number of each row's group among them.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            if not len(frame):
                continue
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            starts = (frame[keys] != frame[keys].shift()).any(axis=1).to_numpy()
            last = np.flatnonzero(starts)[-1]
            if last:
                yield function(frame.iloc[:last], np.cumsum(starts[:last]) - 1)
            rest = frame.iloc[last:].reset_index(drop=True)
        if rest is not None:
            yield function(rest, np.zeros(len(rest), int))

    return run


def embedded(docs: DataFrame) -> DataFrame:
    """``id``, ``same`` (equal for equal shingle sets) and ``sketch`` of rows ``id, text``.

    Texts without words are left out.
    """

    def embed(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, same, sketches = [], [], []
        for doc, text in zip(batch.column(0), batch.column(1), strict=True):
            shingles = np.unique(shingle_hashes(word_hashes(text.as_py() or "")))
            if len(shingles):
                ids.append(doc.as_py())
                same.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                sketches.append(minhashes(shingles, VALUES).view(np.int32))
        values = np.concatenate(sketches) if sketches else np.zeros(0, np.int32)
        ends = np.arange(len(ids) + 1, dtype=np.int32) * VALUES
        return pa.record_batch(
            [
                pa.array(ids, batch.schema.field(0).type),
                pa.array(same, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
            ],
            ["id", "same", "sketch"],
        )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(by_slices(embed), f"id {kind}, same binary, sketch array<int>")


def chosen_paths(threshold: float, recall: float) -> list[list[int]]:
    """The embedding positions that each path splits on, one after another.

    As many paths start as find a pair at the threshold with probability ``recall``.
    """
    paths = math.ceil(math.log(1 - recall) / math.log(1 - threshold)) if threshold < 1 else 1
    # Large nodes split further, and each split loses pairs; twice the paths make up for it.
    rng = np.random.default_rng(11)
    first = rng.permutation(VALUES)
    return [
        [int(first[p % VALUES]), *map(int, rng.choice(VALUES, DEEPEST - 1, replace=False))]
        for p in range(2 * paths + 2)
    ]


def candidate_links(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``a`` and ``b``: links that join all candidates for similarity among rows ``id, sketch``."""
    paths = chosen_paths(threshold, recall)
    position = F.array(*(F.array(*map(F.lit, path)) for path in paths))
    value = F.try_element_at("sketch", F.try_element_at(F.col("splits"), F.lit(1)) + 1)
    nodes = sets.select("id", "sketch", F.posexplode(position).alias("path", "splits")).select(
        "id", "path", F.xxhash64("path", value).alias("node")
    )
    ready = []
    for depth in range(1, DEEPEST + 1):
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        nodes = cut_lineage(nodes.join(sizes, "node"), "nodes")
        small = F.col("size") <= (SMALL_NODE if depth < DEEPEST else F.lit(2**62))
        ready.append(nodes.where(small))
        large = nodes.where(~small).drop("size")
        if depth == DEEPEST or large.isEmpty():
            break
        split = F.array(*(F.lit(path[depth]) for path in paths))
        value = F.try_element_at("sketch", F.try_element_at(split, F.col("path") + 1) + 1)
        nodes = large.join(sets, "id").select(
            "id", "path", F.xxhash64("node", "path", value).alias("node")
        )
    members = ready[0]
    for more in ready[1:]:
        members = members.union(more)
    least = threshold - DEVIATIONS * math.sqrt(threshold * (1 - threshold) / VALUES)

    def compare(frame: pd.DataFrame, group: np.ndarray) -> pd.DataFrame:
        sketches, block = np.stack(frame["sketch"].to_numpy()), frame["block"].to_numpy()
        alone = (frame["i"] == frame["j"]).to_numpy()
        left, right = [], []
        for step in range(1, int(np.bincount(group).max())):
            at = np.flatnonzero(group[step:] == group[:-step])
            at = at[alone[at] | (block[at] != block[at + step])]
            alike = (sketches[at] == sketches[at + step]).sum(axis=1) >= least * VALUES
            left.append(at[alike])
            right.append(at[alike] + step)
        if not left:
            return pd.DataFrame({"a": [], "b": []})
        ids = frame["id"].to_numpy()
        first = local_components(len(ids), np.concatenate(left), np.concatenate(right))
        linked = first != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    kind = sets.schema["id"].dataType.simpleString()
    placed = in_blocks(members, "node").join(sets, "id")
    keys = ["node", "i", "j"]
    return (
        placed.repartition(*keys)
        .sortWithinPartitions(*keys)
        .select(*keys, "block", "id", "sketch")
        .mapInPandas(by_groups(compare, keys), f"a {kind}, b {kind}")
        .distinct()
    )


def in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Rows of groups, given their ``size``, dealt to pairs of blocks ``i`` and ``j``.

    Any two members of a group meet in one pair of blocks, or within the block they share. So a
    group of any size is compared as a whole while no task holds more than two blocks of it.
    """
    blocks = F.ceil(F.col("size") / SMALL_NODE)
    dealt = members.withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks"))
    )
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    return dealt.withColumn("other", other).select(
        key,
        F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"),
        "block",
        "id",
    )


def exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``links`` and ``first`` of rows ``component, i, j, block, id, copies, text``.

    ``links`` counts the similar documents that the row meets there, and ``first`` is one that it
    is linked with, directly or through others.
    """

    def count(frame: pd.DataFrame, group: np.ndarray) -> pd.DataFrame:
        found = []
        for start, end in zip(*group_bounds(group), strict=True):
            rows = frame.iloc[start:end]
            similar = jaccard_matrix(list(rows["text"])) >= threshold
            np.fill_diagonal(similar, False)
            if rows["i"].iat[0] != rows["j"].iat[0]:
                block = rows["block"].to_numpy()
                similar &= block[:, None] != block
            ids = rows["id"].to_numpy()
            first = local_components(len(ids), *np.nonzero(similar))
            links = similar @ rows["copies"].to_numpy()
            found.append(pd.DataFrame({"id": ids, "links": links, "first": ids[first]}))
        return pd.concat(found)

    kind = members.schema["id"].dataType.simpleString()
    keys = ["component", "i", "j"]
    return (
        members.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(by_groups(count, keys), f"id {kind}, links bigint, first {kind}")
    )


def group_bounds(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    return starts, np.append(starts[1:], len(group))


def jaccard_matrix(texts: list[str]) -> np.ndarray:
    """The Jaccard similarity of each two texts' shingle sets."""
    sets = [np.unique(shingle_hashes(word_hashes(text or ""))) for text in texts]
    sizes = np.array([len(s) for s in sets], float)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    common = seen[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        inside = (column >= start) & (column < start + 4096)
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[inside], column[inside] - start] = 1
        both += held @ held.T
    return both / np.maximum(sizes[:, None] + sizes - both, 1)


def similar_documents(
    docs: DataFrame,
    threshold: float = SIMILAR,
    recall: float = RECALL,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: the id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose five-word shingle sets have a Jaccard similarity
    of at least ``threshold``. Documents that are linked, directly or through others, share a
    ``class_id``, the smallest id among them. Documents with equal shingle sets are compared as
    one and counted each. Words are lower-cased; shorter texts are one shingle. Texts without
    words (null and empty ones too) are linked with nothing. Rows with a null id are left out, and
    rows that repeat an id count as one document if their texts agree.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")
    ).where("id is not null")
    known = cut_lineage(embedded(texts), "embedded")
    equal = known.groupBy("same").agg(
        F.min("id").alias("id"),
        F.count_distinct("id").alias("copies"),
        F.any_value("sketch").alias("sketch"),
    )
    sets = cut_lineage(equal, "shingle-sets")
    links = candidate_links(sets.select("id", "sketch"), threshold, recall)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = cut_lineage(
        groups.join(sizes, "component").join(sets.select("id", "copies"), "id"), "candidates"
    )
    held = texts.join(broadcast_if_small(members.select("id", "copies")), "id").dropDuplicates(
        ["id"]
    )
    placed = in_blocks(members, "component").join(held, "id")
    exact = cut_lineage(
        exact_links(
            placed.select("component", "i", "j", "block", "id", "copies", "text"), threshold
        ),
        "exact-links",
    )
    classes = connected_components(exact, "id", "first").withColumnRenamed("node", "id")
    counts = exact.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        sets.select("same", "id", "copies")
        .join(counts, "id", "left")
        .join(classes, "id", "left")
        .select(
            "same",
            F.coalesce("component", "id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    with_words = known.select("id", "same").join(found, "same").groupBy("id")
    classed = with_words.agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")
    )
    return (
        texts.select("id")
        .distinct()
        .join(classed, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
