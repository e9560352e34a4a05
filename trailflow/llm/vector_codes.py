"""Product quantisation: vectors as short codes of codebook entries, learned from all vectors.

A vector is cut into equal parts, and each part is replaced by the nearest entry of its position's
codebook. Codebooks are learned by rounds of assigning parts and averaging. All arithmetic is on
integers, so results don't depend on the order or the partitions of the rows.

The nearest entry is found by equal-average search (Guan and Kamel, "Equal-average hyperplane
partitioning method for vector quantization of image data", 1992). Two vectors whose components sum
to values g apart have a squared distance of at least g * g / dimension. So the entries are sorted by
sum and tried outwards from the part's own sum, until this bound strictly exceeds the best distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.runtime import ship_package

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Largest absolute component after scaling; squared distances of larger ones could overflow.
LARGEST = 2**24
#: Vectors that are compared at a time.
ROWS = 4096


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``points`` the nearest row of ``book``, the first if equal, and its distance."""
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums, own = book.sum(axis=1)[order], points.sum(axis=1)
    start = np.searchsorted(sums, own)
    code = np.full(len(points), len(book))
    best = np.full(len(points), np.iinfo(np.int64).max // points.shape[1])
    sides = {-1: np.arange(len(points)), 1: np.arange(len(points))}
    for step in range(len(book)):
        for side, rows in sides.items():
            at = start[rows] + (step if side > 0 else -1 - step)
            rows, at = (x[(at >= 0) & (at < len(book))] for x in (rows, at))
            near = (sums[at] - own[rows]) ** 2 <= best[rows] * points.shape[1]
            rows, entry = rows[near], order[at[near]]
            distance = ((points[rows] - book[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < code[rows]))
            best[rows[better]], code[rows[better]] = distance[better], entry[better]
            sides[side] = rows
    return code, best


def scaled_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """``[row, part, position]`` of whole components."""
    values = np.floor(vectors.flatten().to_numpy().astype(float) * SCALE)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // SCALE} can't be encoded")
    return values.astype(np.int64).reshape(len(vectors), parts, -1)


def in_slices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            yield rows, scaled_parts(rows.column(rows.num_columns - 1), parts)


def next_codebooks(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry replaced by the average, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last position counts the parts.
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for _, points in in_slices(batches, parts):
            for part in range(parts):
                code, _ = nearest_entries(points[:, part], books[part])
                np.add.at(totals[part, :, :width], code, points[:, part])
                totals[part, :, width] += np.bincount(code, minlength=entries)
        yield pa.record_batch([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["at", "total"])

    totals = np.zeros(parts * entries * (width + 1), np.int64)
    sums = vectors.select("vector").mapInArrow(add_up, "at bigint, total bigint")
    for at, total in sums.groupBy("at").agg(F.sum("total")).collect():
        totals[at] = total
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[:, :, width:]
    return np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), books)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows ``id, vector, ...`` whose vector has finite components only."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vector").isNotNull() & ~odd)


def learn_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """``[part, entry, position]`` learned from rows ``id, vector`` of one length."""
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries)
    start = pa.array([row["vector"] for row in first.collect()], pa.list_(pa.float64()))
    books = scaled_parts(start, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        books = next_codebooks(vectors, books)
    return books


def compress(
    table: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks as whole numbers ``[part, entry, position]``.

    The table has the id, the columns ``keep``, ``code`` (one entry number per part) and ``error``
    (squared distances to the entries, summed). Codebooks start from the vectors with the smallest
    ids; repeated ids go by their vectors, null ids come last. Left out are rows whose vector is null,
    empty or has a null or non-finite component, and those whose length differs from the first
    vector's, which ``parts`` must divide. Components may be up to ``LARGEST / SCALE``; larger ones
    raise an error. Repeated rows count each. Without vectors there are no codes and no entries.
    """
    ship_package(table.sparkSession)
    vectors = usable(
        table.select(
            table[id_column].alias("id"),
            *(table[name].alias(f"kept_{at}") for at, name in enumerate(keep)),
            table[vector_column].cast("array<double>").alias("vector"),
        )
    ).where(F.size("vector") > 0)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    length = first[0] if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    vectors = vectors.where(F.size("vector") == length)
    books = learn_codebooks(vectors, parts, entries, rounds) if first else np.zeros((parts, 0, 1), int)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points in in_slices(batches, parts):
            found = [nearest_entries(points[:, part], books[part]) for part in range(parts)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.int32)
            ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
            yield pa.record_batch(
                [
                    *rows.columns[:-1],
                    pa.ListArray.from_arrays(ends, pa.array(codes.ravel())),
                    pa.array(sum(distance for _, distance in found)),
                ],
                [*rows.schema.names[:-1], "code", "error"],
            )

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields[:-1]]
    codes = vectors.mapInArrow(encode, ", ".join([*kinds, "code array<int>", "error bigint"]))
    names = {f"kept_{at}": name for at, name in enumerate(keep)} | {"id": id_column}
    return codes.withColumnsRenamed(names), books
