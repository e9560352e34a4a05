"""Byte-level BPE: texts to token ids and back.

A text is cut into pre-tokens by a pattern, and each is encoded by itself. The first tier looks a
whole pre-token up in the vocabulary through a minimal perfect hash. The second tier takes those
not found there: it links their bytes into a list and merges neighbours in the order of rank,
taken from a heap, which stays fast for pre-tokens of any length.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from trailflow.llm.perfect_hash import MinimalPerfectHash
from trailflow.llm.words import by_slices
from trailflow.runtime import ship_package

#: Contractions, then runs of letters, digits or other signs with one leading space, then space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The same cuts for texts of ASCII and Latin letters only, which this pattern finds twice as fast.
LATIN_TEXT = re.compile(r"[\t\n\r -~À-ÖØ-öø-ɏ]*")
LATIN_PATTERN = re.compile(
    r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\sA-Za-z0-9À-ÖØ-öø-ɏ]+"
    r"|\s+(?!\S)|\s+"
)
#: Encoded pre-tokens that a Python worker remembers before it starts afresh, about 200 MB.
REMEMBERED_PIECES = 1_000_000
#: Longer pre-tokens are encoded each time, so that a few of them can't fill the memory.
LONGEST_REMEMBERED = 40


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to rank from a ``.tiktoken`` file: base64 token and rank on each line."""
    content = path_bytes(spark, path)
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())}


def path_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file's content: from the driver's disk, or by Spark if the path names a store."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def pre_tokens(text: str) -> list[str]:
    """The matches of ``SPLIT_PATTERN``."""
    if LATIN_TEXT.fullmatch(text):
        return LATIN_PATTERN.findall(text)
    return regex.findall(SPLIT_PATTERN, text)


class BytePairCoder:
    """Encodes pre-tokens by a vocabulary of ranks, which are also the token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.perfect = MinimalPerfectHash(list(ranks))
        self.slots: list[tuple[bytes, int]] = [(b"", 0)] * len(ranks)
        for token, rank in ranks.items():
            self.slots[self.perfect.slot(token)] = (token, rank)
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        #: Ids of two neighbours, as one number, to the id of both together.
        self.merged = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }

    def piece_ids(self, piece: bytes) -> list[int]:
        token, rank = self.slots[self.perfect.slot(piece)]
        return [rank] if token == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until none can be merged."""
        ids = [self.bytes[b] for b in piece]
        end = len(ids)
        right, left = list(range(1, end + 1)), list(range(-1, end - 1))
        find = self.merged.get
        #: What each part and its right neighbour merge into, if anything.
        pairs = [find(a << 32 | b) for a, b in zip(ids, ids[1:])]
        heap = [rank << 32 | at for at, rank in enumerate(pairs) if rank is not None]
        pairs.append(None)
        heapify(heap)
        while heap:
            best = heappop(heap)
            at, rank = best & 0xFFFFFFFF, best >> 32
            if pairs[at] != rank:
                continue  # one of the two has been merged with another neighbour meanwhile
            gone = right[at]
            after = right[at] = right[gone]
            ids[at], ids[gone], pairs[at], pairs[gone] = rank, -1, None, None
            if after < end:
                left[after] = at
                pairs[at] = joint = find(rank << 32 | ids[after])
                if joint is not None:
                    heappush(heap, joint << 32 | at)
            before = left[at]
            if before >= 0:
                pairs[before] = joint = find(ids[before] << 32 | rank)
                if joint is not None:
                    heappush(heap, joint << 32 | before)
        return [i for i in ids if i >= 0]


class PieceIds(dict):
    """Pre-token to its packed ids, encoded on first use. Bounded: it empties itself when full.

    A worker keeps the last one, so that its next tasks find the words of earlier ones.
    """

    last: PieceIds | None = None

    def __init__(self, coder: BytePairCoder) -> None:
        self.coder = coder

    @classmethod
    def of(cls, coder: BytePairCoder) -> PieceIds:
        if cls.last is None or cls.last.coder is not coder:
            cls.last = cls(coder)
        return cls.last

    def __missing__(self, piece: str) -> bytes:
        found = self.coder.piece_ids(piece.encode())
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def encode(
    docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every whole text: the id column, ``n_tokens`` and ``ids``.

    ``ids`` holds them packed as little-endian unsigned 32-bit integers, as training jobs read
    them. Special tokens are not recognised. A null or empty text gives no tokens; repeated rows
    and null ids give a row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(BytePairCoder(read_ranks(spark, ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceIds.of(shared.value)

        def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = (text.as_py() or "" for text in batch.column(1))
            ids = [b"".join(map(pieces.__getitem__, pre_tokens(text))) for text in texts]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            return pa.record_batch(
                [batch.column(0), counts, pa.array(ids, pa.binary())], ["id", "n_tokens", "ids"]
            )

        return by_slices(encoded)(batches)

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens bigint, ids binary").withColumnRenamed(
        "id", id_column
    )


def decode(encoded: DataFrame, ranks_path: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its packed ids stand for. Null ids: no bytes."""
    spark = encoded.sparkSession
    ship_package(spark)
    tokens = {rank: token for token, rank in read_ranks(spark, ranks_path).items()}
    shared = spark.sparkContext.broadcast(tokens)
    at = encoded.columns.index(ids_column)

    def decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        token = shared.value.__getitem__
        texts = [
            b"".join(map(token, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
            for ids in batch.column(at)
        ]
        return pa.record_batch(
            [*batch.columns, pa.array(texts, pa.binary())], [*encoded_columns, "decoded"]
        )

    encoded_columns = encoded.columns
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(by_slices(decoded), schema)
