"""Token counts by greedy longest match, without building the tokens.

All tokens of a vocabulary form a trie. Where the next byte leads out of it, a failure link jumps
to the node of what remains once the longest tokens are taken off, and the link knows how many it
took off. So a text is read once, byte by byte, however the matches fall.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.llm.byte_pairs import pre_tokens, read_ranks
from trailflow.llm.words import by_slices
from trailflow.runtime import ship_package

#: Pre-tokens whose counts a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 1_000_000
#: Longer pre-tokens are counted each time, so that a few of them can't fill the memory.
LONGEST_REMEMBERED = 40


class LongestMatchCounter:
    """Counts the greedy longest-match tokens of a byte string in linear time.

    A byte that starts no token counts as a token of its own.
    """

    def __init__(self, tokens: list[bytes]) -> None:
        #: Node and byte, as one number, to the next node; 0 is the root.
        self.next: dict[int, int] = {}
        parents, ends = [(0, 0)], [False]
        for token in tokens:
            node = 0
            for byte in token:
                step = node << 8 | byte
                if step not in self.next:
                    self.next[step] = len(parents)
                    parents.append((node, byte))
                    ends.append(False)
                node = self.next[step]
            ends[node] = True
        #: For each node: where its failure link leads, and how many tokens the link takes off.
        self.link, self.taken = [0] * len(parents), [0] * len(parents)
        depth = [0] * len(parents)
        for node in range(1, len(parents)):
            depth[node] = depth[parents[node][0]] + 1
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            if ends[node]:
                self.taken[node] = 1
            else:
                parent, byte = parents[node]
                if parent:
                    at, taken = self._step(self.link[parent], byte)
                    self.link[node], self.taken[node] = at, self.taken[parent] + taken
                else:
                    self.taken[node] = 1

    def _step(self, node: int, byte: int) -> tuple[int, int]:
        """The node after one more byte, and the tokens taken off on the way."""
        taken = 0
        while (after := self.next.get(node << 8 | byte)) is None:
            if not node:
                return 0, taken + 1
            taken += self.taken[node]
            node = self.link[node]
        return after, taken

    def count(self, piece: bytes) -> int:
        node = total = 0
        for byte in piece:
            node, taken = self._step(node, byte)
            total += taken
        while node:
            total += self.taken[node]
            node = self.link[node]
        return total


class PieceCounts(dict):
    """Pre-token to its number of tokens, kept by a worker over its tasks, bounded as above."""

    last: PieceCounts | None = None

    def __init__(self, counter: LongestMatchCounter) -> None:
        self.counter = counter

    @classmethod
    def of(cls, counter: LongestMatchCounter) -> PieceCounts:
        if cls.last is None or cls.last.counter is not counter:
            cls.last = cls(counter)
        return cls.last

    def __missing__(self, piece: str) -> int:
        count = self.counter.count(piece.encode())
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count


def count_tokens(
    docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id and ``n_tokens`` of every whole text.

    Texts are cut into pre-tokens as for byte-level BPE, and each is covered by the longest
    vocabulary tokens from the left. A null or empty text has none; repeated rows and null ids
    give a row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(LongestMatchCounter(list(read_ranks(spark, ranks_path))))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = PieceCounts.of(shared.value).__getitem__
        texts = map(pa.StringScalar.as_py, batch.column(1))
        counts = [sum(map(pieces, pre_tokens(text))) for text in texts]
        return pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    rows = docs.select(
        docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(by_slices(count), f"id {kind}, n_tokens bigint").withColumnRenamed(
        "id", id_column
    )
