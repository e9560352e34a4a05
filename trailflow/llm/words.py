"""Words and word shingles of a text as 64-bit hashes, and batch-wise work on documents."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from trailflow.llm.scripts import SPACELESS

#: Runs of letters and digits, or single characters in scripts without spaces.
WORD = re.compile(rf"[^\W{SPACELESS}]+|\w")
#: Shingles are runs of this many consecutive words unless an operator is told otherwise.
SHINGLE_WORDS = 5
#: Characters that are hashed at a time; longer words are hashed by themselves.
HASHED_CHARACTERS = 2**16

_ODD = np.uint64(0x9E3779B97F4A7C15)


@cache
def character_kinds() -> np.ndarray:
    """By code point: 0 outside words, 1 within them, 2 if the character is a word by itself."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.zeros(len(every), np.uint8)
    for found in re.finditer(rf"([^\W{SPACELESS}]+)|\w", every):
        kinds[found.start() : found.end()] = 1 if found[1] else 2
    return kinds


@cache
def place_factors() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number by a character's place, and their inverses modulo 2 ** 64."""
    inverse = np.uint64(pow(int(_ODD), -1, 2**64))
    powers = (np.full(HASHED_CHARACTERS, factor) for factor in (_ODD, inverse))
    up, down = map(np.multiply.accumulate, powers)
    return up, down


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of ``text``, lower-cased, in order; ``WORD`` says what a word is.

    A word's hash is a polynomial of its characters. The sums over whole stretches of text give those
    of all words in them at once.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_kinds()[points]
    within = kinds > 0
    parted = np.ones(len(points) + 1, bool)
    parted[1:-1] = kinds[1:] * kinds[:-1] != 1
    starts = np.flatnonzero(within & parted[:-1])
    ends = np.flatnonzero(within & parted[1:]) + 1
    values = np.zeros(len(starts), np.uint64)
    up, down = place_factors()
    done = 0
    while done < len(starts):
        begin = starts[done]
        last = int(np.searchsorted(ends, begin + HASHED_CHARACTERS, side="right"))
        if last == done:
            last = done + 1
            values[done] = xxhash.xxh3_64_intdigest(points[begin : ends[done]].tobytes())
        else:
            stretch = points[begin : ends[last - 1]]
            sums = np.zeros(len(stretch) + 1, np.uint64)
            np.cumsum(stretch * up[: len(stretch)], out=sums[1:])
            first = starts[done:last] - begin
            values[done:last] = (sums[ends[done:last] - begin] - sums[first]) * down[first]
        done = last
    return mixed(values)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, so that its order and any of its bits look random."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``size`` words, repeats included.

    A text with fewer words has one shingle made of all of them; a text without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _ODD + words[k : k + count]
    return mixed(total)


@cache
def hash_factors(count: int) -> np.ndarray:
    rng = np.random.default_rng(7)
    return rng.integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` 32-bit MinHash values of a shingle set, each under its own hash function."""
    factors = hash_factors(count)
    least = np.full(count, 2**32 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096, None] * factors
        least = np.minimum(least, (part >> np.uint64(32)).min(axis=0))
    return least.astype(np.uint32)


def by_slices(
    function: Callable[[pa.RecordBatch], pa.RecordBatch], rows: int = 256
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that hands ``function`` at most ``rows`` rows at a time.

    Spark sends up to 10,000 rows in a batch. Small slices bound what a worker holds besides it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield function(batch.slice(start, rows))

    return run
