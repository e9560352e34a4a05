"""Importance resampling, vector codes and fingerprints, against plain versions of each."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import ODD_TEXTS, documents, prose
from trailflow.llm import fingerprints, queries, target_sampling, vector_codes


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def buckets_of(text: str | None) -> list[int]:
    words = words_of(text)
    runs = [" ".join(words[at : at + k]) for k in (1, 2, 3) for at in range(len(words) - k + 1)]
    return [zlib.crc32(run.encode()) % 10_000 for run in runs]


@pytest.mark.parametrize("share", [2**18, 200, 0])
def test_importance_and_draws_equal_a_plain_version(spark, monkeypatch, share):
    monkeypatch.setattr(target_sampling, "HEAD_SHARE", share)
    monkeypatch.setattr(target_sampling, "PAIRED_WORDS", 16)
    monkeypatch.setattr(target_sampling, "BATCH_BYTES", 2000)
    texts = [*((i, t) for i, t in ODD_TEXTS if i != 7), (8, "Zażółć GĘŚLĄ jaźń " * 9), (9, "x" * 90 + " 日本語 " * 30)]
    texts += [(100 + k, prose(k, 15 + k)) for k in range(80)]
    items = [prose(k, 30) for k in range(5)] + [None, ""]
    target = spark.createDataFrame([(t,) for t in items], "text string")
    found = target_sampling.resample(documents(spark, texts), target, percent=30).collect()
    source = Counter(b for _, t in texts for b in buckets_of(t))
    wanted = Counter(b for t in items for b in buckets_of(t))
    above, below = source.total() + 10_000, wanted.total() + 10_000
    rows = {}
    for doc, text in texts:
        ratios = [(wanted[b] + 1) * above / ((source[b] + 1) * below) for b in buckets_of(text)]
        weight = sum(math.floor(1000 * math.log(r)) for r in ratios)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc] = [len(ratios), weight, weight + noise if doc else None, None]
    long = [doc for doc, text in texts if len(words_of(text)) >= 20]
    best = sorted((doc for doc in long if doc), key=lambda doc: (-rows[doc][2], doc))
    for rank, doc in enumerate(best[: 30 * len(long) // 100]):
        rows[doc][3] = rank + 1
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == rows
    assert target_sampling.resample(documents(spark, []), target).count() == 0


def plain_codes(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by trying every entry."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(point: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), at) for at, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for vector in cut.values():
                members[nearest(vector[p], book)[1]].append(vector[p])
            books[p] = [
                [sum(x) // len(members[at]) for x in zip(*members[at])] if members[at] else entry
                for at, entry in enumerate(book)
            ]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([at for _, at in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("digits", [1, 3])
def test_codes_equal_trying_every_entry(spark, digits):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(size=(150, 16)), digits)
    values[100:110] = values[:10]
    rows = [(int(i), v.tolist(), "x") for i, v in zip(rng.permutation(150), values)]
    odd = [None, [None, *values[0, 1:].tolist()], [math.nan] * 16, [math.inf] * 16, [], [1.0] * 8]
    table = [*rows, *((-1 if vector is None else 500 + at, vector, "x") for at, vector in enumerate(odd))]
    df = spark.createDataFrame(table, "vec_id bigint, embedding array<float>, code string")
    codes, books = vector_codes.compress(df, parts=4, entries=7, rounds=3)
    scaled = {i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v, _ in rows}
    wanted, wanted_books = plain_codes(scaled, 4, 7, 3)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == wanted
    assert books.tolist() == wanted_books
    assert vector_codes.compress(df.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(df, parts=5)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    size = min(4, len(words))
    runs = [" ".join(words[k : k + size]) for k in range(len(words) - size + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(values: dict[int, int], radius: int) -> dict[int, int]:
    root = {i: i for i in values}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(sorted(values), 2):
        if (values[i] ^ values[j]).bit_count() <= radius:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i in values}


def test_fingerprint_components_equal_comparing_all_pairs(spark):
    texts = [(i, t) for i, t in ODD_TEXTS if i not in (None, 7)] + [(8, " no ASCII spaces")]
    for k in range(25):
        words = prose(k, 400).split()
        texts += [(100 + 4 * k + n, " ".join([*words[: 399 - n], f"Change{n}"])) for n in range(4)]
    found = fingerprints.near_duplicates(documents(spark, [*texts, (None, "no id")])).collect()
    values = {i: plain_fingerprint(t) for i, t in texts}
    classes = components(values, 4)
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {
        i: (values[i], classes[i]) for i in values
    }
    assert len(set(classes.values())) < len(values) - 25
    assert fingerprints.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("largest", [4096, 70])
def test_links_of_crowded_groups_equal_comparing_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(fingerprints, "LARGEST_GROUP", largest)
    monkeypatch.setattr(fingerprints, "COMPARED_WORDS", 300)
    rng = np.random.default_rng(3)

    def near(value: int, bits: int) -> int:
        for bit in rng.choice(52, bits, replace=False).tolist():
            value ^= 1 << bit
        return value

    # One crowd around a centre, a smaller one, chains that lead away, and others with equal blocks.
    crowd = [near(2**63, int(rng.integers(1, 5))) for _ in range(500)]
    other = [near(2**63 + 0xFFFFFFFFFFF, 3) for _ in range(150)]
    chain = list(itertools.accumulate(range(12), lambda v, _: near(v, 4), initial=near(2**63, 20)))
    apart = [2**63 + int(x) for x in rng.integers(0, 2**52, 100)]
    values = dict(enumerate(dict.fromkeys([*crowd, *other, *chain, *apart])))
    signed = [(i, v - 2**64 if v >= 2**63 else v) for i, v in values.items()]
    kinds = spark.createDataFrame(signed, "id bigint, fingerprint bigint")
    links = fingerprints.connected_components(fingerprints.fingerprint_links(kinds, 4), "a", "b")
    found = {r.node: r.component for r in links.collect()}
    assert {i: found.get(i, i) for i in values} == components(values, 4)


def test_digests_of_whole_tables(spark, sf001):
    vectors = queries.vector_code_digests(spark, sf001).collect()
    assert len(vectors) == spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    assert all(re.fullmatch("(0[0-9a-f]){8}", r.code) for r in vectors)
    assert sum({r.label_error for r in vectors}) == sum(r.error for r in vectors)
    docs = queries.near_duplicate_components(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in queries.documents(spark, sf001).collect()}
    assert {r.doc_id: r.fingerprint for r in docs} == {i: f"{plain_fingerprint(t):016x}" for i, t in texts.items()}
