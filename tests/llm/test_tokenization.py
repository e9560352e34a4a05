"""Byte-level BPE against the tiktoken library, and token counts against plain greedy matching."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken

from tests.llm.corpora import ODD_TEXTS, documents, prose
from trailflow.llm import byte_pairs, token_counts
from trailflow.llm.perfect_hash import MinimalPerfectHash

TEXTS = [
    "It's  two   spaces,\n\n\nthree lines\t\tand 1234 digits; they'll've DON'T",
    "Grüße aus Köln, où ça? ¿Qué años? 日本語のテキスト и русский ١٢٣ ½",
    "emoji 👩‍👩‍👧 and  no-break space \x1c control",
    "a" * 3000 + " " * 200 + "=" * 500,
    prose(3, 200),
]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(ranks_path):
    with open(ranks_path, "rb") as file:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, ranks_path, ranks):
    reference = tiktoken.Encoding(
        "own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs = documents(spark, [*ODD_TEXTS, *enumerate(TEXTS, 100)])
    encoded = byte_pairs.encode(docs, ranks_path)
    rows = byte_pairs.decode(encoded, ranks_path).collect()
    assert len(rows) == docs.count()
    texts = dict([*ODD_TEXTS, *enumerate(TEXTS, 100)])
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert row.n_tokens == len(row.ids) // 4
        assert bytes(row.decoded) == text.encode()


def test_empty_table(spark, ranks_path):
    docs = documents(spark, [])
    assert byte_pairs.decode(byte_pairs.encode(docs, ranks_path), ranks_path).count() == 0
    assert token_counts.count_tokens(docs, ranks_path).count() == 0


def test_perfect_hash_is_minimal():
    for count in (0, 1, 2, 5, 1000):
        keys = [f"key {k}".encode() for k in range(count)]
        perfect = MinimalPerfectHash(keys)
        assert sorted(map(perfect.slot, keys)) == list(range(count))


def greedy_count(text: bytes, tokens: set[bytes]) -> int:
    at = count = 0
    while at < len(text):
        ends = [e for e in range(len(text), at, -1) if text[at:e] in tokens]
        at, count = (ends or [at + 1])[0], count + 1
    return count


def test_longest_match_counts_equal_greedy_matching():
    tokens = [b"a", b"b", b"ab", b"abcd", b"bc", b"cde", b"d", b"dab", b"abab", b"babcx"]
    counter = token_counts.LongestMatchCounter(tokens)
    rng = np.random.default_rng(0)
    for _ in range(3000):
        text = bytes(rng.choice(list(b"abcdex"), rng.integers(0, 12)).tolist())
        assert counter.count(text) == greedy_count(text, set(tokens)), text


def test_token_counts_of_documents(spark, ranks_path, ranks):
    docs = documents(spark, [(1, None), (2, ""), (3, TEXTS[0]), (3, TEXTS[0]), (4, TEXTS[1])])
    tokens = set(ranks)
    found = sorted((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, ranks_path).collect())
    wanted = [
        sum(greedy_count(p.encode(), tokens) for p in byte_pairs.pre_tokens(t)) for t in TEXTS[:2]
    ]
    assert found == [(1, 0), (2, 0), (3, wanted[0]), (3, wanted[0]), (4, wanted[1])]
