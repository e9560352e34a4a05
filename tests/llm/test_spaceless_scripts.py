"""Texts in scripts without spaces, and benchmark items of few words. All texts are made up."""

from __future__ import annotations

import random

from tests.llm.corpora import documents, prose
from trailflow.llm import containment, similarity_join
from trailflow.llm.words import WORD


def chinese(seed: int, length: int) -> str:
    rng = random.Random(seed)
    return "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(length))


def test_characters_are_words():
    assert WORD.findall("two words, 今天 3rd ไทย") == ["two", "words", "今", "天", "3rd", "ไ", "ท", "ย"]


def test_items_in_scripts_without_spaces_are_found(spark):
    item = chinese(1, 60)
    texts = [(k, chinese(10 + k, 200) + item + chinese(20 + k, 90)) for k in range(2)]
    texts += [(5, chinese(30, 400)), (6, prose(6, 100))]
    items = spark.createDataFrame([(1, item), (2, chinese(2, 50))], "item_id bigint, text string")
    found = containment.contained_items(documents(spark, texts), items).collect()
    assert sorted(tuple(row) for row in found) == [(0, 1, 1.0), (1, 1, 1.0)]


def test_items_of_few_words_are_found_whole(spark):
    texts = [
        (1, "Who wrote it? The Quick, brown fox."),
        (2, "the quick fox is brown"),
        (3, "lorem"),
        (4, None),
        (5, "a loremipsum b"),
        (5, "quick brown fox"),
    ]
    items = [(1, "the quick brown fox"), (2, "Lorem!"), (3, ""), (4, None), (None, "brown"), (6, "quick brown")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = containment.contained_items(documents(spark, texts), table).collect()
    assert sorted(tuple(row) for row in found) == [(1, 1, 1.0), (1, 6, 1.0), (3, 2, 1.0), (5, 6, 1.0)]


def test_near_copies_in_scripts_without_spaces_are_joined(spark):
    text = chinese(3, 600)
    texts = [(1, text), (2, text[:300] + "中" + text[301:]), (3, chinese(4, 600))]
    classes = similarity_join.similar_documents(documents(spark, texts)).collect()
    by_id = {row.doc_id: row.class_id for row in classes}
    assert by_id[1] == by_id[2] != by_id[3]
