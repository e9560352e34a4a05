"""Word hashes against the words that the pattern finds."""

from __future__ import annotations

import sys

from hypothesis import given, settings
from hypothesis import strategies as st

from trailflow.llm.words import HASHED_CHARACTERS, WORD, character_kinds, word_hashes

pieces = st.one_of(st.sampled_from(["a", "ab", "ba", "A", " ", "\n", "_", "7", "é", "中", "文", "ไ", "İ", "Σ"]), st.text())


def check(text: str) -> None:
    words, hashes = WORD.findall(text.lower()), word_hashes(text).tolist()
    assert len(words) == len(hashes)
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None)  # The table of characters is made on first use.
@given(st.lists(pieces))
def test_equal_words_and_no_others_have_equal_hashes(parts: list[str]) -> None:
    check("".join(parts))


def test_words_at_the_end_of_a_stretch_and_longer_ones() -> None:
    for size in (HASHED_CHARACTERS - 1, HASHED_CHARACTERS, HASHED_CHARACTERS + 1):
        check("x" * size + " y x " + "x" * size)
    check("one two three " * HASHED_CHARACTERS)


def test_every_character_joins_words_as_the_pattern_says() -> None:
    kinds = character_kinds().tolist()
    assert kinds == [len(WORD.findall(2 * chr(point))) for point in range(sys.maxunicode + 1)]
    check("0ꀀ")
