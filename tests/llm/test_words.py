"""Texts as flat arrays of words."""

from __future__ import annotations

import pyarrow as pa
import pytest

from wayline.llm.words import split

TEXTS = ["b a  b", None, "", " \t\n", "É é\ra", "b a  b"]


@pytest.mark.parametrize("lower", [False, True])
def test_words_of_odd_texts(lower):
    """Null, empty, blank and repeated texts."""
    words = split(pa.array(TEXTS, pa.string()), lower)
    found = [words.vocabulary[c] for c in words.codes]
    assert [found[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == [["b", "a", "b"], [], [], [], ["É", "é", "a"], ["b", "a", "b"]]
    assert words.vocabulary == ["b", "a", "É", "é"] and words.text_of_word().tolist() == [0, 0, 0, 4, 4, 4, 5, 5, 5]


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_no_words(texts):
    words = split(pa.array(texts, pa.string()))
    assert words.offsets.tolist() == [0] * (len(texts) + 1) and words.vocabulary == [] and len(words.codes) == len(words.hashes()) == 0


def test_counting_words_codes_none():
    words = split(pa.array(TEXTS, pa.string()))
    assert words.offsets[-1] == 9 and words.words.type == pa.string()
    assert words.codes.tolist() == [0, 1, 0, 2, 3, 1, 0, 1, 0] and pa.types.is_dictionary(words.words.type)
