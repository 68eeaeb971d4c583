import re

import numpy as np
import pyarrow as pa
import pytest

from formweave.llm.words import Words, slices

TEXTS = ["One two  TWO\tthree", None, "", " \n ", "a b c d e f a b c d e", "é È x", "x", "one two two three", "tail", "\x0b\x0cq\x85r"]


def brute(text):
    return [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def test_words_and_hashes_match_a_regular_expression():
    column = pa.array(["skipped", *TEXTS]).slice(1)
    words = Words(column)
    seen = {}
    for i, text in enumerate(TEXTS):
        span = range(words.bounds[i], words.bounds[i + 1])
        assert [words.lower[words.starts[k] : words.ends[k]].tobytes() for k in span] == brute(text)
        for k, word in zip(span, brute(text)):
            assert seen.setdefault(word, words.hashes[k]) == words.hashes[k]
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("k", [1, 3, 5])
def test_shingles_match_word_tuples(k):
    hashes, bounds = Words(pa.array(TEXTS)).shingles(k)
    seen = {}
    for i, text in enumerate(TEXTS):
        words = brute(text)
        expected = [tuple(words[j : j + k]) for j in range(max(len(words) - k + 1, min(len(words), 1)))]
        own = hashes[bounds[i] : bounds[i + 1]]
        assert len(own) == len(expected)
        for shingle, h in zip(expected, own):
            assert seen.setdefault(shingle, h) == h
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("n", range(1, 6))
def test_columns_of_few_words_have_one_shingle(n):
    hashes, bounds = Words(pa.array([" ".join("abcde"[:n]), None])).shingles(5)
    assert len(hashes) == 1 and list(bounds) == [0, 1, 1]


def test_slices_cover_a_column_once():
    column = pa.array(["x" * 10, None, "y" * 500, "", "z"] * 7)
    parts = list(slices(column, 40))
    assert pa.concat_arrays([p for _, p in parts]).equals(column)
    assert [at for at, _ in parts] == list(np.cumsum([0, *[len(p) for _, p in parts]])[:-1])


def test_no_text_at_all():
    words = Words(pa.array([], pa.string()))
    assert len(words) == 0 and len(words.shingles(5)[0]) == 0
    assert len(Words(pa.array([None, ""], pa.string())).shingles(5)[0]) == 0
