"""Tests for word tokenization and hashing against a regex reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seedline.llm.arrays import iter_chunk_slices
from seedline.llm.words import Words

texts = st.lists(st.text("aAb1 _.\n\0é😀", max_size=40), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(texts)
def test_word_and_ngram_hashes_match_iff_text_matches(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("A", "a"))
        for text in texts
    ]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    indexes = np.arange(len(words.hashes))
    assert words.spell(indexes, indexes < 0).to_pylist() == sum(expected, [])
    for size in (1, 3):
        ngrams = [
            tuple(tokens[start : start + size])
            for tokens in expected
            for start in range(len(tokens))
        ]
        hashes = words.grams(size).tolist()
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


def test_chunks_cover_all_rows_and_split_after_long_text():
    assert list(iter_chunk_slices(np.array([10, 10**7, 10, 10]))) == [
        slice(0, 2),
        slice(2, 4),
    ]
    assert not list(iter_chunk_slices(np.array([])))
