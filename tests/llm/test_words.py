import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from facetloom.llm.arrays import chunk_slices
from facetloom.llm.words import tokenize_alphanumeric, spaced_words

TEXTS = st.lists(st.text("abAB é\t\n.\x00\u2003", max_size=40), max_size=6)


@given(TEXTS)
def test_whitespace_tokenization_matches_regex(texts):
    tokenized = spaced_words(pa.array(["skipped", *texts])[1:])
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts
    ]
    assert [
        tokenized.spelled(*tokenized.bounds[index : index + 2])
        for index in range(len(texts))
    ] == expected
    distinct_words, indices = tokenized.distinct()
    assert distinct_words.take(indices).to_pylist() == sum(expected, [])
    assert tokenized.sums(tokenized.lengths).tolist() == [
        sum(map(len, words)) for words in expected
    ]


@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), max_size=30))
def test_word_hashes_are_consistent_and_do_not_collide(words):
    hashes = spaced_words(pa.array([" ".join(words + words)])).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words + words)))


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    assert tokenize_alphanumeric(pa.array(["ÉTÉ, 2b|c!!"])).spelled(0, 3) == [
        "été".encode(),
        b"2b",
        b"c",
    ]


def test_chunk_slices_isolates_oversized_element():
    assert list(chunk_slices(np.array([2, 2, 9, 0, 3, 3]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
