import math
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from facetloom.llm.lattice import (
    Lattice,
    Vocabulary,
    split_into_chunks,
    expected_piece_counts,
    word_log_likelihoods,
)

TINY_VOCABULARY = Vocabulary(
    {
        b"a": 0.3,
        b"b": 0.2,
        b" a": 0.1,
        b"ab": 0.1,
        b"aa": 0.05,
        b" bab": 0.05,
        "é".encode(): 0.01,
    }
)
PIECE_PROBABILITIES = dict(
    zip(TINY_VOCABULARY.pieces, np.exp(TINY_VOCABULARY.log_probabilities))
)
WORDS = st.lists(
    st.text("abéz", min_size=1, max_size=7).map(str.encode), min_size=1, max_size=8
)


def enumerate_segmentations(text: bytes) -> list[list[bytes]]:
    if not text:
        return [[]]
    prefixes = (
        text[:end]
        for end in range(1, len(text) + 1)
        if text[:end] in PIECE_PROBABILITIES
    )
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(text[len(prefix) :])
    ]


def probability(pieces: list[bytes]) -> float:
    return math.prod(PIECE_PROBABILITIES[piece] for piece in pieces)


@settings(deadline=None)
@given(WORDS)
def test_forward_algorithm_sums_over_all_segmentations_per_model(words):
    models = np.stack(
        [TINY_VOCABULARY.log_probabilities, np.zeros(len(TINY_VOCABULARY.pieces))],
        axis=1,
    )
    segmentations_per_word = [enumerate_segmentations(b" " + word) for word in words]
    expected = np.log(
        [
            [sum(map(probability, segmentations)), len(segmentations)]
            for segmentations in segmentations_per_word
        ]
    )
    assert word_log_likelihoods(
        TINY_VOCABULARY, pa.array(words), models
    ) == pytest.approx(expected)


@settings(deadline=None)
@given(WORDS)
def test_expected_counts_average_over_all_segmentations(words):
    expected = Counter()
    for count, word in enumerate(words, 1):
        segmentations = enumerate_segmentations(b" " + word)
        for pieces in segmentations:
            for piece in pieces:
                expected[piece] += (
                    count * probability(pieces) / sum(map(probability, segmentations))
                )
    actual = expected_piece_counts(
        TINY_VOCABULARY,
        pa.array(words),
        np.arange(len(words)) + 1,
        TINY_VOCABULARY.log_probabilities,
    )
    assert actual == pytest.approx(
        [expected[piece] for piece in TINY_VOCABULARY.pieces]
    )


def test_very_long_word_does_not_underflow():
    actual = word_log_likelihoods(
        TINY_VOCABULARY,
        pa.array([b"z" * 30_000]),
        TINY_VOCABULARY.log_probabilities[:, None],
    )
    assert actual[0, 0] == pytest.approx(30_001 * math.log(PIECE_PROBABILITIES[b"z"]))


def test_loaded_vocabulary_probabilities_are_normalized_and_follow_rank(vocabulary):
    scores = dict(zip(vocabulary.pieces, vocabulary.log_probabilities))
    assert np.exp(vocabulary.log_probabilities).sum() == pytest.approx(1)
    assert scores[b" the"] > scores[b" theory"] > scores[b"\xff"]


def test_long_unsplittable_word_does_not_underflow():
    word = pa.array([b"a" * 3000])
    assert len(split_into_chunks(TINY_VOCABULARY, word)[0]) == 1
    actual = word_log_likelihoods(
        TINY_VOCABULARY, word, TINY_VOCABULARY.log_probabilities[:, None]
    )[0, 0]
    assert (
        math.log(PIECE_PROBABILITIES[b" a"])
        + 2999 * math.log(PIECE_PROBABILITIES[b"a"])
        < actual
        < math.log(np.finfo(float).tiny)
    )


def test_text_without_spaces_splits_into_short_chunks_with_same_likelihood(
    vocabulary, rng
):
    word = "".join(
        rng.choice([chr(0x4E00 + rng.randrange(3000)), "the", "7"]) for _ in range(2000)
    ).encode()
    chunks = split_into_chunks(vocabulary, pa.array([word]))[0].to_pylist()
    assert b"".join(chunks) == b" " + word
    assert max(map(len, chunks)) < 50
    model = vocabulary.log_probabilities[:, None]
    expected = Lattice(vocabulary, pa.array([b" " + word])).log_likelihoods(model)
    assert word_log_likelihoods(vocabulary, pa.array([word]), model) == pytest.approx(
        expected, rel=1e-12
    )


def test_empty_input_returns_no_likelihoods_and_zero_piece_counts():
    words = pa.array([], pa.binary())
    assert word_log_likelihoods(
        TINY_VOCABULARY, words, TINY_VOCABULARY.log_probabilities[:, None]
    ).shape == (0, 1)
    assert not expected_piece_counts(
        TINY_VOCABULARY, words, np.zeros(0), TINY_VOCABULARY.log_probabilities
    ).any()


def test_unigram_model_scores_are_loaded_as_log_probabilities(tmp_path):
    def encode_piece(piece: str, probability: float, piece_type: int = 1) -> bytes:
        """Serialize a piece's text, score and type as a protobuf message."""
        text = piece.encode()
        fields = (
            bytes([0x0A, len(text)])
            + text
            + struct.pack("<BfBB", 0x15, math.log(probability), 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    # Build a synthetic SentencePiece model file.
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(
        encode_piece("<unk>", 1, piece_type=2)
        + encode_piece("\N{LOWER ONE EIGHTH BLOCK}a", 0.7)
        + encode_piece("b", 0.1)
    )
    loaded = Vocabulary.load(str(model_file))
    scores = dict(zip(loaded.pieces, loaded.log_probabilities))
    assert b"<unk>" not in scores
    assert math.exp(scores[b" a"] - scores[b"b"]) == pytest.approx(7)
