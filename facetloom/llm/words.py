"""Vectorized tokenization of Arrow text batches, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from facetloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    get_bytes_and_offsets,
    segment_ids,
    chunk_slices,
    concat_ranges,
    mix64,
)
from facetloom.llm.columns import text_or_empty

# Chunks of this size keep a task's arrays in the CPU cache.
SMALL_CHUNK_BYTES = 1 << 19
# For work done once per distinct word: larger chunks have proportionally fewer distinct words.
LARGE_CHUNK_BYTES = 1 << 23

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


_NON_SPACE = _byte_class(rb"[^\x20\x09-\x0d]")
_ALPHANUMERIC = _byte_class(rb"[0-9a-z\x80-\xff]")
_ALPHABETIC = _byte_class(rb"[a-z\x80-\xff]")


class Words:
    """A tokenized batch of texts. Words are stored in order; text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, word_byte_table: bytes):
        data, text_offsets = get_bytes_and_offsets(texts)
        # Separate the texts with spaces, and pad the end so an 8-byte read from any word start stays in bounds.
        self._data = np.insert(data, text_offsets, ord(" ")).tobytes() + b" " * 8
        self._in_word = np.frombuffer(self._data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(
            self._starts, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.bounds)

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the words in ``[start, stop)`` as Python bytes objects."""
        spans = zip(
            self._starts[start:stop].tolist(), self.lengths[start:stop].tolist()
        )
        return [self._data[offset : offset + length] for offset, length in spans]

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words: return a binary array of distinct words and each word's index into it."""
        word_bytes = np.frombuffer(self._data, np.uint8)[self._in_word]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths).astype(np.int32)),
            pa.py_buffer(word_bytes),
        ]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(self.lengths), buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(blocks + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_blocks(self._starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        block_offset = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self._starts[word_idx] + block_offset, lengths[word_idx] - block_offset
            ),
        )
        return hashes

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values into one total per text."""
        totals = np.zeros(len(self.counts), values.dtype)
        has_words = self.counts > 0
        totals[has_words] = np.add.reduceat(values, self.bounds[:-1][has_words])
        return totals


def spaced_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return Words(pc.ascii_lower(texts), _NON_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Lowercase and tokenize on ASCII whitespace and punctuation."""
    return Words(pc.utf8_lower(texts), _ALPHANUMERIC)


def letter_words(texts: pa.Array) -> Words:
    """Lowercase and tokenize on ASCII whitespace, punctuation and digits."""
    return Words(pc.utf8_lower(texts), _ALPHABETIC)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = SMALL_CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks of whole texts. ``func`` never receives nulls."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _text_chunk_slices(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(_valid_text())


def word_counts(
    documents: DataFrame, tokenize: Callable[[pa.Array], Words], group: Column
) -> DataFrame:
    """Return the ``count`` of each ``word`` (as bytes) per document ``group``, a non-negative integer."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _text_chunk_slices(batch["text"], LARGE_CHUNK_BYTES):
                words = tokenize(batch["text"][chunk])
                vocab, word_ids = words.distinct()
                group_ids = batch["group"][chunk].to_numpy()[segment_ids(words.counts)]
                keys, counts = np.unique(group_ids << 32 | word_ids, return_counts=True)
                yield pa.record_batch(
                    {
                        "group": keys >> 32,
                        "word": vocab.take(keys & 0xFFFFFFFF),
                        "count": counts,
                    }
                )

    texts = documents.select(
        group.cast("bigint").alias("group"), _valid_text().alias("text")
    )
    partial_counts = texts.mapInArrow(
        count_words, "group bigint, word binary, count bigint"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("count").alias("count"))


def _text_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())
