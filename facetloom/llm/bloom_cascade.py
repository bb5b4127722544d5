"""Bloom filter cascade for exact membership tests over a known universe of keys (Larisch et al., 2017).

The first level encodes the members. The second encodes the first level's false positives among the
non-members, the third encodes the second level's false positives among the members, and so on until none
remain. The size is linear in the number of members and only logarithmic in the size of the universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    explode,
    expr,
    sha2,
    shiftright,
    unhex,
)

from facetloom.llm.arrays import get_bytes_and_offsets, to_list_array, mix64
from facetloom.sources.workspace import materialize

_LATER_ERROR_RATE = 1 / 16


def key_digest(key: Column) -> Column:
    """Return the first 128 bits of the key's SHA-256 hash, the key format a cascade expects."""
    return unhex(sha2(key, 256)[1:32])


@dataclass(frozen=True)
class _BloomLevel:
    words: np.ndarray
    probes: int
    salt: int

    def admits(self, digests: pa.Array) -> np.ndarray:
        bits = _bit_positions(digests, 64 * len(self.words), self.probes, self.salt)
        return (self.words[bits >> 6] >> (bits & 63) & 1).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[_BloomLevel, ...]

    def contains(self, digests: pa.Array) -> np.ndarray:
        """Return a membership mask for keys in the universe. Members pass an odd number of consecutive levels."""
        is_member = np.zeros(len(digests), bool)
        candidates = np.arange(len(digests))
        for level in self.levels:
            candidates = candidates[level.admits(digests.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def build_cascade(members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
    """Build a cascade from two DataFrames with a ``digest`` column.

    Both may contain duplicates, and the universe may include members. The universe is counted and scanned,
    but only the few keys that pass the first level are shuffled.
    """
    include_df = materialize(members_df.distinct())
    exclude_df = universe_df
    levels = []
    while n_keys := include_df.count():
        error_rate = (
            _LATER_ERROR_RATE
            if levels
            else min(0.5, n_keys / (math.sqrt(2) * max(universe_df.count(), 1)))
        )
        level = _build_level(include_df, n_keys, error_rate, salt=len(levels))
        levels.append(level)
        include_df, exclude_df = (
            materialize(
                _filter_by_level(exclude_df, level).distinct().subtract(include_df)
            ),
            include_df,
        )
    return BloomCascade(tuple(levels))


def _filter_by_level(keys_df: DataFrame, level: _BloomLevel) -> DataFrame:
    return keys_df.where(
        arrow_udf(lambda digests: pa.array(level.admits(digests)), "boolean")("digest")
    )


def _build_level(
    keys_df: DataFrame, n_keys: int, error_rate: float, salt: int
) -> _BloomLevel:
    n_hashes = math.ceil(-math.log2(error_rate))
    n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)

    def compute_positions(digests: pa.Array) -> pa.Array:
        return to_list_array(
            _bit_positions(digests, 64 * n_words, n_hashes, salt).ravel(),
            np.full(len(digests), n_hashes),
        )

    bits_df = keys_df.select(
        explode(arrow_udf(compute_positions, "array<bigint>")("digest")).alias("bit")
    )
    nonzero_words = (
        bits_df.groupBy(shiftright("bit", 6))
        .agg(bit_or(expr("1L << int(bit % 64)")))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return _BloomLevel(words, n_hashes, salt)


def _bit_positions(
    digests: pa.Array, n_bits: int, n_hashes: int, salt: int
) -> np.ndarray:
    halves = get_bytes_and_offsets(digests)[0].view(np.uint64).reshape(-1, 2)
    seeds = np.arange(n_hashes, dtype=np.uint64) + np.uint64(salt << 32)
    return (
        mix64(mix64(halves[:, :1] + seeds) ^ halves[:, 1:]) % np.uint64(n_bits)
    ).astype(np.int64)
