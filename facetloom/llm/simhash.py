"""SimHash fingerprints of sliding windows, and an index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from facetloom.llm.arrays import lengths_to_offsets, chunk_slices, concat_ranges

# These limits ensure that a window's vote total for each bit fits in 16 bits.
MAX_WEIGHT, MAX_WIDTH = 8, 4095

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
# Batch sizes that keep the votes and one index's tables, respectively, in the CPU cache.
_WINDOWS_AT_ONCE = 1 << 10
_WINDOWS_PER_RESULT = 1 << 15
_PAIRS_PER_BATCH = 1 << 18

# Lookup table of the eight votes for each byte value and weight, biased to be non-negative. Four votes can then be
# added as one 64-bit integer (SWAR): carries between lanes cancel out when two prefix sums are subtracted.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)).astype(np.int16) * 2 - 1
_VOTES = (
    (np.outer(np.arange(MAX_WEIGHT + 1), _SIGNS) + MAX_WEIGHT)
    .astype(np.uint16)
    .view(np.uint64)
    .reshape(-1, 2)
)


def window_fingerprints(
    features: np.ndarray, weights: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Fingerprint all sliding windows of each width, yielding batches of (width, start offset, fingerprints).

    Each 64-bit feature contributes a weighted vote to every bit (Charikar, 2002). A window's votes are the
    difference of two prefix sums, so its cost is independent of its width.
    """
    for batch_start in range(0, len(features), _WINDOWS_PER_RESULT):
        chunks = {width: [] for width in widths}
        for start in range(
            batch_start,
            min(batch_start + _WINDOWS_PER_RESULT, len(features)),
            _WINDOWS_AT_ONCE,
        ):
            feature_slice = slice(start, start + _WINDOWS_AT_ONCE + max(widths) - 1)
            totals = _cumulative_votes(features[feature_slice], weights[feature_slice])
            for width in widths:
                ends = totals[width : width + _WINDOWS_AT_ONCE]
                chunks[width].append(
                    np.packbits(
                        (ends - totals[: len(ends)]).view(np.uint16)
                        > MAX_WEIGHT * width
                    )
                )
        for width in widths:
            yield width, batch_start, np.concatenate(chunks[width]).view(np.uint64)


def _cumulative_votes(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    votes = _VOTES.take(
        np.repeat(weights * 256, 8) + features.view(np.uint8), axis=0
    ).reshape(-1, 16)
    totals = np.zeros((len(votes) + 1, 16), np.uint64)
    np.cumsum(votes, axis=0, out=totals[1:])
    return totals


class HammingIndex:
    """Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012).

    Each fingerprint is split into four blocks. Two fingerprints within Hamming distance ``radius`` differ
    by at most ``radius // 4`` bits in at least one block. Each fingerprint is indexed under all block values
    within that distance of its own, so four table lookups find every neighbour.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        for values in _blocks(fingerprints):
            buckets = (values[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(buckets, minlength=_BLOCK_VALUES)
            ids = np.argsort(buckets) // len(flip_masks)
            self._tables.append(
                (
                    sizes > 0,
                    lengths_to_offsets(sizes).astype(np.int32),
                    ids.astype(np.int32),
                )
            )

    def neighbours(self, queries: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (query index, fingerprint index, Hamming distance) for every pair within the radius."""
        matches = set()
        for values, (occupied, offsets, ids) in zip(_blocks(queries), self._tables):
            hits = np.flatnonzero(occupied.take(values))
            starts = offsets.take(buckets := values.take(hits))
            sizes = offsets.take(buckets + 1) - starts
            for chunk in chunk_slices(sizes, _PAIRS_PER_BATCH):
                query = np.repeat(hits[chunk], sizes[chunk])
                entry = ids.take(concat_ranges(starts[chunk], sizes[chunk]))
                distances = np.bitwise_count(
                    queries.take(query) ^ self._fingerprints.take(entry)
                )
                in_radius = np.flatnonzero(distances <= self._radius)
                matches.update(
                    zip(
                        query[in_radius].tolist(),
                        entry[in_radius].tolist(),
                        distances[in_radius].tolist(),
                    )
                )
        return matches


def _blocks(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    return (
        fingerprints.view(np.uint16)[block::_BLOCKS].astype(np.int64)
        for block in range(_BLOCKS)
    )
