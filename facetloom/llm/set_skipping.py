"""Exact Jaccard similarity join of one tile, using set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

Elements are sorted in one global order, by ascending frequency. Elements unique to one set are omitted and
only count towards its size. Any two matching sets must then share a prefix element (prefix filtering).

Work is skipped at two levels. In the index, each posting list is split into blocks by set size and each block
is sorted by position, so a probe stops at the first entry that cannot reach the required overlap. Across
probes, a set similar to the previous one reuses its cached overlaps and adjusts them by the set difference.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from facetloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

Numbers = TypeVar("Numbers", np.ndarray, Column)


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity for a match, stored as the fraction ``part / whole`` to avoid rounding errors."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def links(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        return overlap * self.whole >= (size + other_size - overlap) * self.part

    def could_link(self, max_overlap: Numbers, size: Numbers) -> Numbers:
        """Return whether a set can meet the threshold when it shares at most ``max_overlap`` elements."""
        return max_overlap * self.whole >= size * self.part

    def least_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(-(size + other_sizes) * self.part // (self.part + self.whole))

    def largest_partner(self, max_overlap: Numbers, size: Numbers) -> Numbers:
        """Return the maximum size of a matching set, given at most ``max_overlap`` shared elements."""
        return max_overlap * (self.part + self.whole) / self.part - size


class SkippingIndex:
    """Inverted index over sets of zero-based element IDs."""

    def __init__(
        self,
        elements: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        threshold: JaccardThreshold,
    ):
        self._elements = elements
        self._lengths = lengths
        self._threshold = threshold
        self._starts = lengths_to_offsets(lengths)[:-1]
        self._owners = segment_ids(lengths)
        self.sizes = sizes

        remaining = lengths[self._owners] - concat_ranges(0, lengths)
        prefix = np.flatnonzero(threshold.could_link(remaining, sizes[self._owners]))
        set_indices = self._owners[prefix]
        self._blocks, block_ids = np.unique(
            elements[prefix] << 32 | sizes[set_indices], return_inverse=True
        )
        position_keys = block_ids << 32 | sizes[set_indices] - remaining[prefix]
        order = np.argsort(position_keys)
        self._places = position_keys[order]
        self._entries = set_indices[order]

    def candidates(self, elements: np.ndarray, size: int) -> np.ndarray:
        """Return the indexed sets that pass the prefix, size and positional filters for the probe set."""
        threshold = self._threshold
        remaining = np.arange(len(elements), 0, -1)
        remaining = remaining[threshold.could_link(remaining, size)]
        prefix_keys = elements[: len(remaining)] << 32
        max_sizes = (
            threshold.largest_partner(remaining, size)
            .astype(np.int64)
            .clip(max=(1 << 32) - 1)
        )
        first = np.searchsorted(
            self._blocks, prefix_keys | size * threshold.part // threshold.whole
        )
        blocks = concat_ranges(
            first,
            np.searchsorted(self._blocks, prefix_keys | max_sizes, side="right")
            - first,
        )

        block_sizes = self._blocks[blocks] & 0xFFFFFFFF
        position_limits = np.maximum(
            block_sizes - threshold.least_overlap(size, block_sizes) + 1, 0
        )
        start = np.searchsorted(self._places, blocks << 32)
        stop = np.searchsorted(self._places, blocks << 32 | position_limits)
        return np.flatnonzero(
            np.bincount(self._entries[concat_ranges(start, stop - start)])
        )

    def overlaps(self, element_mask: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Scan each of the given sets and count its elements that are flagged in ``element_mask``."""
        lengths = self._lengths[set_indices]
        is_shared = element_mask[
            self._elements[concat_ranges(self._starts[set_indices], lengths)]
        ]
        return np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )

    def holders(self, elements: np.ndarray) -> np.ndarray:
        """Scan the posting lists of a few ``elements`` to count how many of them each indexed set contains."""
        sorted_elements, set_indices = self._full_lists
        start = np.searchsorted(sorted_elements, elements)
        postings = concat_ranges(
            start, np.searchsorted(sorted_elements, elements, side="right") - start
        )
        return np.bincount(set_indices[postings], minlength=len(self.sizes))

    @cached_property
    def _full_lists(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self._elements)
        return self._elements[order], self._owners[order]


class _OverlapCache:
    """Lazily computed overlaps between a reference set and the indexed sets, reused for similar probe sets."""

    def __init__(self, index: SkippingIndex, elements: np.ndarray, universe_size: int):
        self._index, self._elements = index, elements
        self._is_element = np.zeros(universe_size, bool)
        self._is_element[elements] = True
        self._overlaps = np.full(len(index.sizes), -1)

    def is_like(self, elements: np.ndarray) -> bool:
        symmetric_diff_size = (
            len(elements)
            + len(self._elements)
            - 2 * np.count_nonzero(self._is_element[elements])
        )
        return 2 * symmetric_diff_size <= len(elements)

    def derive_overlaps(
        self, elements: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        cache_misses = candidates[self._overlaps[candidates] < 0]
        self._overlaps[cache_misses] = self._index.overlaps(
            self._is_element, cache_misses
        )
        if elements is self._elements:
            return self._overlaps[candidates]
        added = elements[~self._is_element[elements]]
        removed = np.setdiff1d(self._elements, elements, assume_unique=True)
        return (
            self._overlaps + self._index.holders(added) - self._index.holders(removed)
        )[candidates]


def join_tile(tile: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Join the tile's ``probing`` rows against its ``indexed`` rows; a row may be on both sides.

    Returns one row per matched ``set`` rather than per pair. ``group`` is its connected component within the tile,
    identified by one member's set ID, and ``links`` is the sum of ``copies`` over the sets it matches.
    """
    shingles = tile["shingles"].combine_chunks()
    elements = np.unique(shingles.flatten().to_numpy(), return_inverse=True)[1]
    lengths = shingles.value_lengths().to_numpy().astype(np.int64)
    set_ids, sizes, copies, is_probe, is_indexed = (
        tile[name].to_numpy()
        for name in ("set", "size", "copies", "probing", "indexed")
    )
    offsets = lengths_to_offsets(lengths)
    indexed = np.flatnonzero(is_indexed)
    probes = np.flatnonzero(is_probe)
    index = SkippingIndex(
        elements[np.repeat(is_indexed, lengths)],
        lengths[indexed],
        sizes[indexed],
        threshold,
    )

    components = set_ids.copy()
    match_counts = np.zeros(len(set_ids), np.int64)
    cache = None
    # Sets that start with the same rare element tend to be similar, so probe them consecutively for cache reuse.
    for probe in probes[np.argsort(elements[offsets[probes]])]:
        probe_elements = elements[offsets[probe] : offsets[probe + 1]]
        candidates = index.candidates(probe_elements, sizes[probe])
        candidates = candidates[indexed[candidates] != probe]
        if not len(candidates):
            continue
        if cache is None or not cache.is_like(probe_elements):
            cache = _OverlapCache(index, probe_elements, len(elements))
        overlaps = cache.derive_overlaps(probe_elements, candidates)
        matches = indexed[
            candidates[threshold.links(overlaps, sizes[probe], index.sizes[candidates])]
        ]
        match_counts[probe] += copies[matches].sum()
        match_counts[matches[~is_probe[matches]]] += copies[probe]
        if len(
            components_to_merge := components[matches][
                components[matches] != components[probe]
            ]
        ):
            components[np.isin(components, components_to_merge)] = components[probe]
    return pa.table(
        {"set": set_ids, "group": components, "links": match_counts}
    ).filter(match_counts > 0)
