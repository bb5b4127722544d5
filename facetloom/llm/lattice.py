"""Word segmentation lattices over a fixed subword vocabulary, with forward-backward sums over their paths.

Pieces are byte strings. Every single byte is a piece, so every word has a path. No piece spans whitespace,
so a text's sum over segmentations is the product of its words' sums. Likewise, a word is split into
*chunks* between any two bytes that are never adjacent in a piece. This leaves the sums unchanged and keeps the
lattices small for text without spaces, such as Chinese or encoded data.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from facetloom.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    segment_ids,
    chunk_slices,
    concat_ranges,
)

_DEFAULT_MODEL = "piece_bpe_32k.model"
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Rank offset in the Zipf-Mandelbrot law, which models frequency as a decreasing function of rank.
_ZIPF_OFFSET = 2.7
_VALUES_PER_BATCH = 1 << 19


class Vocabulary:
    """Subword pieces and their log probabilities. A word's first piece starts with a space."""

    def __init__(self, probabilities: Mapping[bytes, float]):
        min_probability = min(probabilities.values(), default=1.0)
        with_byte_fallback = {
            bytes([value]): min_probability for value in range(256)
        } | dict(probabilities)
        self.pieces = list(with_byte_fallback)
        weights = np.array(list(with_byte_fallback.values()))
        self.log_probabilities = np.log(weights / weights.sum())

    @classmethod
    def load(cls, model_file: str | None = None) -> Vocabulary:
        """Load a SentencePiece model, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

        A unigram model's scores are log probabilities. A BPE model's scores are integer ranks, with merged pieces
        and single characters ranked separately. Each ranking is converted to probabilities using Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(
            model_file or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = [
            model.id_to_piece(piece_id).replace(_WORD_START, " ") for piece_id in ids
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            is_character = np.array([len(piece) == 1 for piece in pieces])
            for mask in (is_character, ~is_character):
                scores[mask] = -np.log(
                    np.argsort(np.argsort(-scores[mask], kind="stable"))
                    + 1
                    + _ZIPF_OFFSET
                )
        return cls(dict(zip(map(str.encode, pieces), np.exp(scores))))

    @cached_property
    def bridged(self) -> np.ndarray:
        """A 256 x 256 mask where ``[a, b]`` is true if byte ``b`` directly follows byte ``a`` in some piece."""
        data, offsets = get_bytes_and_offsets(pa.array(self.pieces))
        non_initial = concat_ranges(offsets[:-1] + 1, np.diff(offsets) - 1)
        is_adjacent = np.zeros((256, 256), bool)
        is_adjacent[data[non_initial - 1], data[non_initial]] = True
        return is_adjacent

    @cached_property
    def backward_trie(self) -> tuple[np.ndarray, np.ndarray]:
        """A trie of the reversed pieces: each node's child by byte (0 if none) and its piece id (-1 if none)."""
        data, offsets = get_bytes_and_offsets(pa.array(self.pieces))
        lengths = np.diff(offsets)
        nodes = np.zeros(len(lengths), np.int64)
        n_nodes = 1
        slots_by_depth = []
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            slots, child = np.unique(
                nodes[active] << 8 | data[offsets[active + 1] - 1 - depth],
                return_inverse=True,
            )
            nodes[active] = n_nodes + child
            n_nodes += len(slots)
            slots_by_depth.append(slots)
        children = np.zeros(n_nodes << 8, np.min_scalar_type(n_nodes))
        piece_ids = np.full(n_nodes, -1, np.int32)
        children[np.concatenate(slots_by_depth)] = np.arange(1, n_nodes)
        piece_ids[nodes] = np.arange(len(lengths))
        return children, piece_ids


class Lattice:
    """The lattices for a batch of chunks, laid out so that one vectorized step advances all of them by a byte.

    There is one cell for the end of each byte, ordered by byte position and then by descending chunk length.
    One extra cell at the end is the shared start state. Each edge is a piece connecting two cells. Memory
    use and the number of steps grow with the longest chunk.
    """

    def __init__(self, vocabulary: Vocabulary, chunks: pa.Array):
        data, offsets = get_bytes_and_offsets(chunks)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        chunks_per_step = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        self._steps = lengths_to_offsets(chunks_per_step)
        self._last_cells = self._steps[lengths - 1] + np.argsort(longest_first)

        step = segment_ids(chunks_per_step)
        chunk_rank = concat_ranges(0, chunks_per_step)
        cell_bytes = data[offsets[longest_first[chunk_rank]] + step]
        previous_cells = np.where(
            step > 0, self._steps[step - 1] + chunk_rank, -1
        ).astype(np.int32)
        targets, self._sources, self._pieces = _build_edges(
            vocabulary, cell_bytes, previous_cells
        )
        self._edge_counts = np.bincount(targets)
        self._edge_bounds = lengths_to_offsets(self._edge_counts)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each chunk's log-likelihood over all segmentations, with one column per model for 2-D input."""
        return self._forward(log_probabilities)[self._last_cells]

    def expected_counts(
        self, log_probabilities: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under one model with the forward-backward algorithm."""
        forward = self._forward(log_probabilities)
        targets = segment_ids(self._edge_counts)
        # Start with each edge's probability given its target cell; the backward pass turns it into an expected count.
        edge_weights = np.exp(
            forward[self._sources] + log_probabilities[self._pieces] - forward[targets]
        )
        cell_counts = np.zeros(len(forward))
        cell_counts[self._last_cells] = occurrences
        edge_offsets = self._edge_bounds[self._steps[::-1]].tolist()
        for stop, start in zip(edge_offsets, edge_offsets[1:]):
            edge_weights[start:stop] *= cell_counts[targets[start:stop]]
            cell_counts[self._sources[start:stop]] += edge_weights[start:stop]
        return np.bincount(self._pieces, edge_weights, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._steps[-1] + 1, *log_probabilities.shape[1:]))
        cell_offsets = self._steps.tolist()
        edge_offsets = self._edge_bounds[self._steps].tolist()
        for cell_start, cell_stop, start, stop in zip(
            cell_offsets, cell_offsets[1:], edge_offsets, edge_offsets[1:]
        ):
            path_scores = forward.take(
                self._sources[start:stop], 0
            ) + log_probabilities.take(self._pieces[start:stop], 0)
            forward[cell_start:cell_stop] = np.logaddexp.reduceat(
                path_scores, self._edge_bounds[cell_start:cell_stop] - start
            )
        return forward


def word_log_likelihoods(
    vocabulary: Vocabulary, words: pa.Array, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods of shape (words, models), given ``log_probabilities`` of shape (pieces, models)."""
    chunks, offsets = split_into_chunks(vocabulary, words)
    log_likelihoods = np.zeros((len(chunks), log_probabilities.shape[1]))
    for batch, lattice in _build_lattices(
        vocabulary, chunks, log_probabilities.shape[1]
    ):
        log_likelihoods[batch] = lattice.log_likelihoods(log_probabilities)
    return np.add.reduceat(log_likelihoods, offsets[:-1])


def expected_piece_counts(
    vocabulary: Vocabulary,
    words: pa.Array,
    word_counts: np.ndarray,
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Return each piece's expected count over all segmentations under one model, weighted by ``word_counts``."""
    chunks, offsets = split_into_chunks(vocabulary, words)
    occurrences = np.repeat(word_counts, np.diff(offsets))
    counts = np.zeros(len(log_probabilities))
    for batch, lattice in _build_lattices(vocabulary, chunks):
        counts += lattice.expected_counts(log_probabilities, occurrences[batch])
    return counts


def split_into_chunks(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Prefix each word with a space and split it into chunks.

    Returns ``(chunks, offsets)``, where word ``i`` consists of ``chunks[offsets[i]:offsets[i + 1]]``.
    """
    word_bytes, offsets = get_bytes_and_offsets(words)
    data = np.insert(word_bytes, offsets[:-1], ord(" "))
    word_offsets = offsets + np.arange(len(offsets))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.bridged[data[:-1], data[1:]]
    is_boundary[word_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(chunk_offsets) - 1,
        [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(chunk_offsets, word_offsets)


def _build_lattices(
    vocabulary: Vocabulary, chunks: pa.Array, n_models: int = 1
) -> Iterator[tuple[slice, Lattice]]:
    """Yield a slice and lattice for each batch of chunks, sized to bound memory use for ``n_models`` models."""
    for batch in chunk_slices(
        pc.binary_length(chunks).to_numpy(), _VALUES_PER_BATCH // (n_models + 3)
    ):
        yield batch, Lattice(vocabulary, chunks[batch])


def _build_edges(
    vocabulary: Vocabulary, cell_bytes: np.ndarray, previous_cells: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Match the trie backward from every cell. Return the edges' targets, sources and piece ids, sorted by target."""
    children, node_pieces = vocabulary.backward_trie
    targets = cells = np.arange(len(cell_bytes), dtype=np.int32)
    nodes = np.zeros(len(cell_bytes), np.int64)
    edges = []
    while len(targets):
        nodes = children[nodes << 8 | cell_bytes[cells]].astype(np.int64)
        cells = previous_cells[cells]
        piece_ids = node_pieces[nodes]
        matched = np.flatnonzero(piece_ids >= 0)
        active = np.flatnonzero((nodes > 0) & (cells >= 0))
        edges.append((targets[matched], cells[matched], piece_ids[matched]))
        targets = targets[active]
        cells = cells[active]
        nodes = nodes[active]
    targets, sources, piece_ids = map(np.concatenate, zip(*edges))
    order = np.argsort(targets, kind="stable")
    return targets[order], sources[order], piece_ids[order]
