"""Fit piece probabilities for a fixed vocabulary to a corpus using expectation maximisation (EM)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetloom.llm.lattice import Vocabulary, expected_piece_counts


def fit_piece_models(
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    num_groups: int,
    iterations: int,
    prior_strength: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one unigram model per group from a materialized table of ``group``, ``word`` and ``count``.

    Each model is initialised from the vocabulary's probabilities, which also act as a smoothing prior with a total
    pseudocount of ``prior_strength``. Each iteration scans all distinct words and collects at most one value per
    piece and group to the driver.

    Returns the log probabilities, with shape (pieces, groups), and the expected total piece count of each group.
    """
    prior = prior_strength * np.exp(vocabulary.log_probabilities)[:, None]
    counts = np.zeros((len(prior), num_groups))

    def compute_smoothed_log_probs() -> np.ndarray:
        return np.log((counts + prior) / (counts.sum(axis=0) + prior_strength))

    for _ in range(iterations):
        counts = _expected_counts(word_counts, vocabulary, compute_smoothed_log_probs())
    return compute_smoothed_log_probs(), counts.sum(axis=0)


def _expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_probabilities)
        for batch in batches:
            groups = batch["group"].to_numpy()
            for group in np.unique(groups):
                words = batch.filter(groups == group)
                model = log_probabilities[:, group].copy()
                counts[:, group] += expected_piece_counts(
                    vocabulary, words["word"], words["count"].to_numpy(), model
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_partition_counts, "cell bigint, count double"
    )
    merged_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros_like(log_probabilities)
    totals.flat[merged_counts["cell"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals
