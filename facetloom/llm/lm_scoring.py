"""Document scoring by likelihood under a subword unigram language model.

Every segmentation of a text is weighted by the scores of an existing vocabulary, and the forward algorithm
sums them in log space. If training texts are given, the scores are first adapted to them. A smoothed
word-level unigram model serves as a baseline.

Word counts are exact. A bounded number of the most frequent words are looked up map-side and the rest
with a join, which keeps the join small and free of hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
)

from facetloom.llm.arrays import to_list_array
from facetloom.llm.lattice import Vocabulary, word_log_likelihoods
from facetloom.llm.piece_models import fit_piece_models
from facetloom.llm.words import (
    LARGE_CHUNK_BYTES,
    apply_text_udf,
    spaced_words,
    word_counts,
)
from facetloom.sources.workspace import materialize

_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class TextModel:
    """A subword unigram model and the counts for its word-level baseline.

    At each step, a text ends with ``end_probability``; otherwise the next piece is drawn from the model.

    ``word_counts`` is a materialized table of training word counts. ``tokens`` and ``distinct_tokens`` are the
    baseline's total and distinct token counts, with an end-of-text token appended to each of the ``texts``.
    """

    vocabulary: Vocabulary
    log_probabilities: np.ndarray
    end_probability: float
    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def fit_text_model(
    training: DataFrame,
    vocabulary: Vocabulary,
    *,
    iterations: int = 2,
    prior_pieces: float = 10_000,
) -> TextModel:
    """Count all words in the ``text`` column and adapt the vocabulary's scores to them.

    With zero ``iterations`` or no rows, the scores are unchanged. Null is treated as empty text, and duplicate
    rows are counted each time.
    """
    counts = materialize(word_counts(training, spaced_words, lit(0)))
    n_words, n_distinct_words = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    n_texts = training.count()
    log_probabilities, (n_pieces,) = fit_piece_models(
        counts, vocabulary, 1, iterations, prior_pieces
    )
    end_probability = (n_texts + 1) / (n_texts + max(n_pieces, n_words) + 2)
    return TextModel(
        vocabulary,
        log_probabilities,
        end_probability,
        counts,
        n_texts,
        n_words + n_texts,
        n_distinct_words + (n_texts > 0),
    )


def score_texts(
    documents: DataFrame,
    model: TextModel,
    *,
    smoothing: float = 0.1,
    frequent_words: int = 200_000,
) -> DataFrame:
    """Replace each row's ``text`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are the ASCII-lowercased words split on ASCII whitespace, plus an end-of-text token. Known tokens are
    those seen in training. Both scores are log10 probabilities of the full text, not normalized by length:
    ``score`` under the subword model, and ``base_score`` under the baseline, which adds ``smoothing`` to every
    count, including that of the unknown token.

    A null or empty text has only the end-of-text token. Every row, including duplicates, is scored independently
    and keeps its other columns, except that existing score columns are replaced. Empty input gives an empty result.
    """
    without_text = struct("*").withField("text", lit("")).alias("row")
    partial_scores = _map_side_scores(model, smoothing, frequent_words).alias("found")
    scored = documents.drop(*_SCORE_COLUMNS).select(without_text, partial_scores)
    scored = materialize(
        scored.select("row", "found.*", monotonically_increasing_id().alias("number"))
    )

    rare_words = scored.select("number", explode("rare").alias("word")).join(
        model.word_counts, "word"
    )
    rare_stats = rare_words.groupBy("number").agg(
        count("*").alias("rare_known"),
        F.sum(log10(1 + col("count") / smoothing)).alias("rare_gain"),
    )
    unknown_log_prob = math.log10(
        smoothing / (model.tokens + smoothing * (model.distinct_tokens + 1))
    )
    gain = (
        col("gain")
        + coalesce("rare_gain", lit(0))
        + math.log10(1 + model.texts / smoothing)
    )
    return (
        scored.join(rare_stats, "number", "left")
        .select(
            "row.*",
            "n_tokens",
            (
                col("known") + coalesce("rare_known", lit(0)) + int(model.texts > 0)
            ).alias("n_known"),
            (col("n_tokens") * unknown_log_prob + gain).alias("base_score"),
            "score",
        )
        .drop("text")
    )


def _collect_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words. A histogram finds the cutoff to avoid a sort."""
    words = word_counts.where(length("word") <= 64).withColumn(
        "level", floor(8 * log2("count"))
    )
    running_total, cutoff_level = 0, -1
    for level, size in sorted(words.groupBy("level").count().collect(), reverse=True):
        if (running_total := running_total + size) > max_words:
            cutoff_level = level
            break
    return (
        words.where(col("level") > cutoff_level)
        .select("word", "count")
        .toArrow()
        .combine_chunks()
    )


def _map_side_scores(model: TextModel, smoothing: float, frequent_words: int) -> Column:
    """Compute the subword score, the baseline gain of frequent over unknown words, and the rare words left to join."""
    frequent_table = _collect_frequent_words(model.word_counts, frequent_words)
    frequent_counts = np.append(frequent_table["count"].to_numpy(), 0)
    vocabulary = model.vocabulary
    end_log_prob = math.log(model.end_probability)
    log_probabilities = model.log_probabilities + math.log1p(-model.end_probability)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = spaced_words(texts)
        distinct_words, inverse = words.distinct()
        log_likelihoods = word_log_likelihoods(
            vocabulary, distinct_words, log_probabilities
        )[:, 0]
        counts = frequent_counts[
            pc.index_in(distinct_words, frequent_table["word"]).fill_null(-1).to_numpy()
        ]
        is_frequent = (counts > 0)[inverse]
        n_frequent = words.sums(is_frequent.astype(np.int64))
        fields = {
            "n_tokens": words.counts + 1,
            "score": (words.sums(log_likelihoods[inverse]) + end_log_prob)
            / math.log(10),
            "known": n_frequent,
            "gain": words.sums(np.log10(1 + counts / smoothing)[inverse]),
            "rare": to_list_array(
                distinct_words.take(inverse[~is_frequent]), words.counts - n_frequent
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return_type = "struct<n_tokens: bigint, score: double, known: bigint, gain: double, rare: array<binary>>"
    return apply_text_udf(score_batch, return_type, LARGE_CHUNK_BYTES)
