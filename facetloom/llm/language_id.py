"""Language identification using unigram models over a shared subword vocabulary.

Each language has its own piece probabilities. A text's likelihood is summed over all segmentations,
so each language may segment it differently. The vocabulary itself is fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, struct

from facetloom.llm.lattice import Vocabulary, word_log_likelihoods
from facetloom.llm.piece_models import fit_piece_models
from facetloom.llm.words import (
    LARGE_CHUNK_BYTES,
    letter_words,
    apply_text_udf,
    word_counts,
)
from facetloom.sources.workspace import materialize

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per piece and one column per language."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = letter_words(texts)
            distinct_words, inverse = words.distinct()
            word_log_probs = word_log_likelihoods(
                self.vocabulary, distinct_words, self.log_probabilities
            )
            text_log_probs = np.array(
                [words.sums(log_probs[inverse]) for log_probs in word_log_probs.T]
            )[:, has_letter]
            best_indices[has_letter] = text_log_probs.argmax(axis=0)
            scores[has_letter] = 1 / np.exp(
                text_log_probs - text_log_probs.max(axis=0)
            ).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_languages(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    *,
    iterations: int = 3,
    prior_pieces: float = 1000,
    max_languages: int = 400,
) -> LanguageModel:
    """Fit the model on all words of all rows with non-null ``text`` and ``lang``, including duplicate rows.

    The model is shipped to every task, so more than ``max_languages`` distinct labels raises ``ValueError``.
    """
    labelled = labelled.where(col("lang").isNotNull() & col("text").isNotNull())
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    counts = materialize(word_counts(labelled, letter_words, language_index))
    log_probabilities, _ = fit_piece_models(
        counts, vocabulary, len(languages), iterations, prior_pieces
    )
    return LanguageModel(vocabulary, tuple(languages), log_probabilities)


def predict_language(model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and ``score`` for the ``text`` column; see ``identify_languages``."""
    return apply_text_udf(
        model.predict, "struct<lang_pred: string, score: double>", LARGE_CHUNK_BYTES
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each row's most likely language as ``lang_pred``, and its probability as ``score``.

    Prediction uses only ``text``, untruncated, with a uniform prior over languages. Ties go to the first label
    in code point order. A text that is null or has no letters is ``und`` with score 0, as is every text if
    the model has no languages. All rows, including duplicates, keep their columns, except that existing
    ``lang_pred`` and ``score`` columns are replaced. Empty input gives an empty result.
    """
    packed = documents.drop("lang_pred", "score").select(
        struct("*").alias("row"), predict_language(model).alias("found")
    )
    return packed.select("row.*", "found.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, *, min_score: float = 0.65
) -> DataFrame:
    """Return, unchanged, the rows whose language is identified with probability at least ``min_score``.

    A model with no languages cannot score texts, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return documents.where(col("text").rlike(r"\p{L}"))
    return documents.where(
        predict_language(model)["score"] >= max(min_score, np.finfo(float).tiny)
    )
