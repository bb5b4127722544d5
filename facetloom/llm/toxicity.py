"""Score documents for toxicity using a convolutional classifier with per-language thresholds.

The network and a language identifier are trained on a bounded sample of the labelled rows. The thresholds
are then calibrated on all labelled rows. Thresholds are keyed by predicted language, so a score depends
only on the text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    exp,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from facetloom.llm.arrays import chunk_slices
from facetloom.llm.columns import broadcast_if_small, text_or_empty
from facetloom.llm.convnet import ConvNet, EncodedTexts, NetSettings, train
from facetloom.llm.language_id import LanguageModel, fit_languages, predict_language
from facetloom.llm.lattice import Vocabulary
from facetloom.llm.words import SMALL_CHUNK_BYTES, apply_text_udf
from facetloom.sources.workspace import materialize

# Bin width and clipping bound of the log-odds histogram. The threshold search uses the same grid.
_STEP, _MOST_LOG_ODDS = 0.1, 20


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted classifier. ``thresholds`` maps each language to the minimum log odds classified as toxic (default 0)."""

    net: ConvNet
    languages: LanguageModel
    thresholds: Mapping[str, float]


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text``, ``lang`` and ``toxic`` for documents labelled 0 or 1; conflicting labels resolve to 1."""
    valid_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    joined = documents.select("doc_id", "text", "lang").join(
        broadcast_if_small(materialize(valid_labels)), "doc_id"
    )
    return joined.drop("doc_id")


def fit_toxicity(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    *,
    sample_rows: int = 12_000,
    sample_bytes: int = 32 << 20,
    settings: NetSettings = NetSettings(),
) -> ToxicityModel:
    """Train a toxicity model on rows of ``text``, ``lang`` and ``toxic`` (0 or 1).

    The training sample is deterministic and limited to ``sample_rows`` distinct, untruncated texts and
    ``sample_bytes`` bytes. Texts larger than 1/16 of ``sample_bytes`` are not sampled. Null text is treated as
    empty, and a null ``lang`` only excludes a row from training the language identifier. If only one class is
    present, the model always predicts it; with no labels, it always predicts non-toxic.
    """
    sample = _sample(labelled, sample_rows, sample_bytes, settings.seed)
    net = train(*_encode_sample(sample, settings.buckets), settings)
    language_model = fit_languages(sample, vocabulary)
    scored = labelled.withColumns(
        {
            "log_odds": _log_odds(net),
            "lang": predict_language(language_model)["lang_pred"],
        }
    )
    return ToxicityModel(net, language_model, calibrate(scored))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, which is 1 when ``score >= 0.5``.

    Only ``text`` is read. It is never truncated, so a single toxic phrase in a very long text still counts. Null
    or empty text gets the model's baseline score. Duplicate rows and input columns are preserved, except that
    existing ``score`` and ``predicted`` columns are overwritten. Empty input produces an empty result.
    """
    map_literals = (lit(value) for pair in model.thresholds.items() for value in pair)
    thresholds = create_map(*map_literals).cast("map<string, double>")
    threshold = coalesce(
        thresholds[predict_language(model.languages)["lang_pred"]], lit(0.0)
    )
    scored = documents.drop("score", "predicted").withColumn(
        "score", 1 / (1 + exp(threshold - _log_odds(model.net)))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def calibrate(scored: DataFrame) -> dict[str, float]:
    """Find the ``log_odds`` threshold that best predicts ``toxic`` for each ``lang``.

    Minimises log loss with a standard normal prior, which shrinks the threshold towards 0 when labels are scarce.
    Only a histogram is collected to the driver.
    """
    clipped = least(greatest("log_odds", lit(-_MOST_LOG_ODDS)), lit(_MOST_LOG_ODDS))
    histogram = scored.groupBy(
        "lang", "toxic", (F.round(clipped / _STEP) * _STEP).alias("log_odds")
    ).count()
    grid = np.arange(-_MOST_LOG_ODDS, _MOST_LOG_ODDS, _STEP)

    def find_best_threshold(bins: pd.DataFrame) -> float:
        margins = (bins["log_odds"].to_numpy() - grid[:, None]) * np.where(
            bins["toxic"], 1, -1
        )
        return round(
            float(
                grid[np.argmin(np.logaddexp(0, -margins) @ bins["count"] + grid**2 / 2)]
            ),
            6,
        )

    return {
        language: find_best_threshold(bins)
        for language, bins in histogram.toPandas().groupby("lang")
    }


def _log_odds(net: ConvNet) -> Column:
    return apply_text_udf(net.log_odds, "double")


def _sample(labelled: DataFrame, max_rows: int, max_bytes: int, seed: int) -> DataFrame:
    """Sample rows deterministically in content hash order, up to ``max_rows`` and ``max_bytes``."""
    texts = labelled.select(
        make_valid_utf8(text_or_empty()).alias("text"), "lang", "toxic"
    )
    texts = texts.withColumn("rank", xxhash64("text", "toxic", lit(seed)))
    sizes = texts.select("rank", octet_length("text").alias("bytes")).where(
        col("bytes") <= max_bytes // 16
    )
    sizes = materialize(sizes.distinct())
    # Prefilter to a small multiple of ``max_rows`` so that little data reaches the single task applying the limit.
    top_k = (
        sizes.where((col("rank") / 2.0**64 + 0.5) * sizes.count() <= 4 * max_rows)
        .orderBy("rank")
        .limit(max_rows)
    )
    capped = top_k.withColumn(
        "total", F.sum("bytes").over(Window.orderBy("rank"))
    ).where(col("total") <= max_bytes)
    sampled = texts.where(col("rank") <= capped.agg(F.max("rank")).first()[0])
    return materialize(
        sampled.groupBy("rank", "text", "toxic").agg(F.min("lang").alias("lang"))
    )


def _encode_sample(
    sample: DataFrame, num_buckets: int
) -> tuple[EncodedTexts, np.ndarray]:
    table = sample.toArrow().sort_by("rank")
    texts = table["text"].combine_chunks()
    slices = [
        slice(0),
        *chunk_slices(pc.binary_length(texts).to_numpy(), SMALL_CHUNK_BYTES),
    ]
    parts = [EncodedTexts.of(texts[row_slice], num_buckets) for row_slice in slices]
    encoded = EncodedTexts(
        np.concatenate([part.rows for part in parts]),
        np.concatenate([part.counts for part in parts]),
    )
    return encoded, table["toxic"].to_numpy()
