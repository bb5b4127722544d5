"""Campaign segmentation by k-means clustering of user preferences.

Each user has eleven binary traits, so there are at most 2048 distinct feature vectors. Spark counts
the users per vector. Weighted k-means on those vectors is equivalent to k-means over all users, and
its cost is independent of the number of users.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_min,
    col,
    lit,
    struct,
    zip_with,
)

from facetloom.domain import CHANNELS, LANGUAGES, TIME_SLOTS
from facetloom.functions.facets import typed_columns
from facetloom.operators.views import parse_facets

TRAITS = (*LANGUAGES, *CHANNELS, *TIME_SLOTS)

_MODEL_SCHEMA = pa.schema({"segment": pa.int32(), "centre": pa.list_(pa.float64())})
_RESTARTS = 40
_MAX_ITERATIONS = 100


def with_traits(df: DataFrame) -> DataFrame:
    """Add ``traits``, a multi-hot encoding of the ``preferences`` JSON with 1.0 or 0.0 per entry of ``TRAITS``."""
    parsed = parse_facets(df, ["preferences"]).select(
        *df.columns,
        *typed_columns("language", "notification_channels", "notification_time"),
    )
    conditions = [
        *(col("language") == language for language in LANGUAGES),
        *(array_contains("notification_channels", channel) for channel in CHANNELS),
        *(array_contains("notification_time", slot) for slot in TIME_SLOTS),
    ]
    traits = array(
        *(condition.eqNullSafe(True).cast("double") for condition in conditions)
    )
    return parsed.select(*df.columns, traits.alias("traits"))


def extract_preference_traits(preferences: DataFrame) -> DataFrame:
    """Return the ``traits`` vector for each user."""
    return with_traits(preferences).select("user_id", "traits")


def fit(users: DataFrame, max_segments: int = 8, seed: int = 0) -> DataFrame:
    """Fit k-means and return up to ``max_segments`` rows of ``segment`` and ``centre``. Deterministic per seed."""
    trait_counts = sorted(users.groupBy("traits").count().collect())
    centres = []
    if trait_counts:
        points, weights = (np.array(column) for column in zip(*trait_counts))
        rng = np.random.default_rng(seed)
        candidates = [
            _fit_k_means(points, weights, min(max_segments, len(points)), rng)
            for _ in range(_RESTARTS)
        ]
        centres = min(
            candidates,
            key=lambda candidate: weights
            @ _squared_distances(points, candidate).min(axis=1),
        ).tolist()
    model = pa.table(
        {"segment": range(len(centres)), "centre": sorted(centres, reverse=True)},
        schema=_MODEL_SCHEMA,
    )
    return users.sparkSession.createDataFrame(model)


def assign_segments(users: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each user the ``segment`` with the nearest centre, including users not seen during training."""

    def squared_distance(centre: list[float]) -> Column:
        squared_diffs = zip_with(
            "traits", lit(centre), lambda trait, mean: (trait - mean) * (trait - mean)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    # The model has only one row per segment, so it is safe to collect.
    distances = [
        struct(
            squared_distance(row.centre).alias("distance"),
            lit(row.segment).alias("segment"),
        )
        for row in model.collect()
    ]
    nearest = (
        array_min(array(*distances))["segment"] if distances else lit(None).cast("int")
    )
    return users.withColumn("segment", nearest)


def _fit_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute cluster centres using weighted Lloyd's algorithm with k-means++ initialization."""
    centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centres) < num_clusters:
        sampling_weights = weights * _squared_distances(points, centres).min(axis=1)
        centres = np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    for _ in range(_MAX_ITERATIONS):
        labels = _squared_distances(points, centres).argmin(axis=1)
        cluster_masks = [labels == label for label in np.unique(labels)]
        new_centres = np.array(
            [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
