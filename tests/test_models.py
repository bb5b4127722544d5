"""Tests for the ML jobs: model quality on held-out data and absence of data leakage."""

from __future__ import annotations

import json
import re

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from facetloom.domain import CHANNELS, LANGUAGES, TIME_SLOTS
from facetloom.operators import segments
from facetloom.plans import addresses, marketing, merged_events
from tests.support import awkward_data
from tests.support.brute_force import Tables
from tests.support.brute_force.tables import group_by_key
from tests.support.data import as_tuples, create_df, iso_to_micros, write_tables
from tests.support.json_values import typed


def extract_preference_features(preferences) -> tuple[bool, ...]:
    return (
        *(typed(preferences, "language") == language for language in LANGUAGES),
        *(
            channel in (typed(preferences, "notification_channels") or ())
            for channel in CHANNELS
        ),
        *(
            slot in (typed(preferences, "notification_time") or ())
            for slot in TIME_SLOTS
        ),
    )


def sum_squared_deviations(points) -> float:
    points = np.array(list(points), float)
    return ((points - points.mean(axis=0)) ** 2).sum()


def test_segments_meet_explained_variance_threshold(spark, data_root):
    tables = Tables(str(data_root / "sf0.01"))
    features = {
        user_id: extract_preference_features(prefs)
        for user_id, prefs in tables.documents("preferences").items()
    }
    rows = sorted(as_tuples(marketing.campaign_segments(spark, tables.folder)))
    clusters = group_by_key(rows, lambda row: row[1])

    assert [user_id for user_id, _, _ in rows] == sorted(features)
    assert set(clusters) <= set(range(8))
    assert all(size == len(clusters[segment]) for _, segment, size in rows)
    assert len({(features[user_id], segment) for user_id, segment, _ in rows}) == len(
        set(features.values())
    )
    inertia = sum(
        sum_squared_deviations(features[user_id] for user_id, _, _ in cluster)
        for cluster in clusters.values()
    )
    assert inertia <= 0.65 * sum_squared_deviations(features.values())
    assert sorted(as_tuples(marketing.campaign_segments(spark, tables.folder))) == rows


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    preference_rows = [
        (user_id, json.dumps({"language": LANGUAGES[user_id % 2]}), None)
        for user_id in range(10)
    ]
    features_df = segments.extract_preference_traits(
        create_df(spark, "user_preferences", preference_rows)
    )
    assert segments.fit(features_df).count() == 2


def test_campaign_profiles_are_assigned_to_nearest_centroid(
    spark, awkward_dir, tmp_path
):
    profiles_df = merged_events.campaign_profile_segments(
        spark, awkward_dir, str(tmp_path)
    )
    assignments = dict(as_tuples(profiles_df.select("user_id", "campaign_segment")))
    centroids = dict(as_tuples(spark.read.parquet(str(tmp_path / "segment_model"))))
    latest_events = {
        event.user: event
        for event in Tables(awkward_dir).events
        if event.user is not None
    }

    assert assignments.keys() == latest_events.keys()
    for user_id, segment in assignments.items():
        features = np.array(
            extract_preference_features(latest_events[user_id].preferences)
        )
        distances = {
            segment_id: ((features - centroid) ** 2).sum()
            for segment_id, centroid in centroids.items()
        }
        assert distances[int(segment)] == pytest.approx(min(distances.values()))


def test_propensity_meets_holdout_auc_threshold(spark, data_root, tmp_path):
    rows = as_tuples(
        marketing.conversion_propensity(spark, str(data_root / "sf0.01"), str(tmp_path))
    )
    by_label = group_by_key((row for row in rows if row[1]), lambda row: row[2])
    auc = np.mean(
        [
            (pos[3] > neg[3]) + (pos[3] == neg[3]) / 2
            for pos in by_label[True]
            for neg in by_label[False]
        ]
    )

    assert all(
        0 <= score <= 1 and is_holdout == (user_id % 5 == 0)
        for user_id, is_holdout, _, score in rows
    )
    assert auc >= 0.65
    metrics = spark.read.parquet(str(tmp_path / "propensity_quality")).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)
    assert (
        LogisticRegressionModel.load(str(tmp_path / "propensity_model")).numFeatures > 0
    )


def test_propensity_does_not_leak_post_cutoff_holdout_activity(
    spark, awkward_dir, tmp_path
):
    tables = awkward_data.build(seed=1)
    cutoff = iso_to_micros("2025-03-01")
    valid_rows = [
        row
        for row in tables["user_activity"]
        if row[1] is not None and row[5] is not None
    ]
    tables["user_activity"] = [
        row for row in valid_rows if row[1] % 5 or row[5] < cutoff
    ]
    baseline, masked = (
        sorted(as_tuples(marketing.conversion_propensity(spark, data_dir)))
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )

    converted = {
        row[1]
        for row in valid_rows
        if row[5] >= cutoff and row[2] == "conversion_completed"
    }
    assert {(row[0], row[2]) for row in baseline} == {
        (row[1], row[1] in converted) for row in valid_rows if row[5] < cutoff
    }
    assert [row[3] for row in baseline] == pytest.approx(
        [row[3] for row in masked], abs=1e-9
    )


def test_postcode_imputation_meets_accuracy_threshold(spark, data_root, tmp_path):
    rows = as_tuples(
        addresses.postcode_imputation(spark, str(data_root / "sf0.01"), str(tmp_path))
    )
    matches = [
        actual == predicted for _, is_holdout, actual, predicted in rows if is_holdout
    ]

    assert len(matches) >= 100 and np.mean(matches) >= 0.8
    metrics = spark.read.parquet(str(tmp_path / "imputation_accuracy")).first()
    assert metrics.accuracy == pytest.approx(np.mean(matches))
    imputed_df = spark.read.parquet(str(tmp_path / "imputed_register")).where(
        "is_imputed"
    )
    assert dict(as_tuples(imputed_df.select("line_no", "postcode"))) == {
        row[0]: row[3] for row in rows if not row[1]
    }


def test_imputation_does_not_leak_holdout_postcodes(spark, awkward_dir, tmp_path):
    masked_lines = [
        (line_no, text if line_no % 5 else re.sub(r"9510\d", "77777", text))
        for line_no, text in awkward_data.build(seed=1)["address_lines"]
    ]
    baseline, masked = (
        dict(
            as_tuples(
                addresses.postcode_imputation(spark, data_dir).select(
                    "line_no", "predicted_postcode"
                )
            )
        )
        for data_dir in (
            awkward_dir,
            write_tables(tmp_path, address_lines=masked_lines),
        )
    )
    assert baseline and baseline == masked and None not in baseline.values()
