"""Tests that approximate jobs stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import pytest

from facetloom.domain import FACET_TOPICS
from facetloom.plans import marketing, quality
from facetloom.plans.identity import duplicate_profile_pairs
from tests.support.brute_force import Tables, activity
from tests.support.brute_force.tables import group_by_key
from tests.support.data import as_tuples
from tests.support.json_values import (
    as_micros,
    micros_to_date,
    first_non_null,
    get_field,
    typed,
)


@pytest.fixture(params=["awkward", "sample"])
def tables(request, awkward_dir, data_root) -> Tables:
    return Tables(
        awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")
    )


def assert_quantiles(estimates, values) -> None:
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(
            values
        )


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_capture_lag_quantiles(spark, tables):
    timestamped_records = [
        (record, as_micros(get_field(record.row, "updated_at")))
        for record in tables.changes()
    ]
    groups = group_by_key(
        (pair for pair in timestamped_records if pair[1] is not None),
        lambda p: (p[0].facet, micros_to_date(p[0].msg_ts)),
    )
    rows = as_tuples(quality.capture_lag_quantiles(spark, tables.folder))
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for facet, day, record_count, max_lag, *estimates in rows:
        lags = [record.msg_ts - updated_at for record, updated_at in groups[facet, day]]
        assert (record_count, max_lag) == (len(lags), max(lags))
        assert_quantiles(estimates, lags)


def test_aml_score_quantiles(spark, tables):
    documents = tables.documents("compliance").values()
    scored_documents = (
        document
        for document in documents
        if 0 <= first_non_null(typed(document, "aml_score"), -1) <= 100
    )
    groups = group_by_key(
        scored_documents,
        lambda document: first_non_null(typed(document, "kyc_status"), "unknown"),
    )
    rows = as_tuples(quality.aml_score_quantiles(spark, tables.folder))
    assert sorted(row[0] for row in rows) == sorted(groups)
    for status, user_count, min_score, max_score, *estimates in rows:
        scores = [typed(document, "aml_score") for document in groups[status]]
        assert (user_count, min_score, max_score) == (
            len(scores),
            min(scores),
            max(scores),
        )
        assert_quantiles(estimates, scores)


def test_hot_users(spark, tables):
    messages = [
        row
        for row in tables.rows("facet_changes")
        if row.topic in FACET_TOPICS.values()
    ]
    topic_totals = Counter(row.topic for row in messages)
    counts = Counter((row.topic, row.user_id) for row in messages)
    rows = as_tuples(quality.hot_users_approx(spark, tables.folder))
    assert {row[:2] for row in rows} >= {
        key for key, count in counts.items() if count >= 0.02 * topic_totals[key[0]]
    }
    for topic, user_id, estimate, topic_row_count in rows:
        assert topic_row_count == topic_totals[topic]
        assert (
            abs(estimate - counts[topic, user_id])
            <= 0.01 * topic_row_count
            <= counts[topic, user_id]
        )


def test_rolling_active_users(spark, tables):
    logins = {
        (micros_to_date(login.occurred_at), login.user_id)
        for login in activity.get_dated_logins(tables)
    }
    rows = as_tuples(marketing.rolling_active_users_approx(spark, tables.folder))
    assert sorted(row[0] for row in rows) == sorted({day for day, _ in logins})
    for window_end, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, 28), strict=True):
            assert estimate == approx_count(
                len(
                    {
                        user_id
                        for day, user_id in logins
                        if 0 <= (window_end - day).days < window_days
                    }
                )
            )


def test_streaming_active_users(spark, tables):
    estimates = dict(
        as_tuples(marketing.stream_active_users_approx(spark, tables.folder))
    )
    assert estimates == {
        zone: approx_count(user_count)
        for zone, user_count in activity.active_user_metrics(tables)
    }


def test_duplicate_detection_finds_all_exact_and_most_near_duplicates(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual, expected = (
        set(as_tuples(duplicate_profile_pairs(spark, data_dir, **options)))
        for options in ({}, {"recall": 1})
    )
    assert {pair for pair in expected if pair[2] == 1} < actual <= expected
    assert len(actual) >= 0.98 * len(expected)
