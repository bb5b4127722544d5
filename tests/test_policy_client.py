"""Tests for the policy service HTTP client, using stubbed responses."""

from __future__ import annotations

import json
from contextlib import nullcontext
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pytest

from facetloom.domain import DO_NOT_SELL
from facetloom.operators.policy_client import make_http_client
from facetloom.plans.consent import consent_policy_live_lookup
from tests.support.data import assert_same_rows, write_tables
from tests.support.records import make_change_record

URL = "http://policy.test/consent"


def test_request_includes_user_id_and_three_second_timeout():
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        return nullcontext(SimpleNamespace(status=200, read=lambda: b"{}"))

    assert make_http_client(URL, open_url=fake_urlopen)(7) == (200, "{}")
    assert calls == [(f"{URL}?userId=7", 3.0)]


@pytest.mark.parametrize(
    ("failure", "code"),
    [
        (HTTPError(URL, 503, "busy", None, None), 503),
        (TimeoutError(), None),
        (URLError("x"), None),
    ],
)
def test_failed_request_returns_response_without_body(failure, code):
    def failing_urlopen(url, timeout):
        raise failure

    assert make_http_client(URL, open_url=failing_urlopen)(7) == (code, None)


def test_live_lookup_requests_once_per_change_and_leaves_unresolved_records_unchanged(
    spark, tmp_path
):
    call_log_path = tmp_path / "calls"
    max_id = 2**63 - 1

    def fake_urlopen(url, timeout):
        with call_log_path.open("a") as log:
            print(user_id := int(url.rpartition("=")[2]), file=log)
        if user_id in (2, 3):
            raise (
                HTTPError(url, 503, "busy", None, None)
                if user_id == 2
                else TimeoutError()
            )
        body = json.dumps({} if user_id == 4 else {DO_NOT_SELL: "OPT_OUT"}).encode()
        return nullcontext(SimpleNamespace(status=200, read=lambda: body))

    changes = [
        make_change_record(offset, user_id, "privacy", {"n": 1})
        for offset, user_id in enumerate([max_id, max_id, 2, 3, 4])
    ]
    data_dir = write_tables(
        tmp_path,
        facet_changes=[*changes, changes[0], make_change_record(9, 5, "privacy", None)],
    )
    flagged_df = consent_policy_live_lookup(
        spark,
        data_dir,
        ask=make_http_client(URL, open_url=fake_urlopen),
        policy_tasks=2,
    )
    expected = [
        (offset, "policy", f'{{"n": 1,"{DO_NOT_SELL}":"OPT_OUT"}}') for offset in (0, 1)
    ]
    expected += [
        *((offset, "unchanged", '{"n": 1}') for offset in (2, 3, 4)),
        (9, "unchanged", None),
    ]
    assert_same_rows(flagged_df.select("log_offset", "outcome", "privacy"), expected)
    assert sorted(map(int, call_log_path.read_text().split())) == [
        2,
        3,
        4,
        max_id,
        max_id,
    ]


def test_policy_url_overrides_logged_responses_even_if_unreachable(spark, tmp_path):
    responses = [(1, 7, 0, 200, json.dumps({DO_NOT_SELL: "OPT_OUT"}))]
    data_dir = write_tables(
        tmp_path,
        facet_changes=[make_change_record(1, 7, "privacy", {})],
        policy_answers=responses,
    )
    assert consent_policy_live_lookup(spark, data_dir).first().do_not_sell == "OPT_OUT"
    assert (
        consent_policy_live_lookup(
            spark, data_dir, policy_url=f"file://{tmp_path}/missing"
        )
        .first()
        .privacy
        == "{}"
    )
