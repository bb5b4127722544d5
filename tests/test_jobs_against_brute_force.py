"""Compare every job that has an exact result with its pure-Python reference implementation on edge-case data."""

from __future__ import annotations

import pytest

from tests.support.brute_force import EXPECTED, Tables
from tests.support.data import JSON_COLUMNS, assert_same_rows


@pytest.fixture(scope="module")
def data_dir(awkward_dir) -> str:
    return awkward_dir


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_brute_force(results, data_dir, job):
    expected = list(EXPECTED[job](Tables(data_dir)))
    assert expected, "the data should give the job something to find"
    assert_same_rows(results[job].result(), expected, JSON_COLUMNS.get(job, ()))
