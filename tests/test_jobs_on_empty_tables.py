"""Test that every job handles empty input tables, since it may run before any data arrives."""

from __future__ import annotations

import pytest

from facetloom.plans import get_jobs
from tests.support.data import assert_same_rows, write_tables

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "conversion_metrics": [(0, 0, None)],
    "reset_and_rebuild": [
        (table, 0, 0, 0)
        for table in (
            "user_profile_snapshot",
            "user_profile_latest",
            "marketing_profile_latest",
        )
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", get_jobs())
def test_job_handles_empty_input(results, job):
    assert_same_rows(results[job].result(), EXPECTED_ROWS_FOR_EMPTY_INPUT.get(job, []))
