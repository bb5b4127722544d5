"""Fault-injection tests for streaming jobs, with unordered log files and a crash after each micro-batch is written.

The crash happens before Spark commits the batch to its checkpoint, so every batch is reprocessed after the restart.
"""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from facetloom.sources.inputs import SCHEMAS
from facetloom.streaming.service import Service
from tests.support import awkward_data
from tests.support.brute_force import EXPECTED, Tables
from tests.support.data import JSON_COLUMNS, create_arrow_table, assert_same_rows

STREAMING_JOBS = [
    "changes_to_marketing_end_to_end",
    "policy_event_chain",
    "warehouse_sql_tables",
    "start_at_latest_and_resume",
    "change_capture_unwrap",
    "facet_tables_merge_changes",
    "events_to_tables",
    "profile_latest_guarded",
    "wide_row_upsert",
    "wide_updates_to_facet_feed",
    *(name for name in EXPECTED if name.startswith("stream_")),
]
CRASH_MESSAGE = "a crash made up for the test"


@pytest.fixture(scope="module", autouse=True)
def crash_after_every_batch():
    original_run_batch = Service._run_batch
    original_catch_up = Service.catch_up
    crashed_batches = set()

    def run_batch_and_crash(service, batch_df, batch_id):
        original_run_batch(service, batch_df, batch_id)
        if (service, batch_id) not in crashed_batches:
            crashed_batches.add((service, batch_id))
            raise RuntimeError(CRASH_MESSAGE)

    def restart_until_caught_up(service, topic):
        while True:
            try:
                return original_catch_up(service, topic)
            except StreamingQueryException as exc:
                if f"RuntimeError: {CRASH_MESSAGE}" not in str(exc):
                    raise

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Service, "_run_batch", run_batch_and_crash)
        patch.setattr(Service, "catch_up", restart_until_caught_up)
        yield
    assert any(
        batch_id > 0 for _, batch_id in crashed_batches
    ), "the logs should take several batches"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("unordered")
    for name, rows in awkward_data.build(seed=2).items():
        (input_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                create_arrow_table(SCHEMAS[name], rows[part::2]),
                input_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(input_dir)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_recovers_without_data_loss_or_duplicates(results, data_dir, job):
    assert_same_rows(
        results[job].result(),
        EXPECTED[job](Tables(data_dir)),
        JSON_COLUMNS.get(job, ()),
    )
