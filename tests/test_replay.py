"""Tests for replaying a retained log into a streaming service across different file layouts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from facetloom.plans import merged_events, quality
from facetloom.streaming.event_tables import HistoryTable, TableService
from facetloom.streaming.replay import MIN_BATCHES_SETTING, replay
from facetloom.streaming.service import Service
from tests.support.brute_force import EXPECTED, Tables
from tests.support.data import as_tuples, assert_same_rows
from tests.support.records import session_settings

FIRST = slice(150)
REST = slice(150, None)
ALL = slice(None)
# Each layout lists the files to write before each run, as {file name: row slice}.
LAYOUTS = {
    "one file": [{"a": ALL}],
    "several files": [{"a": slice(0, None, 2), "b": slice(1, None, 2)}],
    "one file that becomes two": [{"a": FIRST}, {"b": REST}],
    "one file that grows": [{"a": FIRST}, {"a": ALL}],
}


def write_log(
    source_dir: str, target_dir: Path, name: str, parts: dict[str, slice]
) -> None:
    (target_dir / f"{name}.parquet").mkdir(exist_ok=True)
    for part, row_slice in parts.items():
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet")[row_slice],
            target_dir / f"{name}.parquet/{part}.parquet",
        )


class BatchRecorder(Service):
    """Record each micro-batch's (offset, shard) pairs, raising instead when the batch index equals ``fails_at``."""

    def __init__(self, workspace, batches: list, fails_at: int | None = None):
        super().__init__(workspace)
        self._batches, self._fails_at = batches, fails_at

    def write(self, batch_df, batch_id):
        if len(self._batches) == self._fails_at:
            raise InterruptedError("an interruption made up for the test")
        self._batches.append(sorted(as_tuples(batch_df.select("log_offset", "shard"))))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_delivers_rows_exactly_once_without_copying_payloads(
    spark, awkward_dir, tmp_path, layout
):
    for parts in LAYOUTS[layout]:
        write_log(awkward_dir, tmp_path, "facet_changes", parts)
        counts_df = quality.stream_change_throughput(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert_same_rows(
            counts_df, EXPECTED["stream_change_throughput"](Tables(tmp_path))
        )
    assert sum(row.deliveries for row in counts_df.collect()) == len(
        Tables(awkward_dir).rows("facet_changes")
    )
    assert all(
        "payload" not in pq.read_schema(file).names
        for file in (tmp_path / "out").rglob("*.parquet")
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_table_service_starts_empty_and_resumes_after_partial_load(
    spark, awkward_dir, tmp_path, monkeypatch, layout
):
    row_counts = []
    original_catch_up = TableService.catch_up

    def catch_up_and_count(service, topic):
        original_catch_up(service, topic)
        row_counts.append(HistoryTable(service.workspace).read().count())

    monkeypatch.setattr(TableService, "catch_up", catch_up_and_count)
    for parts in LAYOUTS[layout]:
        write_log(awkward_dir, tmp_path, "business_events", parts)
        result_df = merged_events.events_to_tables(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_same_rows(result_df, EXPECTED["events_to_tables"](Tables(awkward_dir)))
    assert (
        0
        == row_counts[0]
        < row_counts[1]
        < row_counts[2]
        <= row_counts[-1]
        == len(Tables(awkward_dir).events)
    )


def test_reads_partition_columns_from_partitioned_log(spark, awkward_dir, tmp_path):
    changes_df = spark.read.parquet(f"{awkward_dir}/facet_changes.parquet")
    for predicate in ("shard = 0", "shard > 0"):
        changes_df.where(predicate).write.mode("append").partitionBy("topic").parquet(
            f"{tmp_path}/facet_changes.parquet"
        )
        counts_df = quality.stream_change_throughput(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_same_rows(
        counts_df, EXPECTED["stream_change_throughput"](Tables(awkward_dir))
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "change_throughput",
        "progress",
    }


def test_replays_unordered_files_in_offset_order_and_resumes_after_failure(
    workspace, awkward_dir, tmp_path
):
    write_log(awkward_dir, tmp_path, "business_events", LAYOUTS["several files"][0])
    batches = []
    with session_settings(workspace.spark, {MIN_BATCHES_SETTING: "4"}):
        with pytest.raises(Exception, match="an interruption"):
            replay(
                BatchRecorder(workspace, batches, fails_at=2),
                str(tmp_path),
                "business_events",
            )
        replay(BatchRecorder(workspace, batches), str(tmp_path), "business_events")
    log_positions = sorted(
        (row.log_offset, row.shard)
        for row in Tables(awkward_dir).rows("business_events")
    )
    assert len(batches) == 4 and sum(batches, []) == log_positions


def test_redelivers_rewritten_file_to_avoid_data_loss(workspace, awkward_dir, tmp_path):
    for row_slice in (FIRST, slice(None, None, -1)):
        write_log(awkward_dir, tmp_path, "business_events", {"a": row_slice})
        replay(
            BatchRecorder(workspace, batches := []), str(tmp_path), "business_events"
        )
    assert sum(map(len, batches)) == len(Tables(awkward_dir).rows("business_events"))
