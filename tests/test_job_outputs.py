"""Tests for job output files, scan pruning, and rerun behavior."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

import pytest

from facetloom.plans import (
    addresses,
    consent,
    history,
    get_jobs,
    marketing,
    quality,
    source_tables,
    wide_store,
)
from facetloom.sources.workspace import Workspace
from facetloom.streaming.event_tables import HistoryTable, LatestTable
from tests.support.brute_force import EXPECTED, Tables, schemas
from tests.support.data import JSON_COLUMNS, as_tuples, assert_same_rows
from tests.support.json_values import kind, parse


def list_files_by_day(output_dir) -> dict[str, set[str]]:
    partition_dirs = output_dir.glob("user_profile_snapshot/*/ingest_day=*")
    return {
        path.name.partition("=")[2]: {file.name for file in path.rglob("*.parquet")}
        for path in partition_dirs
    }


@pytest.mark.parametrize(
    "name",
    [
        "conversion_metrics",
        "facet_tables_initial_publish",
        "marketing_profile_latest",
        "stream_change_throughput",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    get_jobs()[name](spark, awkward_dir, str(tmp_path))
    rerun_df = get_jobs()[name](spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        rerun_df, EXPECTED[name](Tables(awkward_dir)), JSON_COLUMNS.get(name, ())
    )


def test_marketing_table_files_have_no_duplicate_users_after_reload(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        users = as_tuples(
            get_jobs()["marketing_profile_latest"](
                spark, awkward_dir, str(tmp_path)
            ).select("user_id")
        )
    stored_df = spark.read.parquet(
        str(tmp_path / "marketing_profile_latest"), recursiveFileLookup=True
    )
    assert_same_rows(stored_df.select("user_id"), users)


@pytest.mark.parametrize(
    "correct", [addresses.zipcode_backfill, consent.policy_flag_refresh]
)
def test_corrections_are_persisted_and_not_reapplied(
    spark, awkward_dir, tmp_path, correct
):
    corrected_count = correct(spark, awkward_dir, str(tmp_path)).count()
    latest_df = LatestTable(Workspace(spark, str(tmp_path))).read()
    assert (
        0
        < corrected_count
        == latest_df.where("revision = 1").count()
        < latest_df.count()
    )
    assert correct(spark, awkward_dir, str(tmp_path)).isEmpty()


def test_reset_rebuilds_existing_tables(spark, awkward_dir, tmp_path):
    get_jobs()["profile_snapshot_append"](spark, awkward_dir, str(tmp_path))
    expected = [
        (table, rebuilt_count if table == HistoryTable.name else 0, 0, rebuilt_count)
        for table, _, _, rebuilt_count in EXPECTED["reset_and_rebuild"](
            Tables(awkward_dir)
        )
    ]
    assert_same_rows(
        get_jobs()["reset_and_rebuild"](spark, awkward_dir, str(tmp_path)), expected
    )


def test_single_day_backfill_overwrites_only_its_partition(
    spark, awkward_dir, tmp_path
):
    days = as_tuples(
        history.snapshot_backfill_by_day(spark, awkward_dir, str(tmp_path))
    )
    files_before = list_files_by_day(tmp_path)
    assert_same_rows(
        history.snapshot_backfill_by_day(
            spark, awkward_dir, str(tmp_path), day=date(2025, 2, 1)
        ),
        days,
    )
    assert [
        day
        for day, files in list_files_by_day(tmp_path).items()
        if files != files_before[day]
    ] == ["2025-02-01"]

    in_range_df = HistoryTable(Workspace(spark, str(tmp_path))).between(
        history.EXPORT_START, history.EXPORT_END
    )
    assert {file.split("ingest_day=")[1][:10] for file in in_range_df.inputFiles()} == {
        day for day in files_before if "2025-03-01" <= day <= "2025-03-08"
    }


def test_retention_is_idempotent_and_preserves_recent_partitions(
    spark, awkward_dir, tmp_path
):
    history.snapshot_backfill_by_day(spark, awkward_dir, str(tmp_path))
    recent_files = {
        day: files
        for day, files in list_files_by_day(tmp_path).items()
        if day >= "2025-03-01"
    }
    for _ in range(2):
        retained_df = history.snapshot_retention(spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            retained_df, EXPECTED["snapshot_retention"](Tables(awkward_dir))
        )
    assert recent_files and recent_files.items() <= list_files_by_day(tmp_path).items()


def test_purged_tables_contain_no_erased_users(spark, awkward_dir, tmp_path):
    assert any(
        sum(row[2:])
        for row in as_tuples(history.user_erasure(spark, awkward_dir, str(tmp_path)))
    )
    (tmp_path / "purged/facet_changes.parquet").symlink_to(
        f"{awkward_dir}/facet_changes.parquet"
    )
    assert not any(
        sum(row[2:])
        for row in as_tuples(history.user_erasure(spark, str(tmp_path / "purged")))
    )

    erased_users = {row[0] for row in EXPECTED["user_erasure"](Tables(awkward_dir))}
    retained_ids = {
        row.activity_id
        for row in Tables(awkward_dir).rows("user_activity")
        if row.user_id not in erased_users
    }
    assert sorted(
        row.activity_id for row in Tables(tmp_path / "purged").rows("user_activity")
    ) == sorted(retained_ids)


@pytest.mark.parametrize("strict", [False, True])
def test_every_profile_is_either_clean_or_quarantined(
    spark, awkward_dir, tmp_path, strict
):
    quality.profile_contract_check(spark, awkward_dir, str(tmp_path), strict=strict)
    expected = []
    for user_id, profile in Tables(awkward_dir).documents("profile").items():
        is_invalid = any(
            strict or not is_exempt
            for _, _, is_exempt in schemas.violations("profile", profile)
        )
        expected.append((user_id, "quarantine" if is_invalid else "clean"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "checked_profile")).select(
            "user_id", "verdict"
        ),
        expected,
    )


def test_zipcode_enrichment_preserves_other_profile_fields(
    spark, awkward_dir, tmp_path
):
    addresses.zipcode_enrichment(spark, awkward_dir, str(tmp_path))
    raw_profiles = {
        row.user_id: row.profile for row in Tables(awkward_dir).rows("user_profile")
    }
    for row in spark.read.parquet(str(tmp_path / "enriched_profiles")).collect():
        original = parse(raw_profiles[row.user_id])
        if kind(original) == "object":
            assert json.loads(row.profile) == original | {"zipcode": row.zipcode}
        else:
            assert row.profile == raw_profiles[row.user_id]


def test_audience_is_partitioned_by_channel_and_slot(spark, awkward_dir, tmp_path):
    counts = Counter(
        row[1:3]
        for row in as_tuples(
            marketing.campaign_audience(spark, awkward_dir, str(tmp_path))
        )
    )
    (channel, slot), row_count = counts.most_common(1)[0]
    assert (
        spark.read.parquet(
            f"{tmp_path}/campaign_audience/channel={channel}/slot={slot}"
        ).count()
        == row_count
    )


def test_full_user_view_creates_or_replaces_sql_view(spark, awkward_dir, data_root):
    source_tables.full_user_view(spark, str(data_root / "sf0.001"), view_name="users")
    source_tables.full_user_view(spark, awkward_dir, view_name="users")
    assert_same_rows(
        spark.sql("SELECT * FROM users"),
        EXPECTED["full_user_view"](Tables(awkward_dir)),
    )


def test_point_lookup_pushes_down_key_filter_to_every_scan(spark, awkward_dir, capsys):
    wide_store.user_point_lookup(spark, awkward_dir, user_id=7).explain("formatted")
    assert capsys.readouterr().out.count("EqualTo(user_id,7)") == 5
