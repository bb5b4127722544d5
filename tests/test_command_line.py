"""Tests for the CLI, run in the shared test Spark session. User and address data is synthetic."""

from __future__ import annotations

import shlex
from datetime import UTC, datetime

import pytest

from facetloom.cli import build_parser, execute
from facetloom.plans import get_jobs
from facetloom.session import get_shared_folder
from facetloom.sources.files import list_names
from tests.support.brute_force import EXPECTED, Tables
from tests.support.data import assert_same_rows, create_df
from tests.support.records import make_change_record, feature


def run(spark, command: str) -> None:
    execute(spark, build_parser().parse_args(shlex.split(command)))


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    assert set(get_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_parsed_as_job_parameter_types():
    command = (
        "run user_view_as_of --data in --moments 2025-01-05 2025-01-05T12:00+02:00"
    )
    timestamps = build_parser().parse_args(command.split()).moments
    assert timestamps == [
        datetime(2025, 1, 5, tzinfo=UTC),
        datetime(2025, 1, 5, 10, tzinfo=UTC),
    ]


def test_job_saves_result(spark, awkward_dir, tmp_path):
    run(
        spark,
        f"run city_street_postcodes --data {awkward_dir} --city Velmora --save {tmp_path}/streets",
    )
    expected = get_jobs()["city_street_postcodes"](
        spark, awkward_dir, city="velmora"
    ).collect()
    assert expected
    assert_same_rows(spark.read.parquet(f"{tmp_path}/streets"), expected)


def test_job_cleans_up_scratch_directories(spark, awkward_dir, tmp_path):
    initial_scratch_dirs = list_names(
        spark, get_shared_folder(spark), "facetloom-scratch"
    )
    run(spark, f"run consent_periods --data {awkward_dir} --save {tmp_path}/periods")
    assert spark.read.parquet(f"{tmp_path}/periods").count()
    assert (
        list_names(spark, get_shared_folder(spark), "facetloom-scratch")
        == initial_scratch_dirs
    )


def test_mirrored_tables_can_be_queried_by_name(spark, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/change_envelopes.parquet").write.parquet(
        f"{tmp_path}/log"
    )
    run(
        spark,
        f"serve mirror --source {tmp_path}/log --snapshot {awkward_dir} --output {tmp_path}/out --once",
    )
    run(
        spark,
        f"sql 'SELECT user_id FROM user_domain.full_user_view' --output {tmp_path}/out --save {tmp_path}/users",
    )
    expected = [row[:1] for row in EXPECTED["mirrored_user_view"](Tables(awkward_dir))]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/users"), expected)


def test_import_addresses_creates_input_table(spark, tmp_path, capsys):
    (tmp_path / "register.geojson").write_text(feature("93", "Larch Road", "95102"))
    run(
        spark,
        f"import-addresses address_lines --source {tmp_path}/register.geojson --data {tmp_path}",
    )
    run(spark, f"run address_register_load --data {tmp_path} --output {tmp_path}/out")
    assert "|93 larch road|   95102|" in capsys.readouterr().out


def test_service_output_can_be_exported(spark, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/wide_updates.parquet").write.parquet(
        f"{tmp_path}/writes"
    )
    run(
        spark,
        f"serve wide-rows --source {tmp_path}/writes --output {tmp_path}/out --once",
    )
    run(spark, f"read wide-rows --output {tmp_path}/out --save {tmp_path}/rows")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"),
        EXPECTED["wide_row_upsert"](Tables(awkward_dir)),
    )


def test_event_and_table_services_propagate_change_to_marketing_table(spark, tmp_path):
    profile = {"email": "ana@post.test", "address": "93 Larch Road, San Jose, CA"}
    create_df(
        spark, "facet_changes", [make_change_record(1, 7, "profile", profile)]
    ).write.parquet(f"{tmp_path}/changes")
    (tmp_path / "register.geojson").write_text(feature("93", "Larch Road", "95102"))
    common_args = f"--output {tmp_path}/out --once"

    run(
        spark,
        f"serve events --source {tmp_path}/changes --addresses {tmp_path}/register.geojson "
        f"--publish-to {tmp_path}/events {common_args}",
    )
    run(spark, f"serve tables --source {tmp_path}/events {common_args}")
    run(
        spark,
        f"serve tables --source {tmp_path}/events --marketing --deletes --reset {common_args}",
    )
    for table in ("marketing_profile_latest", "user_profile_snapshot"):
        run(spark, f"read {table} --output {tmp_path}/out --save {tmp_path}/{table}")

    profiles_df = spark.read.parquet(f"{tmp_path}/marketing_profile_latest")
    assert_same_rows(
        profiles_df.select("user_id", "email", "zipcode"),
        [(7, "ana@post.test", "95102")],
    )
    assert spark.read.parquet(f"{tmp_path}/user_profile_snapshot").count() == 1


def test_captured_changes_can_be_printed(spark, tmp_path, capsys):
    envelopes = [
        (1, "shop.cart", 7, '{"op": "c", "after": {"items": 2}}'),
        (2, "shop.other", 8, None),
    ]
    envelopes += [(i, "shop.cart", 9, None) for i in range(3, 53)]
    create_df(spark, "change_envelopes", envelopes).write.parquet(f"{tmp_path}/log")
    path_args = f"--source {tmp_path}/log --output {tmp_path}/out"
    run(
        spark,
        f"serve capture {path_args} --tables shop.cart --publish-to console --once",
    )
    stdout = capsys.readouterr().out
    assert '{"user_id":7}|{"items":2}' in stdout and '{"user_id":8}' not in stdout
    assert stdout.count('{"user_id":9}|null') == 50
