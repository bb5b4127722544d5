"""Tests for Parquet-backed append tables, upsert tables and topics, and for safe file cleanup."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, current_timestamp, lit, raise_error, when

from facetloom.operators.relational import latest_per_key
from facetloom.session import get_shared_folder
from facetloom.sources import files
from facetloom.sources.inputs import SCHEMAS
from facetloom.sources.tables import AppendTable, KeyedTable
from facetloom.sources.topics import FileTopic, from_kafka, to_kafka
from facetloom.sources.workspace import run_concurrently, materialize, temporary_scratch
from tests.support.data import as_tuples, assert_same_rows, create_df
from tests.support.plans import get_executed_operators, get_operator_metrics

SCHEMA = "key int, version int, colour string"


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA, ["colour"])
    first = [(1, 1, "red"), (2, 1, "blue")]
    second = [(1, 1, "red")]
    for batch_id, rows in (("first", first), ("second", second), ("first", first)):
        table.append(create_df(spark, SCHEMA, rows), batch_id)
    assert_same_rows(table.read(), first + second)
    assert table.partition_values() == ["blue", "red"]


@pytest.mark.parametrize("from_earlier_run", [False, True])
def test_reads_exclude_rows_dropped_by_retention(spark, tmp_path, from_earlier_run):
    rows = [(1, 1, "red"), (2, 2, "red"), (3, 1, "blue"), (4, 1, "green")]
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA, ["colour"])
    table.append(create_df(spark, SCHEMA, rows).coalesce(1), "load")
    if from_earlier_run:
        table = AppendTable(
            spark,
            str(shutil.copytree(tmp_path / "table", tmp_path / "copy")),
            SCHEMA,
            ["colour"],
        )

    undeleted_folders = table.retain(
        lambda colour: colour != "green", lambda df: df.where("version > 1")
    )
    emptied_folder = f"{table.folder}/colour=blue/batch=load"
    assert_same_rows(table.read(), [rows[1], rows[3]])
    assert_same_rows(spark.sql(table.as_sql()), [rows[1], rows[3]])
    assert (undeleted_folders, Path(emptied_folder).exists()) == (
        ([emptied_folder], True) if from_earlier_run else ([], False)
    )

    table.append(create_df(spark, SCHEMA, [rows[2]]), "load")
    assert_same_rows(table.read(), rows[1:])


def test_merge_upserts_rows_by_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], partition_by=["colour"]
    )
    table.merge(create_df(spark, SCHEMA, [(1, 9, "red"), (2, 1, "red")]), "first")
    table.merge(create_df(spark, SCHEMA, [(1, 2, "blue"), (3, 1, None)]), "second")
    table.merge(create_df(spark, SCHEMA, [(4, 1, "red")]), "second")
    reopened = KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], partition_by=["colour"]
    )
    assert_same_rows(reopened.read(), [(1, 2, "blue"), (2, 1, "red"), (3, 1, None)])
    assert_same_rows(
        reopened.read(create_df(spark, "key int", [(1,), (8,)])), [(1, 2, "blue")]
    )

    reopened.truncate()
    assert (
        reopened.read().columns == ["key", "version", "colour"]
        and reopened.read().isEmpty()
    )


def test_compaction_preserves_rows_and_limits_folder_count(spark, tmp_path):
    def get_latest_records(df):
        return latest_per_key(df, ["key"], ["version"])

    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        ["key"],
        combine=get_latest_records,
        max_folders=3,
    )
    for i in range(8):
        table.merge(
            create_df(spark, SCHEMA, [(i, 0, "own"), (99, i * 3 % 8, "shared")]),
            f"batch-{i}",
        )
    assert_same_rows(
        table.read(), [*((i, 0, "own") for i in range(8)), (99, 7, "shared")]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_key_lookup_on_clustered_table_avoids_full_scan(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        "key bigint, version int",
        ["key"],
        clustered_by=["key"],
    )
    for version in (1, 2):
        keys_df = spark.range(400_000, numPartitions=1).toDF("key")
        table.merge(keys_df.withColumn("version", lit(version)), str(version))
    result_df = table.read(create_df(spark, "key bigint", [(5,), (300_000,), (-1,)]))
    assert sorted(result_df.collect()) == [(5, 2), (300_000, 2)]
    assert (
        sum(
            get_operator_metrics(
                get_executed_operators(result_df), "Scan parquet", "numOutputRows"
            )
        )
        <= 800_000 / 5
    )


def test_retention_does_not_delete_files_outside_table(spark, tmp_path):
    tables = [
        AppendTable(spark, str(tmp_path / name), SCHEMA, ["colour"])
        for name in ("table", "table-2")
    ]
    for table in tables:
        table.append(
            create_df(spark, SCHEMA, [(1, 1, "red"), (2, 1, "../../table-2")]), "load"
        )
    other_table_paths = set((tmp_path / "table-2").rglob("*"))
    tables[0].retain(lambda colour: True, lambda df: df.limit(0))
    assert (
        not list((tmp_path / "table").rglob("*.parquet"))
        and set((tmp_path / "table-2").rglob("*")) == other_table_paths
    )


def test_failed_merge_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    df = create_df(spark, SCHEMA, [(1, 1, "red"), (2, 1, "red")]).repartition(2)
    failing_col = when(col("key") == 2, raise_error("made up")).otherwise("red")
    with pytest.raises(Exception, match="made up"):
        table.merge(df.withColumn("colour", failing_col), "one")
    assert table.read().isEmpty() and not table.has_merged("one")
    table.merge(df, "one")
    assert table.read().count() == 2


def test_publish_preserves_batch_order_and_is_idempotent(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"), SCHEMAS["business_events"])
    for batch_id in ("zulu", "alpha", "zulu"):
        topic.publish(
            create_df(
                spark, "msg_key string, payload string", [("k", batch_id)] * 5
            ).repartition(2),
            batch_id,
        )
    records = as_tuples(topic.read().orderBy("log_offset", "shard"))
    assert [record[-1] for record in records] == ["zulu"] * 5 + ["alpha"] * 5
    assert len({record[:2] for record in records}) == 10


def test_kafka_serialization_round_trip(spark):
    records = [
        ('{"user_id":3000000000}', '{"name": "é"}'),
        ('{"id":"7"}', None),
        (None, "{}"),
    ]
    sent_df = to_kafka(
        create_df(spark, "msg_key string, payload string", records), "events"
    )
    received_df = sent_df.withColumns(
        {name: col(name).cast("binary") for name in ("key", "value")}
    ).withColumns(
        {"partition": lit(0), "offset": lit(1), "timestamp": current_timestamp()}
    )
    expected = [
        (user_id, "events", *record)
        for user_id, record in zip((3_000_000_000, 7, None), records)
    ]
    assert_same_rows(
        from_kafka(received_df).select("user_id", "topic", "msg_key", "payload"),
        expected,
    )


def test_removes_only_folders_created_by_current_run(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    assert not files.remove_if_owned(
        spark, files.make_folder(spark, str(tmp_path / "foreign"))
    )
    assert files.remove_if_owned(spark, files.make_folder(spark, str(tmp_path / "own")))
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_temporary_scratch_uses_shared_folder_and_cleans_up_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        (scratch_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()[0]
        )
        assert get_shared_folder(spark).removeprefix("file:") in scratch_file
    assert not files.exists(spark, scratch_file) and outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///scratch"
