"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetloom.domain import FACETS
from facetloom.session import configure
from facetloom.sources import files

SCHEMAS = {
    **{
        f"user_{facet}": f"user_id bigint, {facet} string, updated_at timestamp"
        for facet in FACETS
    },
    "facet_changes": (
        "user_id bigint, topic string, shard int, log_offset bigint, msg_ts timestamp, payload string"
    ),
    "change_envelopes": "change_seq bigint, source_table string, user_id bigint, envelope string",
    "business_events": "log_offset bigint, shard int, msg_ts timestamp, msg_key string, payload string",
    "address_lines": "line_no bigint, line_text string",
    "address_collections": "file_no bigint, file_text string",
    "wide_updates": (
        "write_no bigint, user_id bigint, write_ts timestamp, write_kind string, profile string, "
        "preferences string, auth string, privacy string, compliance string, internal_metadata string, "
        "cleared array<string>"
    ),
    "policy_answers": (
        "answer_id bigint, user_id bigint, answered_at timestamp, status_code int, response string"
    ),
    "user_activity": (
        "activity_id bigint, user_id bigint, activity_type string, conversion_id bigint, channel string, "
        "occurred_at timestamp, received_at timestamp"
    ),
}

# At this size, compressed JSON takes longer to parse on one core than to shuffle.
_MIN_BYTES_PER_TASK = 96 << 10
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it for JSON parsing if needed; see ``repartition_for_parsing``."""
    df = read_table(spark, data_dir, name)
    file_count = files.count_input_files(df)
    if file_count >= spark.sparkContext.defaultParallelism:
        return df
    return repartition_for_parsing(
        df, file_count, files.get_size_bytes(spark, table_path(data_dir, name))
    )


def repartition_for_parsing(
    df: DataFrame, file_count: int, size_bytes: int
) -> DataFrame:
    """Repartition an input of ``size_bytes`` on disk if it has too few splits to use most cores.

    Parsing costs far more than scanning. Larger inputs are returned unchanged, without a shuffle.
    """
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_tasks)
        if num_tasks >= 2 * max(file_count, size_bytes // _MIN_SPLIT_BYTES, 1)
        else df
    )


def read_facet_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four source tables, keyed by facet."""
    return {facet: read_table(spark, data_dir, f"user_{facet}") for facet in FACETS}
