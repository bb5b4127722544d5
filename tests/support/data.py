"""Convert rows between plain Python, Parquet and Spark. Python timestamps are Unix epoch microseconds."""

from __future__ import annotations

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from facetloom.sources.inputs import SCHEMAS
from tests.support import json_values

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# JSON output columns whose serialization may vary; they are compared as parsed JSON values.
_FACET_JSON_COLUMNS = ("profile", "preferences", "privacy", "compliance")
JSON_COLUMNS = {
    "business_event_builder": ("event",),
    "change_capture_unwrap": ("payload",),
    "consent_policy_enrichment": ("privacy",),
    "consent_policy_live_lookup": ("privacy",),
    "facet_merge_forms": ("contribution",),
    "facet_tables_initial_publish": ("payload",),
    "facet_tables_merge_changes": ("document",),
    "mirrored_user_view": _FACET_JSON_COLUMNS,
    "profile_latest_upsert": _FACET_JSON_COLUMNS,
    "profile_record_restructure": ("restructured",),
    "profile_snapshot_append": _FACET_JSON_COLUMNS,
    "source_to_business_events": ("event",),
}


def iso_to_micros(iso_string: str) -> int:
    """Convert an ISO 8601 date or datetime, interpreted as UTC, to epoch microseconds."""
    parsed = datetime.fromisoformat(iso_string).replace(tzinfo=UTC)
    return (parsed - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples that follow the column order of a flat DDL schema."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema: str, rows):
    """Create a DataFrame from tuples. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(directory: Path, **tables) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())),
            directory / f"{name}.parquet",
        )
    return str(directory)


def as_tuples(table) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples."""
    table = _as_arrow(table)
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(result, expected, json_columns=()) -> None:
    """Assert that a DataFrame or Arrow table equals the expected tuples as a multiset; report the first mismatches."""
    result = _as_arrow(result)
    is_json = [name in json_columns for name in result.column_names]

    def count_normalized_rows(rows) -> Counter:
        return Counter(
            tuple(_normalize_value(*cell) for cell in zip(row, is_json, strict=True))
            for row in rows
        )

    actual_counts = count_normalized_rows(as_tuples(result))
    expected_counts = count_normalized_rows(expected)
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def _as_arrow(table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _normalize_value(value, is_json: bool):
    if is_json and (parsed := json_values.parse(value)) is not json_values.MISSING:
        return json_values.canonical(parsed)
    if isinstance(value, float | Decimal) and math.isfinite(value):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value
