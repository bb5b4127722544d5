"""Load the input tables as lists of Python objects."""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support.data import as_tuples
from tests.support.json_values import (
    MISSING,
    as_id,
    as_text,
    first_non_null,
    kind,
    get_field,
    parse,
    parse_embedded_json,
)

FACETS = ("profile", "preferences", "privacy", "compliance")
POLICY_FLAG = "doNotSellMyDataConsent"


def group_by_key(rows, key) -> dict:
    """Group rows by a key function, preserving input order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def sort_by_time(records) -> list:
    return sorted(
        records, key=lambda record: (record.msg_ts, record.log_offset, record.shard)
    )


class Tables:
    def __init__(self, folder):
        self.folder = folder

    def rows(self, table_name: str) -> list[SimpleNamespace]:
        table = pq.read_table(f"{self.folder}/{table_name}.parquet")
        return [
            SimpleNamespace(**dict(zip(table.column_names, row)))
            for row in as_tuples(table)
        ]

    def distinct(self, table_name: str) -> list[SimpleNamespace]:
        return list({repr(row): row for row in self.rows(table_name)}.values())

    def documents(self, facet: str) -> dict:
        """Return the parsed documents from a facet's source table, keyed by user ID."""
        return {
            row.user_id: parse(getattr(row, facet))
            for row in self.rows(f"user_{facet}")
        }

    @cached_property
    def all_changes(self) -> list[SimpleNamespace]:
        """Deduplicated records from the four facet topics, in offset order."""
        facet_by_topic = {f"user_domain.public.user_{facet}": facet for facet in FACETS}
        records = [
            row for row in self.distinct("facet_changes") if row.topic in facet_by_topic
        ]
        for record in records:
            record.facet, record.row = facet_by_topic[record.topic], parse(
                record.payload
            )
            record.deleted = record.payload is None
            record.readable = record.deleted or kind(record.row) == "object"
            record.document = extract_document(record.row, record.facet)
        return sorted(
            records, key=lambda record: (record.log_offset, record.shard, record.topic)
        )

    def changes(self, *facets: str) -> list[SimpleNamespace]:
        """Return readable change records (JSON objects or tombstones) for the given facets, or all by default."""
        return [
            record
            for record in self.all_changes
            if record.readable and record.facet in (facets or FACETS)
        ]

    @cached_property
    def events(self) -> list[SimpleNamespace]:
        """Deduplicated records from the business event topic, in offset order."""
        records = self.distinct("business_events")
        for record in records:
            record.event, key = parse(record.payload), parse(record.msg_key)
            record.user, record.id = as_text(get_field(record.event, "user_id")), as_id(
                get_field(record.event, "user_id")
            )
            record.key_id = first_non_null(
                as_id(get_field(key, "user_id")), as_id(get_field(key, "id"))
            )
            for facet in FACETS:
                setattr(
                    record, facet, parse_embedded_json(get_field(record.event, facet))
                )
        return sorted(records, key=lambda record: (record.log_offset, record.shard))


def extract_document(row, facet: str):
    if kind(row) != "object":
        return MISSING
    return parse_embedded_json(row[facet]) if facet in row else row
