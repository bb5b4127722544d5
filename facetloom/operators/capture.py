"""Change data capture (CDC): convert source rows and CDC envelopes into facet topic records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    unix_micros,
    when,
)

from facetloom.domain import FACET_TOPICS, SOURCE_TABLES, TOPIC_PREFIX
from facetloom.functions import documents as doc
from facetloom.functions.facets import record_key
from facetloom.operators.relational import with_columns_once, union_all

CAPTURED_TABLES = tuple(SOURCE_TABLES.values())


def unwrap(
    envelopes: DataFrame,
    tables: Sequence[str] = CAPTURED_TABLES,
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Route change events from ``tables`` to their topics and extract each envelope's after image.

    ``kind`` records how the ``payload`` was derived: 'unwrapped', 'flat' for a row without an envelope,
    or 'tombstone' for a delete. Events that cannot be published have a ``reason`` instead.
    """
    changes = with_columns_once(
        envelopes.where(col("source_table").isin(list(tables))),
        parsed=doc.parse("envelope"),
    )
    operation = doc.string_member("parsed", "op")
    after_image = doc.member("parsed", "after")
    is_upsert = operation.isin("c", "u", "r")
    changes = with_columns_once(
        changes,
        kind=when(col("envelope").isNull() | (operation == "d"), "tombstone")
        .when(is_upsert & doc.is_object(after_image), "unwrapped")
        .when(doc.is_object("parsed") & doc.member("parsed", "op").isNull(), "flat"),
    )
    kind = col("kind")
    after_json = doc.rewrite_preserving_numbers(
        col("envelope"),
        lambda text: doc.extract_fields_as_text(text, ["after"])["after"],
    )
    reason = (
        when(col("user_id").isNull(), "no_key")
        .when(kind.isNotNull(), None)
        .when(~doc.is_object("parsed"), "envelope_not_object")
        .when(is_upsert, "no_after_image")
        .otherwise("unknown_operation")
    )
    return changes.withColumns(
        {
            "topic": concat(lit(f"{topic_prefix}."), "source_table"),
            "msg_key": record_key(col("user_id")),
            "payload": when(kind == "unwrapped", after_json).when(
                kind == "flat", col("envelope")
            ),
            "reason": reason,
        }
    ).drop("parsed")


def snapshot_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the topics' initial snapshot: one keyed record per source row, with the document as a JSON string.

    Snapshot records get negative offsets so that they sort before all CDC events in the log.
    """

    def to_records(facet: str, table: DataFrame) -> DataFrame:
        row = struct("user_id", facet, unix_micros("updated_at").alias("updated_at"))
        return table.select(
            lit(FACET_TOPICS[facet]).alias("topic"),
            "user_id",
            record_key(col("user_id")).alias("msg_key"),
            to_json(row, {"ignoreNullFields": "false"}).alias("payload"),
        )

    snapshot = union_all(to_records(facet, table) for facet, table in tables.items())
    return snapshot.withColumns(
        {"shard": lit(0), "log_offset": -1 - monotonically_increasing_id()}
    )
