"""Route, parse and validate facet topic records, and compact them to each user's current facets.

A record's ``payload`` is the changed source row as JSON, or null for a *tombstone*, which deletes the
facet. Any other payload is *unreadable*. The record's *document* is the row field named after the
facet (parsed once if it is a JSON-encoded string), or the whole row if that field is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count_distinct,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_keys,
    raise_error,
    replace,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from facetloom.domain import FACET_TOPICS, FACETS, LOG_ORDER
from facetloom.functions import documents as doc
from facetloom.functions.facets import typed_field
from facetloom.operators.relational import with_columns_once, latest_per_key

# Deduplication key: rows that match on these columns are deliveries of the same record.
LOG_POSITION = ["facet", "shard", "log_offset"]

QUARANTINE = "quarantine"


def facet_records(changes: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Filter to the given facets' topics and add the ``facet`` column."""
    filtered = changes.where(
        col("topic").isin([FACET_TOPICS[facet] for facet in facets])
    )
    return filtered.withColumn("facet", substring_index("topic", "_", -1))


def is_tombstone() -> Column:
    return col("payload").isNull()


def with_row(records: DataFrame) -> DataFrame:
    """Add ``row`` (the parsed payload) and ``is_readable``."""
    parsed = records.withColumn("row", doc.parse("payload"))
    return with_columns_once(
        parsed, row=col("row"), is_readable=is_tombstone() | doc.is_object("row")
    )


def with_document(records: DataFrame) -> DataFrame:
    """Extract ``document`` from each record's parsed ``row``, and add its source format as ``form``.

    ``form`` is 'parsed' for a string field containing JSON, 'kept_text' for any other string, 'as_is' for a
    non-string field, 'whole_row' if the field is missing, and 'absent' if there is no document.
    """

    def get_facet_field(getter: Callable[[str, str], Column]) -> Column:
        return coalesce(
            *(when(col("facet") == facet, getter("row", facet)) for facet in FACETS)
        )

    parsed = records.withColumn(
        "member_text", get_facet_field(doc.string_member)
    ).withColumn("embedded", doc.parse("member_text"))
    field = get_facet_field(doc.member)
    whole_row = when(col("is_readable"), col("row"))
    form = (
        when(isnotnull("embedded"), "parsed")
        .when(isnotnull("member_text"), "kept_text")
        .when(field.isNotNull(), "as_is")
        .when(whole_row.isNotNull(), "whole_row")
        .otherwise("absent")
    )
    return with_columns_once(
        parsed, document=coalesce("embedded", field, whole_row), form=form
    ).drop("embedded")


def document_json() -> Column:
    """Return the record's document as a JSON string. Documents that arrived as text are passed through verbatim."""
    form = col("form")
    json_path = concat(lit("$."), "facet")
    nested_json = doc.rewrite_preserving_numbers(
        col("payload"),
        lambda payload: to_json(
            try_variant_get(try_parse_json(payload), json_path, "variant")
        ),
    )
    return (
        when(form == "parsed", col("member_text"))
        .when(form == "whole_row", col("payload"))
        .when(form != "absent", nested_json)
    )


def profile_updated_at() -> Column:
    """Return a profile row's ``updated_at`` field as JSON, for propagation to merged events."""
    return when(col("facet") == "profile", to_json(doc.member("row", "updated_at")))


def readable_records(changes: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Return the given facets' tombstones and readable records, with ``row`` added."""
    return with_row(facet_records(changes, facets)).where("is_readable")


def documents(changes: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Return the given facets' tombstones and readable records, with ``row`` and ``document`` added."""
    return with_document(readable_records(changes, facets))


def validate_records(changes: DataFrame, *, strict: bool = False) -> DataFrame:
    """Validate all facet records, adding ``document``, ``reason`` and ``handling``.

    ``reason`` is null for a valid record. ``handling`` is 'quarantine' if the record cannot be used in a
    merged event, and 'pass' if it can be used as is. With ``strict``, a record that would be
    quarantined fails the job.
    """
    records = with_document(with_row(facet_records(changes)))
    is_profile = col("facet") == "profile"
    is_non_object = ~is_tombstone() & ~doc.is_object("document")
    reason = (
        when(isnull("user_id"), "no_key")
        .when(is_tombstone(), None)
        .when(col("row").isNull(), "payload_not_json")
        .when(~col("is_readable"), "payload_not_object")
        .when(col("form") == "kept_text", "document_not_json")
        .when(is_non_object, "document_not_object")
        .when(is_profile & typed_field("address", "document").isNull(), "no_address")
    )
    error = raise_error(
        format_string("Bad %s record at shard %s, offset %s: %s", *LOG_POSITION, reason)
    )
    is_unusable = isnull("user_id") | ~col("is_readable") | (is_profile & is_non_object)
    handling = when(is_unusable, error if strict else QUARANTINE).otherwise("pass")
    return with_columns_once(records, handling=handling).withColumn("reason", reason)


def with_limit_reasons(malformed: DataFrame) -> DataFrame:
    """Set ``reason`` to 'payload_over_limit' or 'document_over_limit' where ``validate_records`` hit a parser limit.

    Distinguishing these from invalid JSON is expensive, so it runs as a separate step on the few reported records.
    """
    reason = col("reason")
    raw_text = when(reason == "payload_not_json", col("payload")).otherwise(
        col("member_text")
    )
    is_over_limit = reason.endswith("not_json") & doc.exceeds_parser_limits(raw_text)
    limit_reason = replace(reason, lit("not_json"), lit("over_limit"))
    return malformed.withColumn(
        "reason", when(is_over_limit, limit_reason).otherwise(reason)
    )


def usable_records(changes: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the non-quarantined records used to build merged events, with ``document`` added."""
    return validate_records(changes, strict=strict).where(col("handling") != QUARANTINE)


def latest_facet_aggregates(
    version: Column, facets: Sequence[str] = FACETS
) -> list[Column]:
    """Build aggregates that pivot a user's facets into columns, each holding its highest ``version`` struct.

    Grouping by user with these joins all the facets in one shuffle, in batch or streaming mode.
    """
    return [
        F.max(when(col("facet") == facet, version)).alias(facet) for facet in facets
    ]


def compact(changes: DataFrame) -> DataFrame:
    """Return the latest record per facet and user, dropping deleted keys. ``records`` is the key's record count.

    Each task shuffles only its latest payload per key, and the counts are computed on a narrow projection.
    """
    key_cols = ["facet", "user_id"]
    records = readable_records(changes)
    latest = latest_per_key(
        records.select(*key_cols, "shard", "log_offset", "msg_ts", "payload"),
        key_cols,
        LOG_ORDER,
    )
    counts = records.groupBy(*key_cols).agg(count_distinct(*LOG_ORDER).alias("records"))
    return latest.where(~is_tombstone()).join(counts, key_cols)


def restructure_profiles(changes: DataFrame) -> DataFrame:
    """Rename ``id`` to ``user_id`` in profile rows and nest the profile, preserving extreme numbers verbatim."""
    records = _with_marked_numbers(
        documents(changes, ["profile"]).where(~is_tombstone()), "profile"
    )
    has_id_field = doc.member("row", "id").isNotNull()
    row_user_id = when(has_id_field, doc.id_field("row", "id")).otherwise(
        doc.id_field("row", "user_id")
    )
    nested = when(
        col("form") != "whole_row",
        doc.set_field("marked_row", "profile", col("marked_document")),
    )
    records = records.withColumns(
        {
            "renamed": has_id_field,
            "row_user_id": row_user_id,
            "nested": nested.otherwise(col("marked_row")),
        }
    )
    rekeyed = doc.set_field("nested", "user_id", col("row_user_id"), replacing="id")
    restructured = to_json(when(col("renamed"), rekeyed).otherwise(col("nested")))
    return records.select(
        "shard",
        "log_offset",
        "row_user_id",
        "renamed",
        col("row_user_id").eqNullSafe(col("user_id")).alias("key_matches"),
        doc.is_object("document").alias("structured"),
        typed_field("address", "document").alias("address"),
        doc.unmark_numbers(restructured).alias("restructured"),
    ).distinct()


def _with_marked_numbers(records: DataFrame, facet: str) -> DataFrame:
    """Add ``marked_row`` and ``marked_document`` for serialization. Only extreme numbers require a second parse."""

    def parse_marked(col_name: str) -> Column:
        return try_parse_json(doc.mark_numbers(col(col_name)))

    skip_marking = ~doc.may_need_number_markers(col("payload"))
    document = when(col("form") == "parsed", parse_marked("member_text")).otherwise(
        doc.member(parse_marked("payload"), facet)
    )
    return with_columns_once(
        records,
        marked_row=when(skip_marking, col("row")).otherwise(parse_marked("payload")),
        marked_document=when(skip_marking, col("document")).otherwise(document),
    )


def merge_forms(changes: DataFrame) -> DataFrame:
    """Return each preferences, privacy or compliance record's contribution to a merged event, and its ``form``."""
    records = documents(changes, [facet for facet in FACETS if facet != "profile"])
    return records.select(
        *LOG_POSITION,
        "user_id",
        "form",
        doc.json_type("document").alias("json_type"),
        array_size(map_keys(doc.members("document"))).alias("members"),
        document_json().alias("contribution"),
    ).distinct()
