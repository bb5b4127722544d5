"""Feed health metrics: schema drift, freshness, key skew, data quality, and source reconciliation."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    is_variant_null,
    lit,
    map_entries,
    percentile_approx,
    struct,
    to_date,
    transform,
    unix_micros,
    when,
)

from facetloom.domain import (
    FACET_SCHEMAS,
    FACETS,
    LOG_ORDER,
    FIELDS_BY_NAME,
    UNKNOWN_ZIPCODE,
)
from facetloom.functions import documents as doc
from facetloom.functions.facets import KEY_FIELDS, parsed_name, typed_field
from facetloom.functions.text import has_text, parse_id
from facetloom.operators import changelog, events, facet_history, schema_checks
from facetloom.operators.relational import with_columns_once, latest_per_key, union_all
from facetloom.operators.views import parse_facets
from facetloom.operators.zipcodes import normalize_address
from facetloom.sources.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000


def build_member_inventory(changes: DataFrame) -> DataFrame:
    """List each facet's top-level members and JSON types, with counts and first and last seen timestamps."""
    shape = transform(
        map_entries(doc.members("document")),
        lambda entry: struct(
            entry["key"].alias("member"),
            doc.json_type(entry["value"]).alias("json_type"),
        ),
    )
    records = changelog.documents(changes).where(doc.is_object("document"))
    records = (
        with_columns_once(records, shape=shape)
        .select(*changelog.LOG_POSITION, "user_id", "msg_ts", "shape")
        .distinct()
    )
    # A user's documents rarely change shape, so pre-aggregating by shape leaves far fewer rows to explode.
    return (
        records.groupBy("facet", "user_id", "shape")
        .agg(
            count("*").alias("records"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
        .select("*", inline("shape"))
        .groupBy("facet", "member", "json_type")
        .agg(
            F.sum("records").alias("records"),
            count_distinct("user_id").alias("users"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compute_capture_lag_quantiles(changes: DataFrame) -> DataFrame:
    """Compute quantiles of the lag from source change to CDC record, in microseconds, per facet and day."""
    group_cols = ["facet", "event_day"]
    lag = unix_micros("msg_ts") - unix_micros("updated_at")
    timestamps = (
        facet_history.extract_source_timestamps(changes).drop("user_id").distinct()
    )
    lags = materialize(
        timestamps.select(
            "facet", to_date("msg_ts").alias("event_day"), lag.alias("lag")
        )
    )
    estimates = lags.groupBy(*group_cols).agg(
        _approx_quantiles(col("lag").cast("double")).alias("estimates")
    )
    # The sketch uses doubles, which lose precision when a timestamp is centuries off, so map each
    # estimate back to its exact lag. With four rows per day, the estimates are safe to broadcast.
    exact_lags = [
        F.min(
            when(col("lag").cast("double") == col("estimates")[index], col("lag"))
        ).alias(f"{name}_lag_us")
        for index, name in enumerate(QUANTILES)
    ]
    return (
        lags.join(broadcast(estimates), group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("records"), F.max("lag").alias("max_lag_us"), *exact_lags)
    )


def compute_aml_distribution(compliance: DataFrame) -> DataFrame:
    """Compute the range and quantiles of valid AML scores per KYC status."""
    scores = parse_facets(compliance, ["compliance"]).select(
        coalesce(typed_field("kyc_status"), lit("unknown")).alias("kyc_status"),
        typed_field("aml_score").alias("score"),
    )
    return (
        scores.where(col("score").between(*FIELDS_BY_NAME["aml_score"][1].bounds))
        .groupBy("kyc_status")
        .agg(
            count("*").alias("users"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            *(
                _approx_quantiles(col("score"))[index].alias(f"{name}_score")
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def find_hot_users(changes: DataFrame, min_share: float) -> DataFrame:
    """Return all users with at least ``min_share`` of a facet topic's rows, and none with less than half that.

    Uses a single-pass frequent-items sketch that shuffles a few kilobytes per task. Regardless of row order,
    its error is at most 3.5 / ``max_items_tracked`` of the rows, which is less than a tenth of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    topic_stats = (
        changelog.facet_records(changes)
        .groupBy("topic")
        .agg(
            count("*").alias("topic_rows"),
            call_function(
                "approx_top_k", col("user_id"), lit(top_k), lit(max_items_tracked)
            ).alias("top"),
        )
    )
    return topic_stats.select(
        "topic", inline("top").alias("user_id", "estimated_rows"), "topic_rows"
    ).where(col("estimated_rows") >= 0.75 * min_share * col("topic_rows"))


def reconcile(changes: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile the latest changelog state with the source tables by comparing typed field values."""
    key_cols = ["facet", "user_id"]
    fields_by_facet = {
        facet: [spec.name for spec in FACET_SCHEMAS[facet] if spec.name != "id"]
        for facet in FACETS
    }
    values = struct(
        *(
            when(col("facet") == facet, typed_field(name, "document")).alias(name)
            for facet, names in fields_by_facet.items()
            for name in names
        )
    )
    latest = latest_per_key(
        changelog.readable_records(changes).select(*key_cols, *LOG_ORDER, "payload"),
        key_cols,
        LOG_ORDER,
    )
    feed = changelog.with_document(
        changelog.with_row(latest.where(~changelog.is_tombstone()))
    )
    raw_source = union_all(
        table.select(lit(facet).alias("facet"), "user_id", col(facet).alias("text"))
        for facet, table in tables.items()
    )
    source = with_columns_once(raw_source, document=doc.parse("text"))
    joined = feed.select(*key_cols, values.alias("feed")).join(
        source.select(*key_cols, values.alias("source")), key_cols, "full"
    )

    field_names = sorted(name for names in fields_by_facet.values() for name in names)
    differing = concat_ws(
        ",",
        *(when(~col("feed")[n].eqNullSafe(col("source")[n]), n) for n in field_names),
    )
    status = (
        when(col("feed").isNull(), "source_only")
        .when(col("source").isNull(), "feed_only")
        .when(col("differing") == "", "same")
        .otherwise("differs")
    )
    return joined.withColumn("differing", differing).select(
        *key_cols,
        status.alias("status"),
        when(status == "differs", col("differing")).alias("differing"),
    )


def compute_daily_event_quality(records: DataFrame) -> DataFrame:
    """Count published events per day and facet by whether the facet is absent, schema-valid or invalid."""

    def count_violations(facet: str) -> Column:
        member = doc.member("event", facet)
        is_present = member.isNotNull() & ~is_variant_null(member)
        return when(
            is_present, schema_checks.count_unexcused_violations(col(facet))
        ).alias(facet)

    published = events.with_event_documents(records).where(doc.is_object("event"))
    checks = {
        facet: (FACET_SCHEMAS[facet], col(parsed_name(facet))) for facet in FACETS
    }
    validated = schema_checks.with_violations(published, **checks)
    counts = validated.select(
        *events.LOG_POSITION_COLUMNS,
        to_date("msg_ts").alias("event_day"),
        *map(count_violations, FACETS),
    )
    violation_count = col("found")
    return (
        counts.distinct()
        .unpivot("event_day", list(FACETS), "facet", "found")
        .groupBy("event_day", "facet")
        .agg(
            count_if(violation_count.isNull()).alias("absent_count"),
            count_if(violation_count == 0).alias("valid_count"),
            count_if(violation_count > 0).alias("invalid_count"),
            coalesce(F.sum(violation_count), lit(0)).alias("violations"),
        )
    )


def compute_daily_zipcode_quality(records: DataFrame, city: str) -> DataFrame:
    """Count published profiles per day with a resolved zipcode, and break down the rest by failure reason."""
    profiles = events.with_event_documents(records, ["profile"])
    zipcode = typed_field("zipcode")
    address = typed_field("address")
    outcome = (
        when(has_text(zipcode) & (zipcode != UNKNOWN_ZIPCODE), "resolved")
        .when(~has_text(address), "no_address")
        .when(~normalize_address(address).contains(city.lower()), "outside_city")
        .otherwise("unmatched")
    )
    outcomes = ("resolved", "no_address", "outside_city", "unmatched")
    return (
        profiles.where(doc.is_object(parsed_name("profile")))
        .select(
            *events.LOG_POSITION_COLUMNS,
            to_date("msg_ts").alias("event_day"),
            outcome.alias("outcome"),
        )
        .distinct()
        .groupBy("event_day")
        .agg(
            count("*").alias("events"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
        )
        .withColumn("resolved_share", col("resolved") / col("events"))
    )


def audit_keys_by_day(records: DataFrame) -> DataFrame:
    """Count published events per day and key format by whether their user ID matches the record key.

    ``key_form`` is the key field that holds the ID ('user_id' or 'id'), or 'unusable' if neither does.
    """
    keyed = with_columns_once(
        events.with_user_id(records),
        key=doc.extract_fields_as_text("msg_key", KEY_FIELDS),
    )
    key_ids = {name: parse_id(col("key")[name]) for name in KEY_FIELDS}
    key_form = coalesce(
        *(when(key_id.isNotNull(), name) for name, key_id in key_ids.items()),
        lit("unusable"),
    )
    ids_match = coalesce(*key_ids.values()) == parse_id(col("user_id"))
    audit_cols = {
        "event_day": to_date("msg_ts"),
        "key_form": key_form,
        "agrees": ids_match,
    }
    return (
        keyed.withColumns(audit_cols)
        .select(*events.LOG_POSITION_COLUMNS, *audit_cols)
        .distinct()
        .groupBy("event_day", "key_form")
        .agg(
            count("*").alias("records"),
            count_if("agrees").alias("same_user"),
            count_if(~col("agrees")).alias("other_user"),
        )
    )


def _approx_quantiles(value: Column) -> Column:
    return percentile_approx(value, list(QUANTILES.values()), _QUANTILE_ACCURACY)
