"""Marketing profiles and audiences. Eligibility requires both GDPR consent and marketing consent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    grouping_id,
    lit,
    struct,
    when,
)

from facetloom.domain import CHANNELS, LOG_ORDER, TIME_SLOTS, UNKNOWN_ZIPCODE
from facetloom.functions.facets import has_consent, typed_field, typed_columns
from facetloom.operators import events
from facetloom.operators.relational import latest_per_key
from facetloom.operators.views import parse_facets

MARKETING_FACETS = ("profile", "preferences", "privacy")


def with_profile_columns(rows: DataFrame) -> DataFrame:
    """Add the marketing profile columns to rows that contain the facets as JSON strings."""
    return parse_facets(rows, MARKETING_FACETS).select(
        *rows.columns,
        *typed_columns("email", "zipcode", "marketing_consent"),
        array_join(typed_field("notification_time"), ",").alias("notification_time"),
        when(has_consent(), typed_field("consent_timestamp")).alias("eligible_at"),
    )


def build_audience(
    profiles: DataFrame, preferences: DataFrame, privacy: DataFrame
) -> DataFrame:
    """Return one row per eligible user, selected channel and preferred time slot, with the contact to use."""

    def filter_allowed_values(field_name: str, allowed: tuple[str, ...]) -> Column:
        return array_intersect(typed_field(field_name), lit(list(allowed)))

    eligible_users = (
        parse_facets(privacy, ["privacy"]).where(has_consent()).select("user_id")
    )
    contacts = parse_facets(profiles, ["profile"]).select(
        "user_id", *typed_columns("email", "phone")
    )
    user_preferences = parse_facets(preferences, ["preferences"]).select(
        "user_id",
        *typed_columns("language", "timezone"),
        filter_allowed_values("notification_channels", CHANNELS).alias("channels"),
        filter_allowed_values("notification_time", TIME_SLOTS).alias("slots"),
    )
    channel = col("channel")
    contact = when(channel == "email", col("email")).when(
        channel == "sms", col("phone")
    )
    return (
        eligible_users.join(contacts, "user_id")
        .join(user_preferences, "user_id")
        .withColumn("channel", explode("channels"))
        .withColumn("slot", explode_outer("slots"))
        .fillna({"slot": "any"})
        .select(
            "user_id",
            "channel",
            "slot",
            contact.alias("contact"),
            "language",
            "timezone",
        )
    )


def compute_audience_sizes(records: DataFrame) -> DataFrame:
    """Count total and eligible users by zipcode and language. Subtotals use '*' for rolled-up dimensions."""
    users = events.get_latest_documents(records, MARKETING_FACETS).select(
        coalesce(typed_field("zipcode"), lit(UNKNOWN_ZIPCODE)).alias("zipcode"),
        coalesce(typed_field("language"), lit("unknown")).alias("language"),
        has_consent().alias("is_eligible"),
    )
    grains = lit(["zipcode_language", "zipcode", "language", "total"])
    segment_counts = users.cube("zipcode", "language").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        count("*").alias("users"),
        count_if("is_eligible").alias("eligible_users"),
    )
    eligible_share = col("eligible_users") / col("users")
    return segment_counts.fillna("*", ["zipcode", "language"]).select(
        "grain",
        "zipcode",
        "language",
        "users",
        "eligible_users",
        eligible_share.alias("eligible_share"),
    )


def compute_audience_delta(records: DataFrame, last_export: datetime) -> DataFrame:
    """Compute the audience changes ('add', 'remove' or 'update') since ``last_export``."""
    user_records = events.with_user_id(records).where(col("user_id").isNotNull())
    user_records = user_records.select(
        "user_id",
        (col("msg_ts") < last_export).alias("was_exported"),
        *LOG_ORDER,
        "payload",
    )
    # Only a user's latest record on each side of the export affects the delta, so only those are fully parsed.
    latest_records = latest_per_key(
        user_records, ["user_id", "was_exported"], LOG_ORDER
    )
    contact = when(has_consent(), struct(*typed_columns("email", "zipcode")))
    version = struct(*LOG_ORDER, contact.alias("contact"))
    users = (
        events.with_event_documents(latest_records, ["profile", "privacy"])
        .select("user_id", "was_exported", version.alias("version"))
        .groupBy("user_id")
        .agg(
            F.max(when(col("was_exported"), col("version")))["contact"].alias("old"),
            F.max("version")["contact"].alias("new"),
        )
    )
    old_contact = col("old")
    new_contact = col("new")
    change_kind = (
        when(old_contact.isNull(), "add")
        .when(new_contact.isNull(), "remove")
        .otherwise("update")
    )
    return (
        users.where(~old_contact.eqNullSafe(new_contact))
        .select(
            "user_id",
            change_kind.alias("change_kind"),
            coalesce(new_contact, old_contact).alias("contact"),
        )
        .select("user_id", "change_kind", "contact.*")
    )
