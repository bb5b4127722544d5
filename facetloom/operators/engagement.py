"""Engagement and conversion metrics over the activity log.

Rows with the same ``activity_id`` are duplicates and count once. Activity is always aggregated per user
before it is joined with preferences, so very active users do not skew the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    date_add,
    date_trunc,
    explode,
    explode_outer,
    from_utc_timestamp,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    timestamp_add,
    to_date,
    try_divide,
    when,
)

from facetloom.domain import (
    CONVERSION_COMPLETED,
    CONVERSION_INITIATED,
    LOGIN,
    MARKETING_SENT,
)
from facetloom.functions.facets import typed_field, typed_columns
from facetloom.operators.relational import first_per_key, lookup_join, union_all
from facetloom.operators.timeline import as_of_join
from facetloom.operators.views import parse_facets

# HyperLogLog sketches of 2^14 registers: about 16 KB each, with a standard error under one percent.
SKETCH_PRECISION = 14


def is_type(activity_type: str) -> Column:
    return col("activity_type") == activity_type


def logins(activity: DataFrame) -> DataFrame:
    """Return login events with a non-null ``user_id``."""
    return activity.where(is_type(LOGIN) & col("user_id").isNotNull())


def preferred_timezones(preferences: DataFrame) -> DataFrame:
    """Return users with a non-null ``timezone`` preference. The value is not validated."""
    timezones = parse_facets(preferences, ["preferences"]).select(
        "user_id", *typed_columns("timezone")
    )
    return timezones.where(col("timezone").isNotNull())


def login_counts(activity: DataFrame) -> DataFrame:
    """Count logins for each user in the activity log, including users with no logins."""
    count = count_distinct(when(is_type(LOGIN), col("activity_id"))).cast("int")
    return (
        activity.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count.alias("login_count"))
    )


def active_users_by_timezone(activity: DataFrame, preferences: DataFrame) -> DataFrame:
    """Return the exact count of users with at least one login, per preferred time zone."""
    active_users = (
        logins(activity)
        .select("user_id")
        .distinct()
        .join(preferred_timezones(preferences), "user_id")
    )
    return active_users.groupBy(col("timezone").alias("preferences_timezone")).agg(
        F.count("*").cast("int").alias("active_users")
    )


def local_daily_active_users(activity: DataFrame, preferences: DataFrame) -> DataFrame:
    """Count logins and distinct users per time zone and local date. Unknown time zones default to UTC."""
    # Pre-aggregating by second is safe: UTC offsets are whole seconds, so truncation never changes the local date.
    logins_per_second = (
        logins(activity)
        .where(col("occurred_at").isNotNull())
        .groupBy("user_id", date_trunc("second", "occurred_at").alias("second"))
        .agg(count_distinct("activity_id").alias("logins"))
    )
    timezones = preferred_timezones(preferences).where(
        col("timezone").isin(_supported_timezones(activity.sparkSession))
    )
    return (
        lookup_join(logins_per_second, timezones, "user_id")
        .fillna({"timezone": "UTC"})
        .groupBy(
            "timezone",
            to_date(from_utc_timestamp("second", col("timezone"))).alias("local_day"),
        )
        .agg(
            count_distinct("user_id").alias("active_users"),
            F.sum("logins").alias("logins"),
        )
    )


def conversion_totals(activity: DataFrame) -> DataFrame:
    """Return one row with completed and initiated counts and the conversion rate, even for empty input."""
    return _count_conversion_steps(activity).select(
        "completed", "initiated", _conversion_rate()
    )


def conversions_by_preference(activity: DataFrame, preferences: DataFrame) -> DataFrame:
    """Compute the conversion rate per language and channel. Users count under each channel they selected."""
    user_preferences = parse_facets(preferences, ["preferences"]).select(
        "user_id",
        *typed_columns("language"),
        array_distinct(typed_field("notification_channels")).alias("channels"),
    )
    return (
        _count_conversion_steps(activity, "user_id")
        .join(user_preferences, "user_id", "left")
        .withColumn("channel", explode_outer("channels"))
        .fillna({"language": "unknown", "channel": "none"})
        .groupBy("language", "channel")
        .agg(
            F.sum("initiated").alias("initiated"), F.sum("completed").alias("completed")
        )
        .select("*", _conversion_rate())
    )


def earliest_conversion_starts(starts: DataFrame) -> DataFrame:
    """Return the earliest start event for each conversion."""
    start_events = starts.select(
        "conversion_id", "user_id", "initiated_at", "activity_id"
    )
    return first_per_key(
        start_events, ["conversion_id"], ["initiated_at", "activity_id"]
    )


def match_completions(
    starts: DataFrame, completions: DataFrame, window_hours: int
) -> DataFrame:
    """Join each conversion start to the earliest ``completed_at`` within the next ``window_hours``."""
    deadline = timestamp_add("HOUR", lit(window_hours), "initiated_at")
    first_completions = (
        completions.join(starts, "conversion_id")
        .where(col("completed_at").between(col("initiated_at"), deadline))
        .groupBy("conversion_id")
        .agg(F.min("completed_at").alias("completed_at"))
    )
    return starts.join(first_completions, "conversion_id", "left")


def sent_messages(activity: DataFrame) -> DataFrame:
    """Return the deduplicated marketing messages."""
    return (
        activity.where(is_type(MARKETING_SENT))
        .select("user_id", "occurred_at", "activity_id", "channel")
        .distinct()
    )


def attribute_completions(activity: DataFrame, lookback_hours: int) -> DataFrame:
    """Attribute each completed conversion to the user's latest message within ``lookback_hours`` (last touch)."""
    completions = activity.where(is_type(CONVERSION_COMPLETED)).select(
        "activity_id", "user_id", "occurred_at"
    )
    is_in_window = timestamp_add(
        "HOUR", lit(lookback_hours), "in_force.occurred_at"
    ) >= col("occurred_at")
    message = when(is_in_window, col("in_force"))
    return as_of_join(
        completions.distinct(), sent_messages(activity), "user_id", "occurred_at"
    ).select(
        "activity_id",
        "user_id",
        message["activity_id"].alias("message_id"),
        message["occurred_at"].alias("sent_at"),
        message["channel"].alias("channel"),
    )


def attribution_by_channel(activity: DataFrame, attributions: DataFrame) -> DataFrame:
    """Count sent messages and attributed completions per channel."""
    attributed_completions = attributions.where(col("message_id").isNotNull()).select(
        "channel", "message_id"
    )
    return (
        union_all(
            [
                sent_messages(activity).select("channel", "activity_id"),
                attributed_completions,
            ]
        )
        .groupBy("channel")
        .agg(
            F.count("activity_id").alias("messages_sent"),
            F.count("message_id").alias("completions_credited"),
        )
    )


def daily_login_sketches(activity: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the users who logged in each day. Sketches can be merged across days."""
    timestamped_logins = logins(activity).where(col("occurred_at").isNotNull())
    return timestamped_logins.groupBy(to_date("occurred_at").alias("day")).agg(
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch")
    )


def rolling_active_users(sketches: DataFrame, window_days: Sequence[int]) -> DataFrame:
    """For each day with logins, estimate active users over each trailing window length in ``window_days``."""

    def estimate_active_users(days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        )

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", "age").alias("report_day"))
        .agg(
            F.min("age").alias("newest"),
            *(
                estimate_active_users(days).alias(f"active_{days}d")
                for days in window_days
            ),
        )
        .where(col("newest") == 0)
        .drop("newest")
    )


def _count_conversion_steps(activity: DataFrame, *group_cols: str) -> DataFrame:
    steps = activity.where(
        col("activity_type").isin(CONVERSION_INITIATED, CONVERSION_COMPLETED)
    )
    return (
        steps.select(
            *group_cols,
            "activity_id",
            is_type(CONVERSION_COMPLETED).alias("is_completion"),
        )
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count_if(~col("is_completion")).alias("initiated"),
            count_if("is_completion").alias("completed"),
        )
    )


def _conversion_rate() -> Column:
    # Dividing two decimal(38,0) values gives a scale of 6, so the result is rounded half up exactly once.
    completed, initiated = (
        col(name).cast("decimal(38,0)") for name in ("completed", "initiated")
    )
    return (
        try_divide(completed, initiated).cast("decimal(18,6)").alias("conversion_rate")
    )


def _supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA 'Area/City' time zones that Spark supports. An unsupported name would fail the job."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return [
        zone_id
        for zone_id in zone_ids
        if "/" in zone_id and not zone_id.startswith("SystemV/")
    ]
