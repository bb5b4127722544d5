"""Apply the policy service's do-not-sell flag and track marketing consent over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from facetloom.domain import (
    DEFAULT_DO_NOT_SELL,
    DO_NOT_SELL,
    MARKETING_SENT,
    TIME_ORDER,
)
from facetloom.functions import documents as doc
from facetloom.functions.facets import (
    has_consent,
    parsed_name,
    has_refused_consent,
    typed_field,
)
from facetloom.operators import changelog
from facetloom.operators.relational import with_columns_once, latest_per_key
from facetloom.operators.timeline import Timeline, as_of_join, lead, lag, running_count
from facetloom.operators.views import parse_facets

_ANSWER_ORDER = ("answered_at", "answer_id")


def answered_flag() -> Column:
    """Extract the flag from a policy service ``response``; null if the call failed or returned no flag."""
    return when(
        col("status_code") == 200, doc.string_member(doc.parse("response"), DO_NOT_SELL)
    )


def set_do_not_sell_flag(flag: Column) -> Column:
    """Return the ``privacy`` JSON string with the flag set, or unchanged if ``flag`` is null."""
    privacy = col("privacy")
    return when(flag.isNull(), privacy).otherwise(
        doc.set_field_in_text(privacy, DO_NOT_SELL, flag)
    )


def apply_policy(
    df: DataFrame, responses: DataFrame, default: str = DEFAULT_DO_NOT_SELL
) -> DataFrame:
    """Set the do-not-sell flag in each row's ``privacy`` JSON string. ``user_id`` must be unique in ``df``.

    Each user's latest policy response is applied as in ``with_flags``. Users without a response get ``default``,
    with ``outcome`` set to 'default'.
    """
    latest = latest_per_key(responses, ["user_id"], _ANSWER_ORDER)
    latest = latest.select(
        "user_id", lit(True).alias("was_asked"), answered_flag().alias("flag")
    )
    has_no_response = col("was_asked").isNull()
    outcome = col("outcome")
    flag = when(has_no_response, default).otherwise(col("flag"))
    flagged = df.join(latest, "user_id", "left").withColumn("flag", flag)
    final_outcome = when(has_no_response & (outcome == "policy"), "default").otherwise(
        outcome
    )
    return with_flags(flagged).withColumn("outcome", final_outcome).drop("was_asked")


def with_flags(df: DataFrame) -> DataFrame:
    """Write each row's ``flag`` into its ``privacy`` JSON string, unless the flag is null or the JSON is not an object.

    Replaces ``flag`` with ``outcome`` ('policy' or 'unchanged') and ``do_not_sell``, the resulting flag value.
    """
    flag = when(doc.is_object(parsed_name("privacy")), col("flag"))
    output_cols = {
        "outcome": when(flag.isNull(), "unchanged").otherwise("policy"),
        "do_not_sell": coalesce(flag, typed_field(DO_NOT_SELL)),
        "privacy": set_do_not_sell_flag(flag),
    }
    return (
        parse_facets(df, ["privacy"])
        .withColumns(output_cols)
        .drop("flag", parsed_name("privacy"))
    )


def find_stale_flags(latest: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``latest`` rows whose flag differs from the user's latest valid response, with ``privacy`` corrected.

    Adds ``published_flag``, ``policy_flag`` and ``answered_at``.
    """
    valid = with_columns_once(responses, policy_flag=answered_flag()).where(
        col("policy_flag").isNotNull()
    )
    policy_flags = latest_per_key(
        valid.select("user_id", *_ANSWER_ORDER, "policy_flag"),
        ["user_id"],
        _ANSWER_ORDER,
    )
    policy_flags = policy_flags.select(
        col("user_id").cast("string"), "policy_flag", "answered_at"
    )
    return (
        parse_facets(latest.join(policy_flags, "user_id"), ["privacy"])
        .withColumn("published_flag", typed_field(DO_NOT_SELL))
        .where(
            doc.is_object(parsed_name("privacy"))
            & ~col("published_flag").eqNullSafe(col("policy_flag"))
        )
        .withColumn("privacy", set_do_not_sell_flag(col("policy_flag")))
        .drop(parsed_name("privacy"))
    )


def consent_statuses(changes: DataFrame) -> DataFrame:
    """Return each privacy record's marketing consent status: 'granted', 'withdrawn', 'deleted' or 'unclear'."""
    status = (
        when(changelog.is_tombstone(), "deleted")
        .when(has_consent("document"), "granted")
        .when(has_refused_consent("document"), "withdrawn")
        .otherwise("unclear")
    )
    return changelog.documents(changes, ["privacy"]).select(
        "user_id", *TIME_ORDER, status.alias("stance")
    )


def periods(changes: DataFrame) -> DataFrame:
    """Return each user's consent periods and the status that ended each one."""
    is_granted = col("stance") == "granted"
    return (
        Timeline.of(consent_statuses(changes).distinct(), ["user_id"], TIME_ORDER)
        .add(was_granted=lag(is_granted))
        .where(is_granted != col("was_granted").eqNullSafe(True))
        .add(
            period_no=running_count(is_granted), ending=lead(struct("msg_ts", "stance"))
        )
        .rows()
        .where(is_granted)
        .select(
            "user_id",
            "period_no",
            col("msg_ts").alias("granted_at"),
            col("ending.msg_ts").alias("ended_at"),
            col("ending.stance").alias("ended_by"),
        )
    )


def daily_consent_counts(changes: DataFrame) -> DataFrame:
    """Count the consenting users at the end of each day, and how many were gained and lost that day.

    Each user's history is first reduced to one row per day, so no window partition has more rows than
    there are days.
    """
    records = consent_statuses(changes).withColumn("day", to_date("msg_ts"))
    daily_statuses = latest_per_key(records, ["user_id", "day"], TIME_ORDER)
    granted = (col("stance") == "granted").cast("int")
    delta = granted - F.lag(granted, default=0).over(
        Window.partitionBy("user_id").orderBy("day")
    )
    daily_counts = (
        daily_statuses.withColumn("step", delta)
        .groupBy("day")
        .agg(
            count_if(col("step") > 0).alias("gained"),
            count_if(col("step") < 0).alias("lost"),
        )
    )
    day_window = Window.orderBy("day")
    daily_counts = daily_counts.withColumns(
        {
            "consented": F.sum(col("gained") - col("lost")).over(day_window),
            "holds_until": coalesce(date_sub(F.lead("day").over(day_window), 1), "day"),
        }
    )
    is_forward_filled = col("report_day") != col("day")
    return daily_counts.withColumn(
        "report_day", explode(sequence("day", "holds_until"))
    ).select(
        "report_day",
        "consented",
        *(
            when(is_forward_filled, 0).otherwise(col(name)).alias(name)
            for name in ("gained", "lost")
        ),
    )


def audit_messages(activity: DataFrame, changes: DataFrame) -> DataFrame:
    """Check each marketing message against the user's consent status as of its send time."""
    messages = (
        activity.where(col("activity_type") == MARKETING_SENT)
        .select("activity_id", "user_id", col("occurred_at").alias("msg_ts"))
        .distinct()
    )
    status = col("in_force.stance")
    verdict = (
        when(col("user_id").isNull() | col("msg_ts").isNull(), "unknown")
        .when(status.isNull(), "no_record")
        .when(status == "deleted", "deleted")
        .when(status == "granted", "allowed")
        .otherwise("not_consented")
    )
    return as_of_join(messages, consent_statuses(changes), "user_id", "msg_ts").select(
        "activity_id",
        "user_id",
        verdict.alias("verdict"),
        col("in_force.msg_ts").alias("consent_msg_ts"),
    )
