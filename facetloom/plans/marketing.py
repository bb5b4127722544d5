"""Marketing jobs: audiences, engagement and conversion metrics, and models."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from facetloom.operators import engagement, marketing, propensity, segments
from facetloom.sources.inputs import read_for_parsing, read_table
from facetloom.sources.workspace import Workspace, materialize
from facetloom.streaming.metrics import (
    ActiveUserEstimates,
    ConversionMatcher,
    EngagementCounts,
    TimezonePopulation,
)
from facetloom.streaming.replay import replay

LAST_EXPORT = datetime(2025, 3, 1, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)

# Hold out every fifth user ID from training for model evaluation.
_HOLDOUT_MODULUS = 5


def campaign_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export consenting users, partitioned by notification channel and time slot."""
    tables = (
        read_for_parsing(spark, data_dir, f"user_{facet}")
        for facet in marketing.MARKETING_FACETS
    )
    return Workspace(spark, output).save(
        "campaign_audience", marketing.build_audience(*tables), ["channel", "slot"]
    )


def audience_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketable users by zipcode and language, with subtotals."""
    return marketing.compute_audience_sizes(
        read_for_parsing(spark, data_dir, "business_events")
    )


def marketing_audience_delta(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    last_export: datetime = LAST_EXPORT,
) -> DataFrame:
    """Export the users a marketing tool must add, remove or update since the last export."""
    delta_df = marketing.compute_audience_delta(
        read_for_parsing(spark, data_dir, "business_events"), last_export
    )
    return Workspace(spark, output).save("audience_delta", delta_df)


def user_engagement_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's login count to the engagement table."""
    counts_df = engagement.login_counts(read_table(spark, data_dir, "user_activity"))
    return Workspace(spark, output).save("user_engagement_metrics", counts_df)


def active_user_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write active user counts by preferred time zone."""
    counts_df = engagement.active_users_by_timezone(
        *_read_activity_and_preferences(spark, data_dir)
    )
    return Workspace(spark, output).save("active_user_metrics", counts_df)


def conversion_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write completed and initiated conversion totals as a single row keyed by a new UUID."""
    totals_df = engagement.conversion_totals(
        read_table(spark, data_dir, "user_activity")
    )
    metrics_df = totals_df.select(lit(str(uuid.uuid4())).alias("id"), "*")
    return Workspace(spark, output).save("conversion_metrics", metrics_df).drop("id")


def conversion_by_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by user language and notification channel."""
    return engagement.conversions_by_preference(
        *_read_activity_and_preferences(spark, data_dir)
    )


def conversion_attribution(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    look_back_hours: int = 168,
) -> DataFrame:
    """Attribute each completed conversion to the last preceding marketing message and save totals by channel."""
    workspace = Workspace(spark, output)
    activity = read_table(spark, data_dir, "user_activity")
    attributed = workspace.save(
        "conversion_attribution",
        engagement.attribute_completions(activity, look_back_hours),
    )
    workspace.save(
        "channel_credits", engagement.attribution_by_channel(activity, attributed)
    )
    return attributed


def daily_active_users_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users per time zone, using each user's local date."""
    return engagement.local_daily_active_users(
        *_read_activity_and_preferences(spark, data_dir)
    )


def rolling_active_users_approx(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    spans: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Save daily user sketches and use them to estimate active users over rolling windows of ``spans`` days."""
    sketches_df = engagement.daily_login_sketches(
        read_table(spark, data_dir, "user_activity")
    )
    return engagement.rolling_active_users(
        Workspace(spark, output).save("daily_login_sketches", sketches_df), spans
    )


def stream_engagement_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain per-user login and conversion counts from a stream with duplicate and late-arriving rows."""
    return replay(
        EngagementCounts(Workspace(spark, output)), data_dir, "user_activity"
    ).read()


def stream_active_users_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain approximate active user counts per time zone without per-user state."""
    service = ActiveUserEstimates(
        Workspace(spark, output), read_for_parsing(spark, data_dir, "user_preferences")
    )
    return replay(service, data_dir, "user_activity").read()


def stream_conversion_matching(
    spark: SparkSession, data_dir: str, output: str | None = None, *, hours: int = 24
) -> DataFrame:
    """Match each initiated conversion to its completion, regardless of arrival order."""
    return replay(
        ConversionMatcher(Workspace(spark, output), hours=hours),
        data_dir,
        "user_activity",
    ).read()


def stream_timezone_population(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain total and consenting user counts per time zone from the facet change stream."""
    return replay(
        TimezonePopulation(Workspace(spark, output)), data_dir, "facet_changes"
    ).read()


def campaign_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, *, count: int = 8
) -> DataFrame:
    """Fit and save a model with at most ``count`` preference segments; return each user's segment."""
    traits_df = materialize(
        segments.extract_preference_traits(
            read_for_parsing(spark, data_dir, "user_preferences")
        )
    )
    model = Workspace(spark, output).save(
        "segment_model", segments.fit(traits_df, count)
    )
    assignments_df = segments.assign_segments(traits_df, model)
    # Small enough to broadcast: one row per segment.
    sizes_df = broadcast(
        assignments_df.groupBy("segment").agg(F.count("*").alias("segment_size"))
    )
    return assignments_df.join(sizes_df, "segment").select(
        "user_id", "segment", "segment_size"
    )


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cut: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Score each user's propensity to convert after ``cut``; save the model and its holdout metrics."""
    workspace = Workspace(spark, output)
    examples_df = materialize(
        propensity.build_labelled_examples(
            *_read_activity_and_preferences(spark, data_dir), cut
        )
    )
    examples_df = examples_df.withColumn(
        "held_out", col("user_id") % _HOLDOUT_MODULUS == 0
    )
    model = propensity.fit(examples_df.where(~col("held_out")))
    if model is not None:
        model.write().overwrite().save(workspace.path("propensity_model"))
    scores_df = propensity.score(examples_df, model).select(
        "user_id", "held_out", "converted", "score"
    )
    scores_df = workspace.save("propensity_scores", scores_df)
    workspace.save(
        "propensity_quality",
        propensity.evaluate_predictions(scores_df.where("held_out")),
    )
    return scores_df


def _read_activity_and_preferences(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "user_activity"), read_for_parsing(
        spark, data_dir, "user_preferences"
    )
