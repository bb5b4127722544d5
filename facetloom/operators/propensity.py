"""Conversion propensity model: logistic regression on users' past activity and preferences."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    log1p,
)

from facetloom.domain import (
    CONVERSION_COMPLETED,
    CONVERSION_INITIATED,
    LOGIN,
    LOGIN_FAILED,
    MARKETING_SENT,
)
from facetloom.operators.engagement import is_type
from facetloom.operators.segments import TRAITS, extract_preference_traits

FEATURE_ACTIVITY_TYPES = (
    LOGIN,
    LOGIN_FAILED,
    CONVERSION_INITIATED,
    CONVERSION_COMPLETED,
    MARKETING_SENT,
)

_RECENT_WINDOW = timedelta(days=21)
_REGULARISATION = 0.05


def build_labelled_examples(
    activity: DataFrame, preferences: DataFrame, cut: datetime
) -> DataFrame:
    """Build one example per user active before the cutoff ``cut``, labelled by conversion at or after it.

    ``converted`` is the label. ``features`` holds the user's log-scaled activity counts before the cutoff
    (all-time and for the last three weeks), followed by their preference traits.
    """
    occurred_at = col("occurred_at")
    is_before_cutoff = occurred_at < cut
    log_counts = [
        log1p(count_if(is_type(activity_type) & in_window))
        for in_window in (
            is_before_cutoff,
            is_before_cutoff & (occurred_at >= cut - _RECENT_WINDOW),
        )
        for activity_type in FEATURE_ACTIVITY_TYPES
    ]
    users = (
        activity.select("activity_id", "user_id", "activity_type", "occurred_at")
        .where(col("user_id").isNotNull() & occurred_at.isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(
            bool_or(is_before_cutoff).alias("was_active"),
            (count_if(is_type(CONVERSION_COMPLETED) & ~is_before_cutoff) > 0).alias(
                "converted"
            ),
            array(*log_counts).alias("counts"),
        )
    )
    traits = coalesce("traits", array_repeat(lit(0.0), len(TRAITS)))
    return (
        users.where("was_active")
        .join(extract_preference_traits(preferences), "user_id", "left")
        .select("user_id", "converted", concat("counts", traits).alias("features"))
    )


def fit(train_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression model, or return None if the training set is empty."""
    if train_df.isEmpty():
        return None
    label = col("converted").cast("double")
    estimator = LogisticRegression(
        featuresCol="vector", family="binomial", regParam=_REGULARISATION, tol=1e-5
    )
    return estimator.fit(
        train_df.select(
            array_to_vector("features").alias("vector"), label.alias("label")
        )
    )


def score(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace ``features`` with ``score``, the conversion probability. Defaults to 0.5 without a model."""
    passthrough_cols = [name for name in df.columns if name != "features"]
    if model is None:
        return df.select(*passthrough_cols, lit(0.5).alias("score"))
    scored = model.transform(df.withColumn("vector", array_to_vector("features")))
    return scored.select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias("score")
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return one row with user and conversion counts and ROC AUC, which is null unless both classes occur."""
    totals = scored.agg(
        count("*").alias("users"), count_if("converted").alias("conversions")
    )
    num_users, num_conversions = totals.first()
    auc = None
    if 0 < num_conversions < num_users:
        labelled = scored.withColumn("label", col("converted").cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    return totals.withColumn("area_under_roc", lit(auc).cast("double"))
