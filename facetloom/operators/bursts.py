"""Sessionize each user's changes into bursts, in which consecutive changes are at most ``gap_seconds`` apart.

Changes are pre-aggregated into tumbling windows of ``gap_seconds``, since changes in the same window always
belong to the same burst. The window function that merges them therefore processes at most a few rows per
tumbling window, regardless of how many changes a user makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
    timestamp_add,
    window,
)


def build_partial_bursts(records: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate deduplicated facet records into one partial burst per user and tumbling window."""
    return (
        records.groupBy("user_id", window("msg_ts", f"{gap_seconds} seconds"))
        .agg(
            F.min("msg_ts").alias("burst_start"),
            F.max("msg_ts").alias("burst_end"),
            count("*").alias("changes"),
            collect_set("facet").alias("facets"),
        )
        .drop("window")
    )


def find_affected_bursts(
    stored_bursts: DataFrame, partial_bursts: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the stored bursts within ``gap_seconds`` of the time range of their user's new partial bursts."""
    time_ranges = partial_bursts.groupBy("user_id").agg(
        timestamp_add("SECOND", lit(-gap_seconds), F.min("burst_start")).alias("since"),
        timestamp_add("SECOND", lit(gap_seconds), F.max("burst_end")).alias("until"),
    )
    overlaps_range = (col("burst_end") >= col("since")) & (
        col("burst_start") <= col("until")
    )
    return (
        stored_bursts.join(time_ranges, "user_id")
        .where(overlaps_range)
        .select(*stored_bursts.columns)
    )


def merge_bursts(partial_bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's bursts that overlap or are at most ``gap_seconds`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("burst_start")
    prev_max_end = F.max("burst_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("burst_start") > timestamp_add(
        "SECOND", lit(gap_seconds), prev_max_end
    )
    return (
        partial_bursts.withColumn("opens_burst", is_new_burst)
        .withColumn("burst_no", count_if("opens_burst").over(user_window))
        .groupBy("user_id", "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("changes").alias("changes"),
            sort_array(array_distinct(flatten(collect_set("facets")))).alias("facets"),
        )
        .drop("burst_no")
    )
