"""Skew-resistant window functions over each key's history.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. A ``Timeline`` instead splits hot
keys into slices, evaluates the window within each slice, and propagates a one-row summary between
slices. The result is identical to that of a regular window.

Slice boundaries are a fixed-size sample of the rows. A key with a third of the rows gets a third of
the boundaries, regardless of its distribution over time, and a key of typical size gets none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from facetloom.operators.relational import union_all
from facetloom.sources.workspace import materialize

_BOUNDARIES_PER_PARTITION = 15
_MAX_BOUNDARIES = 30_000


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be evaluated per slice and merged across slices."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over the rows of a single slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into its summary, given the rows' sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice, using a window over the key's slice summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the slice-local value with the carried value (null if there is none)."""


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null for a key's first row."""
    return _make_offset_function(value, F.lag, max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for a key's last row."""
    return _make_offset_function(value, F.lead, min_by)


def last_non_null(value: Column, *, before: bool = False) -> SlicedWindowFunction:
    """Return the last non-null value up to the current row, excluding that row if ``before`` is set."""
    return SlicedWindowFunction(
        within=lambda window: last(value, True).over(
            _frame_up_to(window, -1 if before else 0)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, True).over(
            _frame_up_to(window, -1)
        ),
        combine=coalesce,
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum value over all preceding rows."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_frame_up_to(window, -1)),
        summary=lambda _: F.max(value),
        across=lambda summary, window: F.max(summary).over(_frame_up_to(window, -1)),
        combine=greatest,
    )


def running_count(condition: Column | None = None) -> SlicedWindowFunction:
    """Return the running count of rows matching ``condition``, or the row number if it is omitted."""
    count = F.count("*") if condition is None else count_if(condition)
    return SlicedWindowFunction(
        within=lambda window: count.over(_frame_up_to(window, 0)),
        summary=lambda _: count,
        across=lambda summary, window: F.sum(summary).over(_frame_up_to(window, -1)),
        combine=lambda local, carried: local + coalesce(carried, lit(0)),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key and split into slices. Chained operations reuse the same slices."""

    _sliced: DataFrame
    _key: tuple[str, ...]
    _order: tuple[str, ...]
    _has_windows: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Timeline:
        """Split ``df`` into slices. ``key_cols`` must be non-null and ``order_cols`` unique within a key."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_boundaries = min(
            _BOUNDARIES_PER_PARTITION * num_partitions, _MAX_BOUNDARIES
        )
        df = materialize(df)
        sort_key = struct(*order_cols)
        # Hash-based sampling is deterministic across recomputation and task retries. The filter keeps
        # about twice the rows needed, so very little data reaches the task that applies the limit.
        row_hash = xxhash64(*key_cols, *order_cols)
        candidates = df.select(*key_cols, *order_cols).where(
            row_hash % (df.count() // (2 * num_boundaries) + 1) == 0
        )
        sample = candidates.orderBy(row_hash, *key_cols, *order_cols).limit(
            num_boundaries
        )
        boundaries_by_key = sample.groupBy(*key_cols).agg(
            sort_array(collect_list(sort_key)).alias("_cuts")
        )
        # A key sampled only once is unlikely to be skewed.
        hot_keys = boundaries_by_key.where(size("_cuts") > 1)
        sliced = df.join(broadcast(hot_keys), list(key_cols), "left").withColumn(
            "_slice", lit(0)
        )
        # Binary search for each row's slice index: the number of its key's boundaries at or before it.
        for step in (1 << bit for bit in reversed(range(num_boundaries.bit_length()))):
            reached_boundary = get("_cuts", col("_slice") + (step - 1)) <= sort_key
            sliced = sliced.withColumn(
                "_slice", col("_slice") + when(reached_boundary, step).otherwise(0)
            )
        sliced = sliced.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")
        return cls(sliced, tuple(key_cols), tuple(order_cols))

    def add(self, **window_funcs: SlicedWindowFunction) -> Timeline:
        """Add a column for each window function."""
        # The input is read twice, so materialize it to avoid recomputing earlier windows.
        sliced = materialize(self._sliced) if self._has_windows else self._sliced
        slice_keys = [*self._key, "_is_cut", "_slice"]
        row_window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        summary_window = Window.partitionBy(*self._key).orderBy("_slice")
        sort_key = struct(*self._order)

        summaries = (
            sliced.where("_is_cut")
            .groupBy(*slice_keys)
            .agg(
                *(
                    func.summary(sort_key).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        carried = summaries.select(
            *slice_keys,
            *(
                func.across(col(name), summary_window).alias(f"_to_{name}")
                for name, func in window_funcs.items()
            ),
        )
        # The window leaves the rows partitioned and sorted by slice, so this join shuffles only the summaries.
        result = (
            sliced.withColumns(
                {name: func.within(row_window) for name, func in window_funcs.items()}
            )
            .join(carried, slice_keys, "left")
            .withColumns(
                {
                    name: func.combine(col(name), col(f"_to_{name}"))
                    for name, func in window_funcs.items()
                }
            )
            .drop(*(f"_to_{name}" for name in window_funcs))
        )
        return replace(self, _sliced=result, _has_windows=True)

    def where(self, condition: Column) -> Timeline:
        """Filter the rows; subsequent operations see only those matching ``condition``."""
        return replace(self, _sliced=self._sliced.where(condition))

    def rows(self) -> DataFrame:
        return self._sliced.drop("_is_cut", "_slice")


def as_of_join(
    df: DataFrame, history: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Add the struct ``in_force``: the latest ``history`` row with the same key, at or before each row's time.

    Rows in ``df`` must be distinct. Timestamp ties resolve to the greatest history row, compared column by
    column. Null keys and timestamps never match. Both sides are unioned into one timeline, so the cost of
    a hot key is the sum of its row counts rather than their product.
    """
    is_joinable = col(key_col).isNotNull() & col(time_col).isNotNull()
    versions = (
        history.where(is_joinable)
        .groupBy(key_col, time_col)
        .agg(F.max(struct(*history.columns)).alias("_entry"))
    )
    # History rows have a null _row, so they sort before input rows with the same timestamp.
    combined = union_all(
        [
            versions,
            df.where(is_joinable).select(key_col, time_col, struct("*").alias("_row")),
        ]
    )
    joined = (
        Timeline.of(combined, [key_col], [time_col, "_row"])
        .add(in_force=last_non_null(col("_entry")))
        .rows()
    )
    return union_all(
        [
            joined.where(col("_row").isNotNull()).select("_row.*", "in_force"),
            df.where(~is_joinable),
        ]
    )


def _make_offset_function(
    value: Column,
    offset_func: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null value from no adjacent row in the slice.
    wrapped = struct(value.alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_func(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, window: offset_func(summary).over(window),
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )


def _frame_up_to(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
