"""Relational helpers that stay efficient under key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, max_by, min_by, struct

from facetloom.sources.workspace import materialize


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated once per row.

    With ``withColumn`` alone, Catalyst inlines the expression into every downstream filter that references
    the column. Passing the values through a single-row generator prevents that, while still allowing
    predicate pushdown on other columns.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_cols`` per key, plus any ``aggs`` over all of that key's rows.

    Unlike a ranking window, this uses map-side aggregation, so a hot key shuffles only one row per task.
    """
    return _select_row_per_key(max_by, df, key_cols, order_cols, aggs)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_cols`` per key, plus any ``aggs`` over all of that key's rows."""
    return _select_row_per_key(min_by, df, key_cols, order_cols, aggs)


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides read directly from a shuffle, which
    a freshly aggregated dimension does not. Materializing the dimension first produces that plan shape, and
    lets Spark skip the shuffle altogether if the materialized size is below the broadcast threshold.
    """
    return facts.join(materialize(dimension), on, how)


def cache_partitioned(
    df: DataFrame, join_key: str, above_rows: int = 2_000_000
) -> DataFrame:
    """Prepare a materialized table to be joined with every micro-batch of a stream on ``join_key``.

    A table larger than ``above_rows`` is repartitioned, sorted and cached once, so that each join shuffles
    only the micro-batch. If an executor is lost, its partitions are recomputed from storage.
    """
    if df.count() <= above_rows:
        return df
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        df.repartition(num_partitions, join_key)
        .sortWithinPartitions(join_key)
        .persist()
    )
    # Populate the cache now, as the planner does not know its partitioning until then.
    partitioned.count()
    return partitioned


def _select_row_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in key_cols))
    aggregated = df.groupBy(*key_cols).agg(
        selector(value_struct, struct(*order_cols)).alias("_row"), *aggs
    )
    return aggregated.select(
        *key_cols, "_row.*", *aggregated.columns[len(key_cols) + 1 :]
    )
