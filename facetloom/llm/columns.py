"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, translate

_MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    Rows with a null ID belong to every fold, so they are always held out.
    """
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal. The join keys appear once in the result."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most a million rows; larger ones are shuffled.

    Intended for joins against full texts, where a shuffle costs far more than Spark's auto-broadcast threshold assumes.
    """
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= _MAX_BROADCAST_ROWS
        else materialized_df
    )
