"""The wide store: one row per user, whose cells are written by separate services.

Conflicts are resolved per cell by last-write-wins: the set, clear or delete with the highest
(``write_ts``, ``write_no``) takes effect. That version is stored next to each cell, even a cleared one,
so merging writes is order-independent and idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

PUBLIC_CELLS = ("profile", "preferences", "auth", "privacy", "compliance")
CELLS = (*PUBLIC_CELLS, "internal_metadata")

ROW_SCHEMA = "user_id bigint, " + ", ".join(
    f"{cell} string, {cell}_version struct<write_ts: timestamp, write_no: bigint>"
    for cell in CELLS
)


def to_partial_rows(writes: DataFrame) -> DataFrame:
    """Convert each write to a wide row in which only the modified cells have a version."""
    columns = []
    for cell in CELLS:
        version = when(_modifies_cell(cell), struct("write_ts", "write_no"))
        columns += [_written_value(cell).alias(cell), version.alias(f"{cell}_version")]
    return writes.select("user_id", *columns)


def newest_cells(rows: DataFrame) -> DataFrame:
    """Merge each user's wide rows into one, keeping the latest version of every cell."""
    columns = []
    for cell in CELLS:
        version_col = f"{cell}_version"
        columns += [
            max_by(cell, version_col).alias(cell),
            F.max(version_col).alias(version_col),
        ]
    return rows.groupBy("user_id").agg(*columns)


def to_published_rows(rows: DataFrame) -> DataFrame:
    """Return rows with at least one non-null cell, dropping the version and internal metadata columns."""
    return rows.where(coalesce(*CELLS).isNotNull()).select("user_id", *PUBLIC_CELLS)


def to_published_documents(rows: DataFrame) -> DataFrame:
    """Unpivot non-null public cells into one row per ``document``, with its write timestamp."""
    cells = [
        struct(
            lit(cell).alias("facet"),
            col(cell).alias("document"),
            col(f"{cell}_version.write_ts").alias("written_at"),
        )
        for cell in PUBLIC_CELLS
    ]
    return rows.select("user_id", inline(array(*cells))).where(
        col("document").isNotNull()
    )


def to_facet_feed(writes: DataFrame) -> DataFrame:
    """Explode each write into one change record per public cell that it modifies."""
    changes = [
        when(
            _modifies_cell(cell),
            struct(lit(cell).alias("facet"), _written_value(cell).alias("document")),
        )
        for cell in PUBLIC_CELLS
    ]
    return (
        writes.select("write_no", "user_id", "write_ts", inline(array(*changes)))
        .where(col("facet").isNotNull())
        .select(
            "write_no",
            "facet",
            "user_id",
            "write_ts",
            isnull("document").alias("is_delete"),
            "document",
        )
    )


def _is_cleared(cell: str) -> Column:
    return array_contains("cleared", cell).eqNullSafe(True)


def _modifies_cell(cell: str) -> Column:
    write_kind = col("write_kind")
    return (write_kind == "delete") | (
        (write_kind == "update") & (col(cell).isNotNull() | _is_cleared(cell))
    )


def _written_value(cell: str) -> Column:
    return when((col("write_kind") == "update") & ~_is_cleared(cell), col(cell))
