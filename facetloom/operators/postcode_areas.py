"""Learn postcode areas from coordinates to impute missing postcodes in the address register.

The model is a multi-resolution grid, from cells of about fifty metres to a single global cell. Each cell
is labelled with the most frequent postcode among its training lines, and a point takes the label of the
finest enclosing cell with a clear majority. This approximates a nearest-neighbour vote whose radius adapts
to address density, but needs only counts and equi-joins, with no pairwise comparison of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    nullif,
    posexplode,
    size,
    when,
)

from facetloom.functions import documents as doc
from facetloom.functions.text import trim
from facetloom.operators import address_register as register
from facetloom.operators.relational import (
    with_columns_once,
    first_per_key,
    latest_per_key,
)

# Cell widths in degrees. The last grid has a single cell, so every point gets a prediction.
CELL_WIDTHS = (0.0005, 0.002, 0.004, 0.008, 0.016, 0.032, 0.128, 1.0, float("inf"))

_CELL_KEY = ["grid", "x", "y"]


def get_geocoded_lines(address_lines: DataFrame) -> DataFrame:
    """Return the lines that have a ``longitude`` and ``latitude``, with a nullable ``known_postcode``."""
    point = doc.array_field(doc.member("feature", "geometry"), "coordinates")
    lines = with_columns_once(register.line_features(address_lines), point=point).where(
        size("point") == 2
    )
    return lines.select(
        "line_no",
        doc.as_number(get("point", 0)).alias("longitude"),
        doc.as_number(get("point", 1)).alias("latitude"),
        nullif(trim("postcode"), lit("")).alias("known_postcode"),
    ).dropna(subset=["longitude", "latitude"])


def fit(train_df: DataFrame) -> DataFrame:
    """Find each non-empty cell's most frequent postcode, marked doubtful if it occurs once or has no majority."""
    postcode_counts = (
        _with_grid_cells(train_df)
        .groupBy(*_CELL_KEY, col("known_postcode").alias("postcode"))
        .count()
    )
    cells = latest_per_key(
        postcode_counts, _CELL_KEY, ["count", "postcode"], F.sum("count").alias("total")
    )
    is_doubtful = (col("count") < 2) | (2 * col("count") <= col("total"))
    return cells.select(*_CELL_KEY, "postcode", is_doubtful.alias("is_doubtful"))


def predict(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_postcode`` to geocoded lines; null only if the materialized ``model`` is empty."""
    # Rank a doubtful cell behind the next two coarser ones, so they can override a mistyped postcode.
    rank = col("grid") + when(col("is_doubtful"), 2.5).otherwise(0)
    candidates = (
        _with_grid_cells(lines)
        .join(model, _CELL_KEY)
        .select("line_no", rank.alias("rank"), "postcode")
    )
    best = first_per_key(candidates, ["line_no"], ["rank"])
    return lines.join(
        best.select("line_no", col("postcode").alias("predicted_postcode")),
        "line_no",
        "left",
    )


def fill_missing_postcodes(
    address_lines: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the register's properties with blank postcodes imputed and flagged as ``is_imputed``."""
    imputations = predictions.where(col("known_postcode").isNull()).select(
        "line_no", "predicted_postcode"
    )
    lines = (
        register.line_features(address_lines)
        .drop("feature")
        .join(imputations, "line_no", "left")
    )
    predicted = col("predicted_postcode")
    return lines.withColumns(
        {
            "postcode": coalesce(predicted, "postcode"),
            "is_imputed": predicted.isNotNull(),
        }
    ).drop(predicted)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of predictions for lines with a known postcode."""
    is_correct = col("predicted_postcode").eqNullSafe(col("known_postcode"))
    return predictions.where(col("known_postcode").isNotNull()).agg(
        count("*").alias("held_out_lines"),
        avg(is_correct.cast("double")).alias("accuracy"),
    )


def _with_grid_cells(points: DataFrame) -> DataFrame:
    grids = points.select(
        "*", posexplode(lit(list(CELL_WIDTHS))).alias("grid", "width")
    )
    width = col("width")
    return grids.withColumns(
        {"x": floor(col("longitude") / width), "y": floor(col("latitude") / width)}
    )
