"""Views over the four source tables, which hold one row per user and facet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from facetloom.domain import FACETS
from facetloom.functions import documents as doc
from facetloom.functions.facets import display_name, parsed_name, typed_columns
from facetloom.operators.relational import with_columns_once, union_all


def parse_facets(df: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Parse JSON facet columns so that ``typed_field`` can read their fields."""
    return with_columns_once(
        df, **{parsed_name(facet): doc.parse(facet) for facet in facets}
    )


def build_full_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join profiles to the other facet tables; users without a profile are excluded."""
    view = tables["profile"].select("user_id", "profile")
    for facet, table in tables.items():
        if facet != "profile":
            view = view.join(table.select("user_id", facet), "user_id", "left")
    return view


def build_typed_view(full_view: DataFrame) -> DataFrame:
    """Flatten each row of the full view into typed columns."""
    return parse_facets(full_view).select(
        "user_id",
        display_name().alias("display_name"),
        *typed_columns("email", "dob", "phone", "address"),
        *typed_columns(
            "language", "timezone", "notification_channels", "notification_time"
        ),
        *typed_columns("gdpr_consent", "marketing_consent", "consent_timestamp"),
        *typed_columns("kyc_status", "aml_score", "last_checked"),
    )


def compute_facet_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the users with each combination of facets."""
    user_facets = union_all(
        table.select("user_id", "updated_at", lit(facet).alias("facet"))
        for facet, table in tables.items()
    )
    flags = {f"has_{facet}": bool_or(col("facet") == facet) for facet in tables}
    users = user_facets.groupBy("user_id").agg(
        *(flag.alias(name) for name, flag in flags.items()),
        F.max("updated_at").alias("updated_at"),
    )
    coverage = users.groupBy(*flags).agg(
        count("*").alias("users"), F.max("updated_at").alias("last_updated_at")
    )
    # An unpartitioned window is safe here: there is one row per facet combination, fifteen at most.
    user_share = col("users") / F.sum("users").over(Window.partitionBy())
    return coverage.select(
        *flags, "users", user_share.alias("user_share"), "last_updated_at"
    )
