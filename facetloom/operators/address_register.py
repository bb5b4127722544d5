"""Build lookup tables from the address register's GeoJSON features.

A feature is valid if it is a JSON object whose ``properties`` field is an object. String and integer
properties are read as text; any other value is read as ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    posexplode_outer,
    try_variant_get,
    when,
)

from facetloom.functions import documents as doc
from facetloom.functions.text import normalize_text, trim
from facetloom.operators.relational import (
    with_columns_once,
    first_per_key,
    latest_per_key,
)
from facetloom.sources.workspace import materialize

PROPERTIES = ("number", "street", "unit", "city", "region", "postcode")

# Registers store some properties as numbers, so each is declared as a variant and type-checked on read.
PROPERTIES_SCHEMA = f"struct<{', '.join(f'{name}: variant' for name in PROPERTIES)}>"
FEATURE_SCHEMA = f"struct<properties: {PROPERTIES_SCHEMA}>"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``feature`` and ``properties``, adding a ``reason`` for invalid lines."""
    properties = try_variant_get("feature", "$", FEATURE_SCHEMA)["properties"]
    parsed = with_columns_once(
        lines.withColumn("feature", doc.parse("line_text")),
        feature=col("feature"),
        properties=properties,
    )
    reason = (
        when(col("feature").isNull(), "not_json")
        .when(~doc.is_object("feature"), "not_object")
        .when(col("properties").isNull(), "no_properties")
    )
    return parsed.withColumn("reason", reason)


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines and the ``reason`` each was skipped."""
    return (
        parse_lines(lines)
        .where(col("properties").isNull())
        .select("line_no", "line_text", "reason")
    )


def line_features(lines: DataFrame) -> DataFrame:
    """Return the valid lines with their raw property values and the parsed ``feature``."""
    features = parse_lines(lines).where(col("properties").isNotNull())
    return features.select("line_no", *_property_columns(), "feature")


def normalized_features(lines: DataFrame) -> DataFrame:
    """Trim and lowercase the valid lines (postcodes are only trimmed), and add ``address_key``."""
    normalized = line_features(lines).select(
        "line_no",
        *(normalize_text(name).alias(name) for name in ("number", "street", "city")),
        trim("postcode").alias("postcode"),
    )
    return normalized.withColumn("address_key", concat_ws(" ", "number", "street"))


def filter_non_blank(features: DataFrame, *col_names: str) -> DataFrame:
    """Keep the normalized features in which none of the given columns is blank."""
    return features.where(least(lit(1), *(length(name) for name in col_names)) > 0)


def first_postcodes(features: DataFrame) -> DataFrame:
    """Return the postcode from the first line for each address."""
    lines = features.select("address_key", "postcode", "line_no")
    return first_per_key(
        lines, ["address_key"], ["line_no"], count("*").alias("line_count")
    )


def street_postcodes(features: DataFrame, city: str) -> DataFrame:
    """Return the first postcode for each street in ``city``. A street with multiple postcodes is ambiguous."""
    in_city = filter_non_blank(features, "street", "postcode").where(
        col("city") == normalize_text(lit(city))
    )
    return in_city.groupBy("street").agg(
        min_by("postcode", "line_no").alias("postcode"),
        count("*").alias("line_count"),
        count_distinct("postcode").alias("postcode_count"),
    )


def postcode_conflicts(features: DataFrame) -> DataFrame:
    """Return addresses with conflicting postcodes, and the postcodes that first-wins and last-wins would load."""
    postcode_stats = (
        filter_non_blank(features, "number", "street", "postcode")
        .groupBy("address_key", "postcode", "city")
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
        )
    )
    return (
        postcode_stats.groupBy("address_key")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("postcode").alias("postcode_count"),
            count_distinct(nullif("city", lit(""))).alias("city_count"),
            min_by("postcode", "first").alias("first_postcode"),
            max_by("postcode", "last").alias("last_postcode"),
        )
        .where(col("postcode_count") > 1)
    )


def collection_features(collections: DataFrame) -> DataFrame:
    """Parse FeatureCollection files once and materialize one row per valid feature.

    A file without a ``features`` array yields a single row with a ``reason``. ``has_postcode`` distinguishes an
    empty postcode from one that is missing or cannot be read as text. Each file is split by a single task, but
    its features are rebalanced across partitions before their properties are extracted.
    """
    text = col("file_text")
    feature_array = col("listed")
    reason = (
        when(feature_array.isNotNull(), None)
        .when(doc.extract_fields_as_text(text, ["type"]).isNotNull(), "no_features")
        .when(doc.parse(text).isNotNull(), "not_object")
        .otherwise("not_json")
    )
    parsed = with_columns_once(
        collections, listed=doc.parse_array_items(text, "features")
    ).withColumn("reason", reason)
    exploded = parsed.select(
        "file_no", "reason", posexplode_outer(feature_array).alias("index", "feature")
    ).hint("rebalance")
    features = (
        with_columns_once(
            exploded,
            properties=try_variant_get("feature", "$", FEATURE_SCHEMA)["properties"],
        )
        .where(col("properties").isNotNull() | col("reason").isNotNull())
        .select("*", *_property_columns())
    )
    return materialize(
        features.select(
            exact_key(
                concat_ws(" ", "number", "street"), col("city"), col("region")
            ).alias("address_key"),
            "postcode",
            _property("postcode").isNotNull().alias("has_postcode"),
            "file_no",
            (col("index") + 1).alias("feature_position"),
            "reason",
        )
    )


def unreadable_collections(features: DataFrame) -> DataFrame:
    """Return the files in ``collection_features`` output that have no ``features`` array, with the ``reason``."""
    return features.where(col("reason").isNotNull()).select("file_no", "reason")


def last_postcodes(features: DataFrame) -> DataFrame:
    """Deduplicate ``collection_features`` output, keeping the last feature per street address, city and region."""
    valid_features = features.where(col("reason").isNull()).drop("reason")
    order_cols = ["file_no", "feature_position"]
    return latest_per_key(
        valid_features, ["address_key"], order_cols, count("*").alias("feature_count")
    )


def exact_key(street_address: Column, city: Column, region: Column) -> Column:
    """Build the exact-match lookup key, which is null if any component is null."""
    return lower(concat(street_address, lit(","), city, lit(","), region))


def _property(name: str) -> Column:
    value = col("properties")[name]
    return coalesce(doc.as_string(value), doc.as_digits(value))


def _property_columns() -> list[Column]:
    return [coalesce(_property(name), lit("")).alias(name) for name in PROPERTIES]
