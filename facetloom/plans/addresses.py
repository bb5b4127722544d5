"""Jobs that load the address register and enrich users and register lines with postcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from facetloom.domain import SERVED_CITY
from facetloom.functions import documents as doc
from facetloom.operators import address_parsing, postcode_areas, zipcodes
from facetloom.operators import address_register as register
from facetloom.operators.zipcodes import ZipcodeEnricher
from facetloom.sources.inputs import read_for_parsing
from facetloom.sources.workspace import Workspace, run_concurrently, materialize
from facetloom.streaming.event_tables import LatestTable

# Every fifth line with a postcode is held out of training to evaluate the model.
_HOLDOUT_MODULUS = 5


def address_register_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the line-delimited address file into a postcode table, keeping the first line per address."""
    workspace = Workspace(spark, output)
    lines = _read_address_lines(spark, data_dir)
    postcodes, _ = run_concurrently(
        spark,
        lambda: workspace.save(
            "address_register",
            register.first_postcodes(register.normalized_features(lines)),
        ),
        lambda: workspace.save("skipped_address_lines", register.skipped_lines(lines)),
    )
    return postcodes


def address_collection_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load GeoJSON feature collections into a postcode table, keeping the last feature per address."""
    workspace = Workspace(spark, output)
    postcodes = register.last_postcodes(_read_collection_features(workspace, data_dir))
    return workspace.save("address_lookup", postcodes).drop("has_postcode")


def city_street_postcodes(
    spark: SparkSession, data_dir: str, *, city: str = SERVED_CITY
) -> DataFrame:
    """List each street in ``city`` with its first postcode and its postcode count."""
    return register.street_postcodes(
        register.normalized_features(_read_address_lines(spark, data_dir)), city
    )


def address_postcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List addresses with conflicting postcodes, where the deduplication rule determines a user's zipcode."""
    return register.postcode_conflicts(
        register.normalized_features(_read_address_lines(spark, data_dir))
    )


def zipcode_enrichment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    city: str = SERVED_CITY,
) -> DataFrame:
    """Write profiles enriched with zipcodes by bidirectional substring matching against the register."""
    enricher = ZipcodeEnricher(_read_address_lines(spark, data_dir), city)
    enriched = enricher.enrich(read_for_parsing(spark, data_dir, "user_profile")).drop(
        "old_zipcode"
    )
    return (
        Workspace(spark, output)
        .save("enriched_profiles", enriched)
        .select("user_id", "matched_key", "zipcode")
    )


def zipcode_enrichment_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up zipcodes in all cities by whole-word matching; unmatched users get null, not a placeholder."""
    lines = _read_address_lines(spark, data_dir)
    return zipcodes.match_by_words(
        _read_profile_addresses(spark, data_dir), lines
    ).select("user_id", "line_no", "zipcode")


def zipcode_fuzzy_match(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Look up zipcodes by fuzzy matching street names within the same house number and city."""
    lines = _read_address_lines(spark, data_dir)
    matched = zipcodes.match_fuzzy(
        _read_profile_addresses(spark, data_dir), lines, max_distance
    )
    return matched.select("user_id", "line_no", "distance", "zipcode")


def postcode_exact_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up each user's postcode in the GeoJSON collections by exact street, city and region."""
    features = _read_collection_features(Workspace(spark, output), data_dir)
    return zipcodes.match_exact(
        _read_profile_addresses(spark, data_dir), features
    ).select("user_id", "lookup_key", "postcode")


def zipcode_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-enrich the latest-state table from a new address file; update and return the changed zipcodes."""
    latest_table = LatestTable(Workspace(spark, output))
    enricher, _ = run_concurrently(
        spark,
        lambda: ZipcodeEnricher(_read_address_lines(spark, data_dir)),
        lambda: latest_table.load(read_for_parsing(spark, data_dir, "business_events")),
    )
    enriched = enricher.enrich(
        latest_table.read().where(doc.is_object(doc.parse("profile")))
    )
    corrections = materialize(
        enriched.where(~col("zipcode").eqNullSafe(col("old_zipcode")))
    )
    latest_table.correct(corrections)
    return corrections.select(
        "user_id", "old_zipcode", col("zipcode").alias("new_zipcode")
    )


def address_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each address into number, street, unit, city and region, standardised to the register's spelling."""
    return address_parsing.standardise(
        _read_profile_addresses(spark, data_dir), _read_address_lines(spark, data_dir)
    )


def standardised_postcode_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up postcodes by exact match on the raw address, falling back to the standardised address.

    ``found_as`` records which lookup matched: 'written', 'standardised', or null for neither.
    """
    features = _read_collection_features(Workspace(spark, output), data_dir)
    addresses = _read_profile_addresses(spark, data_dir)
    standardised = address_parsing.standardise(
        addresses, _read_address_lines(spark, data_dir)
    ).select("user_id", "address", "lookup_key")
    return zipcodes.match_exact_with_fallback(standardised, features).select(
        "user_id", "postcode", "found_as"
    )


def zipcode_rule_disagreements(
    spark: SparkSession, data_dir: str, *, city: str = SERVED_CITY
) -> DataFrame:
    """List users whose zipcode would change if enrichment used whole-word instead of substring matching.

    ``effect`` is 'gained' or 'lost' if only one of the two rules finds a zipcode, and otherwise 'changed'.
    """
    lines = _read_address_lines(spark, data_dir)
    substring_matches = ZipcodeEnricher(lines, city, unknown=None).match(
        materialize(_read_profile_addresses(spark, data_dir))
    )
    old_zipcode = nullif("by_characters", lit(""))
    new_zipcode = col("zipcode")
    effect = (
        when(old_zipcode.isNull(), "gained")
        .when(new_zipcode.isNull(), "lost")
        .otherwise("changed")
    )
    return (
        zipcodes.match_by_words(
            materialize(
                substring_matches.withColumnRenamed("zipcode", "by_characters")
            ),
            lines,
        )
        .where(~old_zipcode.eqNullSafe(new_zipcode))
        .select(
            "user_id",
            "matched_key",
            old_zipcode.alias("by_characters"),
            new_zipcode.alias("by_words"),
            effect.alias("effect"),
        )
    )


def postcode_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit postcode areas from coordinates; write the model, the imputed register and the holdout accuracy.

    Returns predictions for the lines with a missing postcode and for the holdout set.
    """
    workspace = Workspace(spark, output)
    lines = _read_address_lines(spark, data_dir)
    geocoded = materialize(postcode_areas.get_geocoded_lines(lines))
    has_postcode = col("known_postcode").isNotNull()
    is_training = has_postcode & (col("line_no") % _HOLDOUT_MODULUS != 0)
    model = workspace.save(
        "postcode_areas", postcode_areas.fit(geocoded.where(is_training))
    )
    predictions = materialize(
        postcode_areas.predict(geocoded.where(~is_training), model)
    )
    run_concurrently(
        spark,
        lambda: workspace.save(
            "imputed_register",
            postcode_areas.fill_missing_postcodes(lines, predictions),
        ),
        lambda: workspace.save(
            "imputation_accuracy", postcode_areas.accuracy(predictions)
        ),
    )
    return predictions.select(
        "line_no",
        has_postcode.alias("held_out"),
        "known_postcode",
        "predicted_postcode",
    )


def _read_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "address_lines")


def _read_profile_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return zipcodes.extract_profile_addresses(
        read_for_parsing(spark, data_dir, "user_profile")
    )


def _read_collection_features(workspace: Workspace, data_dir: str) -> DataFrame:
    """Read features from the GeoJSON collections and write a report of the unreadable files."""
    features = register.collection_features(
        read_for_parsing(workspace.spark, data_dir, "address_collections")
    )
    workspace.save(
        "unreadable_address_files", register.unreadable_collections(features)
    )
    return features
