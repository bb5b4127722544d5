"""Resolve a free-text ``address`` to a postcode by substring, whole-word, exact or fuzzy matching.

The address register grows with the data, so no strategy assumes that it fits on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    instr,
    isnotnull,
    left,
    lit,
    lower,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    try_element_at,
    unhex,
    when,
)

from facetloom.domain import SERVED_CITY, UNKNOWN_POSTCODE, UNKNOWN_ZIPCODE
from facetloom.functions import documents as doc
from facetloom.functions.facets import parsed_name, typed_field
from facetloom.functions.text import normalize_text, trim, word_sequence
from facetloom.operators import address_register as register
from facetloom.operators.relational import first_per_key, cache_partitioned, lookup_join
from facetloom.operators.text_joins import SubstringIndex, edit_distance_join
from facetloom.operators.views import parse_facets
from facetloom.sources.workspace import materialize

# Addresses up to this length are joined to precomputed key substrings; longer ones use a substring search.
_MAX_FRAGMENT_LENGTH = 80


def extract_profile_addresses(profiles: DataFrame) -> DataFrame:
    """Return each user's ``address``, or null if the profile has none."""
    return parse_facets(profiles, ["profile"]).select(
        "user_id", typed_field("address").alias("address")
    )


class ZipcodeEnricher:
    """Looks up postcodes by bidirectional substring matching against the address register.

    Addresses are lower-cased and stripped of commas, and only those containing ``city`` are matched.
    The longest match wins, with ties broken lexicographically. The register is indexed once, on construction.
    """

    def __init__(
        self,
        address_lines: DataFrame,
        city: str = SERVED_CITY,
        unknown: str | None = UNKNOWN_ZIPCODE,
    ):
        if not city:
            raise ValueError(
                "Enrichment by containment needs a city; match_by_words serves all cities."
            )
        self._city = city.lower()
        self._unknown = unknown
        features = register.filter_non_blank(
            register.normalized_features(address_lines), "number", "street"
        )
        keys = register.first_postcodes(features).select(
            col("address_key").alias("needle"), "postcode"
        )
        self._index = SubstringIndex(keys)
        # A key can only contain a candidate address if it also contains the city name.
        self._city_keys = self._index.needles.where(
            col("needle").contains(self._city)
        ).toDF("key", "postcode")
        self._longest_city_key = (
            self._city_keys.agg(F.max(F.length("key"))).first()[0] or 0
        )
        self._fragments = (
            materialize(_select_best_matches(self._key_fragments()))
            if self._longest_city_key
            else None
        )

    def prepare_for_batches(self) -> ZipcodeEnricher:
        """Cache a large register partitioned by join key to avoid shuffling it on every call."""
        self._index.needles = cache_partitioned(self._index.needles, "needle")
        if self._fragments is not None:
            self._fragments = cache_partitioned(self._fragments, "address_id")
        return self

    def match(self, df: DataFrame) -> DataFrame:
        """Add ``matched_key`` and ``zipcode`` based on the ``address`` column."""
        normalized = normalize_address(col("address"))
        df = df.withColumn("address_id", _digest(normalized))
        addresses = (
            df.select("address_id", normalized.alias("text"))
            .where(col("text").contains(self._city))
            .distinct()
        )
        contained_keys = self._index.find_in(addresses, "text").withColumnRenamed(
            "needle", "key"
        )
        # Keys that contain the address take precedence: they are at least as long as any key contained in it.
        df = df.withColumn("best", lit(None))
        for matches in (
            *self._hits_around(addresses),
            materialize(_select_best_matches(contained_keys)),
        ):
            df = (
                df.join(matches, "address_id", "left")
                .withColumn("best", coalesce("best", "hit"))
                .drop("hit")
            )
        result_cols = {
            "matched_key": col("best.key"),
            "zipcode": coalesce("best.postcode", lit(self._unknown)),
        }
        return df.withColumns(result_cols).drop("address_id", "best")

    def enrich(self, df: DataFrame) -> DataFrame:
        """Set ``zipcode`` in each ``profile`` that is a JSON object, preserving its other fields.

        Also adds the columns ``matched_key``, ``zipcode`` and ``old_zipcode`` (the field's previous value).
        """
        parsed_col = parsed_name("profile")
        profile_json = col("profile")
        fields = {
            "address": typed_field("address"),
            "old_zipcode": typed_field("zipcode"),
            "is_object": doc.is_object(parsed_col),
        }
        matched = self.match(
            parse_facets(df, ["profile"]).withColumns(fields).drop(parsed_col)
        )
        enriched = when(
            col("is_object"),
            doc.set_field_in_text(profile_json, "zipcode", col("zipcode")),
        ).otherwise(profile_json)
        return matched.withColumn("profile", enriched).drop("address", "is_object")

    def _hits_around(self, addresses: DataFrame) -> Iterator[DataFrame]:
        """Yield lookup tables of the best key containing each address, for short and then long addresses."""
        if self._fragments is not None:
            yield self._fragments
        if self._longest_city_key > _MAX_FRAGMENT_LENGTH:
            long_addresses = addresses.where(
                F.length("text") > _MAX_FRAGMENT_LENGTH
            ).withColumnRenamed("text", "needle")
            long_keys = self._city_keys.where(
                F.length("key") > _MAX_FRAGMENT_LENGTH
            ).withColumn("text", col("key"))
            yield materialize(
                _select_best_matches(
                    SubstringIndex(long_addresses).find_in(long_keys, "text")
                )
            )

    def _key_fragments(self) -> DataFrame:
        """Generate hashes of all key substrings up to ``_MAX_FRAGMENT_LENGTH`` that contain the city name."""
        fragment = col("stretch")
        length = col("length")
        min_length = instr(fragment, self._city) + len(self._city) - 1
        return (
            self._city_keys.withColumn(
                "start", explode(sequence(lit(1), F.length("key")))
            )
            .withColumn("stretch", substring("key", col("start"), _MAX_FRAGMENT_LENGTH))
            .where(fragment.contains(self._city))
            .withColumn("length", explode(sequence(min_length, F.length(fragment))))
            .select(
                _digest(left(fragment, length)).alias("address_id"), "key", "postcode"
            )
        )


def normalize_address(address: Column) -> Column:
    """Lower-case an address and remove its commas for substring matching."""
    return replace(lower(address), lit(","))


def match_by_words(df: DataFrame, address_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``zipcode`` from the register line whose 'number street' and city appear in the address.

    Matches whole words only, in any city. The line with the most words wins, then the lowest ``line_no``.
    """

    def pad_with_spaces(text: Column) -> Column:
        # Padding both sides makes a substring match respect word boundaries.
        return concat(lit(" "), text, lit(" "))

    features = register.line_features(address_lines).select(
        "line_no",
        *(word_sequence(name).alias(name) for name in ("number", "street", "city")),
        trim("postcode").alias("zipcode"),
    )
    lines = register.filter_non_blank(
        features, "number", "street", "city", "zipcode"
    ).select(
        pad_with_spaces(concat_ws(" ", "number", "street")).alias("house"),
        pad_with_spaces(col("city")).alias("city"),
        "line_no",
        "zipcode",
    )
    lines = materialize(first_per_key(lines, ["house", "city"], ["line_no"]))
    search_terms = lines.unpivot([], ["house", "city"], "part", "needle").distinct()

    address_words = pad_with_spaces(word_sequence("address"))
    df = df.withColumn("address_id", _digest(address_words))
    addresses = df.select("address_id", address_words.alias("text")).distinct()
    # Build (house, city) pairs per address to avoid join fan-out on street names shared by many cities.
    candidates = (
        SubstringIndex(search_terms)
        .find_in(addresses, "text")
        .groupBy("address_id")
        .agg(
            *(
                collect_set(when(col("part") == part, col("needle"))).alias(part)
                for part in ("house", "city")
            )
        )
        .withColumn("house", explode("house"))
        .withColumn("city", explode("city"))
    )
    matches = candidates.join(lines, ["house", "city"]).withColumn(
        "shortness", -size(split("house", " "))
    )
    best_matches = first_per_key(
        matches, ["address_id"], ["shortness", "line_no"]
    ).select("address_id", "line_no", "zipcode")
    return lookup_join(df, best_matches, "address_id").drop("address_id")


def match_exact(df: DataFrame, collection_features: DataFrame) -> DataFrame:
    """Add the ``lookup_key`` and exactly matched ``postcode`` of each 'street, ..., city, region' address."""
    keyed = df.withColumn("lookup_key", _build_raw_lookup_key())
    return lookup_join(
        keyed, _build_postcode_lookup(collection_features), "lookup_key"
    ).fillna({"postcode": UNKNOWN_POSTCODE})


def match_exact_with_fallback(
    df: DataFrame, collection_features: DataFrame
) -> DataFrame:
    """Look up ``postcode`` by raw address, falling back to ``lookup_key``; ``found_as`` records which matched."""
    postcode_lookup = materialize(_build_postcode_lookup(collection_features))
    joined = (
        df.withColumn("written_key", _build_raw_lookup_key())
        .join(postcode_lookup.toDF("written_key", "written"), "written_key", "left")
        .join(postcode_lookup.toDF("lookup_key", "standardised"), "lookup_key", "left")
    )
    postcode_cols = ("written", "standardised")
    return joined.select(
        *df.columns,
        coalesce(*postcode_cols, lit(UNKNOWN_POSTCODE)).alias("postcode"),
        coalesce(*(when(isnotnull(name), name) for name in postcode_cols)).alias(
            "found_as"
        ),
    )


def match_fuzzy(
    df: DataFrame, address_lines: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each address to the closest street by edit distance, within the same house number and city.

    Adds ``line_no``, ``distance`` and ``zipcode``. Rows not in 'number street, ..., city, region' format are
    dropped. Street names are compared once per city rather than once per user and register line.
    """
    address_parts = split("address", ",")
    street_address = lower(_get_address_part(address_parts, 1))
    key_cols = {
        "number": substring_index(street_address, " ", 1),
        "typed": trim(substr(street_address, instr(street_address, " "))),
        "city": normalize_text(_get_address_part(address_parts, -2)),
    }
    df = materialize(
        df.where((size(address_parts) >= 3) & street_address.contains(" ")).withColumns(
            key_cols
        )
    )

    lines = register.filter_non_blank(
        register.normalized_features(address_lines), "street", "postcode"
    ).select(
        "city",
        "number",
        col("street").alias("known"),
        "line_no",
        col("postcode").alias("zipcode"),
    )
    lines = materialize(first_per_key(lines, ["city", "number", "known"], ["line_no"]))

    similar_streets = edit_distance_join(df, lines, ["city"], max_distance)
    candidates = lookup_join(
        df.select(*key_cols).distinct(), similar_streets, ["city", "typed"], "inner"
    )
    matches = candidates.join(lines, ["city", "number", "known"]).drop("known")
    best_matches = first_per_key(matches, list(key_cols), ["distance", "line_no"])
    return lookup_join(df, best_matches, list(key_cols)).drop(*key_cols)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select each address's longest key and its postcode as ``hit``, breaking ties lexicographically."""
    best_match = F.min(struct((-F.length("key")).alias("shortness"), "key", "postcode"))
    return matches.groupBy("address_id").agg(best_match.alias("hit"))


def _build_raw_lookup_key() -> Column:
    address_parts = split("address", ",")
    region = substring_index(_get_address_part(address_parts, -1), " ", 1)
    return when(
        size(address_parts) >= 3,
        register.exact_key(
            _get_address_part(address_parts, 1),
            _get_address_part(address_parts, -2),
            region,
        ),
    )


def _build_postcode_lookup(collection_features: DataFrame) -> DataFrame:
    postcodes = register.last_postcodes(collection_features).where("has_postcode")
    return postcodes.select(col("address_key").alias("lookup_key"), "postcode")


def _get_address_part(address_parts: Column, index: int) -> Column:
    return trim(try_element_at(address_parts, lit(index)))


def _digest(text: Column) -> Column:
    """Hash text to a fixed-size join key, so that a long address is not copied into every candidate row."""
    return unhex(sha2(text, 256))
