"""Parse free-text addresses into components and standardise them against the address register.

Parsing does not rely on commas. The care-of line, unit, postcode and house number are matched by regex.
The register's city and region names then determine where the street ends, and its street names are used to
correct abbreviations and typos. ``matched`` is the match level: 'house', 'street', 'city' or 'nothing'.
Unmatched components keep the user's spelling, in title case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    get,
    greatest,
    initcap,
    isnull,
    least,
    left,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
)

from facetloom.functions.text import trim, word_sequence
from facetloom.operators import address_register as register
from facetloom.operators.relational import first_per_key, latest_per_key, lookup_join
from facetloom.operators.text_joins import edit_distance_join
from facetloom.sources.workspace import materialize

# Common postal abbreviations of street types.
STREET_TYPES = {
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "cir": "circle",
    "ct": "court",
    "dr": "drive",
    "expy": "expressway",
    "hwy": "highway",
    "ln": "lane",
    "pkwy": "parkway",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "ter": "terrace",
}

_CARE_OF = r"(?i)\A\s*(?:c/o|attn)\b[^,]*,"
_UNIT = (
    r"(?i)(?:\b(?:apt|apartment|unit|suite|ste)\b\.?\s*#?|#)\s*(\d[\w-]*|[a-z]\d*)\b"
)
_POSTCODE = r"(?<=[\s,])\d{5}(?:-\d{4})?\s*\z"
_HOUSE_NUMBER = r"\A\d\S*"


def standardise(
    addresses: DataFrame, address_lines: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Parse ``address`` into components and add the exact-match lookup key. ``user_id`` must be unique."""
    lines = materialize(_prepare_register_lines(address_lines))
    with_city = materialize(
        _match_city_and_region(materialize(_parse_by_pattern(addresses)), lines)
    )
    with_street = with_city.join(
        _fuzzy_match_streets(with_city, lines, max_edits), "user_id", "left"
    )

    def resolve_component(register_col: str, fallback: Column) -> Column:
        return coalesce(register_col, nullif(fallback, lit("")))

    match_level = (
        when(col("register_number").isNotNull(), "house")
        .when(col("register_street").isNotNull(), "street")
        .when(col("city_key").isNotNull(), "city")
        .otherwise("nothing")
    )
    components = with_street.select(
        "user_id",
        "address",
        resolve_component("register_number", upper("number_key")).alias("number"),
        resolve_component("register_street", initcap("typed")).alias("street"),
        nullif(upper("unit"), lit("")).alias("unit"),
        resolve_component("register_city", initcap("written_city")).alias("city"),
        resolve_component("register_region", upper("written_region")).alias("region"),
        match_level.alias("matched"),
    )
    street_address = concat("number", lit(" "), "street")
    return components.withColumn(
        "lookup_key", register.exact_key(street_address, col("city"), col("region"))
    )


def street_key(words: Column) -> Column:
    """Expand the street type abbreviation in a normalised street name, so 'elm st.' matches 'elm street'."""
    suffix = substring_index(words, " ", -1)
    street_type_map = create_map(
        *(lit(word) for entry in STREET_TYPES.items() for word in entry)
    )
    expanded = try_element_at(street_type_map, replace(suffix, lit(".")))
    return coalesce(
        concat(left(words, length(words) - length(suffix)), expanded), words
    )


def _prepare_register_lines(address_lines: DataFrame) -> DataFrame:
    return register.line_features(address_lines).select(
        "line_no",
        *(
            trim(field).alias(f"register_{field}")
            for field in ("number", "street", "city", "region")
        ),
        *(
            word_sequence(field).alias(f"{field}_key")
            for field in ("number", "city", "region")
        ),
        street_key(word_sequence("street")).alias("known"),
    )


def _parse_by_pattern(addresses: DataFrame) -> DataFrame:
    """Split off the components identifiable by regex, leaving the street, city and region in ``rest``."""
    without_care_of = regexp_replace("address", _CARE_OF, "")
    cleaned = regexp_replace(regexp_replace(without_care_of, _UNIT, ""), _POSTCODE, "")
    segments = array_remove(transform(split(cleaned, ","), word_sequence), "")
    parsed = addresses.select(
        "user_id",
        "address",
        regexp_extract(without_care_of, _UNIT, 1).alias("unit"),
        segments.alias("pieces"),
    )

    def strip_house_number(words: Column) -> Column:
        return F.trim(regexp_replace(words, _HOUSE_NUMBER, ""))

    words = array_join("pieces", " ")
    return parsed.withColumns(
        {
            "number_key": regexp_extract(words, _HOUSE_NUMBER, 0),
            "rest": strip_house_number(words),
            "written_street": strip_house_number(get("pieces", 0)),
            "written_city": get("pieces", greatest(array_size("pieces") - 2, lit(1))),
            "written_region": get("pieces", greatest(array_size("pieces") - 1, lit(2))),
        }
    ).drop("pieces")


def _match_city_and_region(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Find the longest suffix of ``rest`` that matches a city, with or without its region."""
    place_names = array("city_key", concat_ws(" ", "city_key", "region_key"))
    places = register.filter_non_blank(lines, "city_key", "region_key").withColumn(
        "place", explode(place_names)
    )
    places = materialize(
        _most_common_spelling(
            places, ["place"], ["city_key", "register_city", "register_region"]
        )
    )
    max_words = places.agg(F.max(size(split("place", " ")))).first()[0] or 1

    word_counts = sequence(
        lit(1), least(lit(max_words), regexp_count("rest", lit(" ")) + 1)
    )
    suffixes = transform(
        word_counts,
        lambda n: call_function("substring_index", col("rest"), lit(" "), -n),
    )
    matches = parsed.select("user_id", explode(suffixes).alias("place")).join(
        places.drop("lines"), "place"
    )
    longest = latest_per_key(
        matches.withColumn("place_length", length("place")),
        ["user_id"],
        ["place_length"],
    )
    street_text = F.trim(left("rest", length("rest") - col("place_length")))
    with_city = parsed.join(longest, "user_id", "left").withColumn(
        "typed", coalesce(street_text, "written_street")
    )
    return with_city.withColumn("typed", street_key(col("typed")))


def _fuzzy_match_streets(
    addresses: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Fuzzy-match streets within each city, preferring one with the house number, then the lowest edit distance."""
    eligible = addresses.where(
        col("city_key").isNotNull() & (length("typed") > max_edits)
    )
    eligible = eligible.select("user_id", "city_key", "number_key", "typed")
    lines = register.filter_non_blank(lines, "city_key", "known")
    streets = materialize(
        _most_common_spelling(lines, ["city_key", "known"], ["register_street"])
    )
    fuzzy_matches = edit_distance_join(eligible, streets, ["city_key"], max_edits).join(
        streets, ["city_key", "known"]
    )

    house_keys = ["city_key", "known", "number_key"]
    houses = register.filter_non_blank(lines, "number_key").select(
        *house_keys,
        "line_no",
        "register_number",
        col("register_street").alias("house_street"),
    )
    street_candidates = lookup_join(
        eligible, fuzzy_matches, ["city_key", "typed"], "inner"
    )
    candidates = lookup_join(
        street_candidates, first_per_key(houses, house_keys, ["line_no"]), house_keys
    ).select(
        "user_id",
        "register_number",
        coalesce("house_street", "register_street").alias("register_street"),
        struct(isnull("line_no"), "distance", -col("lines"), "known").alias("rank"),
    )
    return first_per_key(candidates, ["user_id"], ["rank"]).drop("rank")


def _most_common_spelling(
    lines: DataFrame, key_cols: list[str], spelling_cols: list[str]
) -> DataFrame:
    """Return the most frequent spelling in ``lines`` for each key."""
    counts = lines.groupBy(*key_cols, *spelling_cols).agg(count("*").alias("lines"))
    return latest_per_key(counts, key_cols, ["lines", *spelling_cols])
