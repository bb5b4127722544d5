"""Column expressions for schemaless JSON documents stored as VARIANT values.

Unlike ``from_json``, a variant distinguishes a missing field (SQL null) from JSON null, and
``"true"`` or ``"41.7"`` from a boolean or a number. The ``*_member`` accessors return null unless the
field has exactly the requested type.

Serializing a variant to JSON costs several times as much as parsing it. For pass-through JSON,
``extract_fields_as_text`` and ``set_field_in_text`` therefore operate directly on the text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    concat,
    create_map,
    expr,
    from_json,
    get,
    greatest,
    length,
    lit,
    map_concat,
    map_filter,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    schema_of_variant,
    struct,
    substr,
    substring,
    timestamp_micros,
    to_json,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from facetloom.functions.text import parse_id

# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999999Z in microseconds since the Unix epoch.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999

# Maps the first three letters of a variant's Spark SQL type to its JSON type.
_JSON_TYPES = """map(
    'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null',
    'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"""

# Any JSON value casts to string, but only strings cast to binary, so the cast doubles as a type check.
_STRICT_STRING_TYPE = "binary"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_WHITESPACE = " \t\r\n"
_EXPONENT_NUMBER = r"\d\.\d+E-?\d+"
# Matches numbers whose exponent or precision may not fit in a double or a decimal.
_OVERSIZED_NUMBER = (
    r"-?(?:\d[\d.]*+[eE][+-]?\d{3,}+|\d[\d.]{16,}+[eE][+-]?\d++|\d[\d.]{37,}+)"
)
_NUMBER_MARKER = "kept-number-7f3a9c:"
_JSON_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# Nesting depth at which ``parse`` returns null.
_NESTING_DEPTH_LIMIT = 1000
_JSON_TOKEN = rf'"(?:[^"\\]++|\\.)*+"|{_EXPONENT_NUMBER}|(?s:.)'


def parse(text: Column | str) -> Column:
    """Parse a complete RFC 8259 JSON text into a variant; return null for any other input.

    Spark's parsers stop after the first value and would accept ``{} junk``. To detect trailing content,
    the text is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as
    the second element only if the text contains exactly one value.
    """
    sentinel = xxhash64(text)
    items = try_parse_json(
        concat(lit("["), text, lit(","), sentinel, lit("]"))
    ).try_cast("array<variant>")
    return get(items, when(get(items, 1).try_cast("bigint") == sentinel, 0))


def exceeds_parser_limits(text: Column) -> Column:
    """Check whether text rejected by ``parse`` exceeds parser limits rather than being malformed.

    True if it parses after emptying its strings and truncating its numbers, or if it is nested too deeply
    to validate and has equal numbers of opening and closing brackets.
    """

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["depth"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return struct(
            depth.alias("depth"), greatest(depth, acc["deepest"]).alias("deepest")
        )

    simplified_json = regexp_replace(
        regexp_replace(text, _JSON_STRING, '""'), r"(\d\d)\d++", "$1"
    )
    is_too_deep = aggregate(
        regexp_extract_all(simplified_json, lit(r"[\[\]{}]"), 0),
        struct(lit(0).alias("depth"), lit(0).alias("deepest")),
        update_depth,
        lambda acc: (acc["depth"] == 0) & (acc["deepest"] >= _NESTING_DEPTH_LIMIT),
    )
    return parse(simplified_json).isNotNull() | is_too_deep


def extract_fields_as_text(text: Column | str, names: Sequence[str]) -> Column:
    """Extract the named fields into a struct in one pass; return null unless the text is a complete JSON object.

    Strings are returned unquoted and other values as JSON text. JSON null is treated as a missing field.
    """
    return _parse_json_object(text, ", ".join(f"`{name}`: string" for name in names))


def reparse_on_overflow(extracted: Column, text: Column, name: str) -> Column:
    """Reparse a field from ``extract_fields_as_text`` if a number such as 1e400 may have overflowed to "Infinity"."""
    reparsed = rewrite_preserving_numbers(
        text, lambda marked: extract_fields_as_text(marked, [name])[name]
    )
    return when(extracted.contains('Infinity"'), reparsed).otherwise(extracted)


def parse_array_items(text: Column | str, name: str) -> Column:
    """Parse an array field of a complete JSON object into one variant per element; return null for other input.

    This makes the variant size limit apply to each element instead of the whole document.
    """
    # Schema-based parsing fails on duplicate keys if an earlier occurrence has the wrong type.
    return coalesce(
        _parse_json_object(text, f"`{name}`: array<variant>")[name],
        array_field(parse(text), name),
    )


def parse_if_json_string(value: Column) -> Column:
    """Decode one level of a JSON-encoded string; return any other value unchanged."""
    return coalesce(parse(as_string(value)), value)


def is_object(value: Column | str) -> Column:
    """Check whether the value is a JSON object without inspecting its fields; false for null."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column | str) -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null for a missing value."""
    prefix = substring(schema_of_variant(value), 1, 3)
    return when(is_object(value), "object").otherwise(
        try_element_at(expr(_JSON_TYPES), prefix)
    )


def has_type(value: Column, expected_type: str) -> Column:
    """Check whether the value's ``json_type`` is ``expected_type``, with a fast path for the most common types."""
    if expected_type in ("string", "boolean"):
        return schema_of_variant(value) == expected_type.upper()
    return json_type(value) == expected_type


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    return try_variant_get(value, "$", _STRICT_STRING_TYPE).cast("string")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other value."""
    return when(has_type(value, "number"), value.try_cast("double"))


def as_digits(value: Column) -> Column:
    """Return a JSON integer as a string, or null for any other value, such as 17.0."""
    sql_type = schema_of_variant(value)
    # An integer is parsed as a decimal only if it overflows a bigint.
    exceeds_bigint = sql_type.like("DECIMAL(%,0)") & value.try_cast("bigint").isNull()
    return when((sql_type == "BIGINT") | exceeds_bigint, value.cast("string"))


def member(document: Column | str, name: str) -> Column:
    """Return a top-level field as a variant, or null if it is missing or the document is not an object."""
    return _get_field(document, name, "variant")


def members(document: Column | str) -> Column:
    """Return an object's fields as a map from name to variant, or null for any other value."""
    return try_variant_get(document, "$", "map<string,variant>")


def extract_typed_fields(
    document: Column | str, json_types: Mapping[str, str]
) -> Column:
    """Extract the named fields into a struct in one pass; return null if the document is not an object.

    'string' fields become strings and 'array' fields become string arrays, with null for any mismatched
    value or element. Fields declared with any other type remain variants.
    """

    def build_struct_type(string_type: str) -> str:
        sql_types = {"string": string_type, "array": f"array<{string_type}>"}
        fields = (
            f"`{name}`: {sql_types.get(field_type, 'variant')}"
            for name, field_type in json_types.items()
        )
        return f"struct<{', '.join(fields)}>"

    return try_variant_get(document, "$", build_struct_type(_STRICT_STRING_TYPE)).cast(
        build_struct_type("string")
    )


def array_field(document: Column | str, name: str) -> Column:
    """Return the elements of an array field as variants."""
    return _get_field(document, name, "array<variant>")


def strings_member(document: Column | str, name: str) -> Column:
    """Return the string elements of an array field, preserving their order."""
    return array_compact(
        _get_field(document, name, f"array<{_STRICT_STRING_TYPE}>").cast(
            "array<string>"
        )
    )


def string_member(document: Column | str, name: str) -> Column:
    return _get_field(document, name, _STRICT_STRING_TYPE).cast("string")


def boolean_member(document: Column | str, name: str) -> Column:
    return when(
        has_type(member(document, name), "boolean"),
        _get_field(document, name, "boolean"),
    )


def number_member(document: Column | str, name: str) -> Column:
    return as_number(member(document, name))


def epoch_micros_field(document: Column | str, name: str) -> Column:
    """Convert an integer field from epoch microseconds to a timestamp; null outside the years 1 to 9999."""
    micros = _get_field(document, name, "bigint")
    is_integer = schema_of_variant(member(document, name)) == "BIGINT"
    return when(
        micros.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS) & is_integer,
        timestamp_micros(micros),
    )


def text_field(document: Column | str, name: str) -> Column:
    """Return a string field unquoted and any other field as JSON text; null if missing or JSON null."""
    return _get_field(document, name, "string")


def id_field(document: Column | str, name: str) -> Column:
    """Parse an id from an integer or string field; see ``parse_id``."""
    return parse_id(
        coalesce(string_member(document, name), as_digits(member(document, name)))
    )


def set_field(
    document: Column | str, name: str, value: Column, *, replacing: str | None = None
) -> Column:
    """Set a field and drop the field named by ``replacing``; return null if the document is not an object."""
    other_fields = map_filter(
        members(document), lambda key, _: ~key.isin(name, replacing or name)
    )
    return to_variant_object(
        map_concat(other_fields, create_map(lit(name), value.cast("variant")))
    )


def set_field_in_text(text: Column, name: str, value: Column) -> Column:
    """Set a field in a serialized JSON object.

    A new field is appended, preserving the original text of the existing fields.
    """
    trimmed = rtrim(text, lit(_JSON_WHITESPACE))
    prefix = rtrim(substring(trimmed, 1, length(trimmed) - 1), lit(_JSON_WHITESPACE))
    separator = when(prefix.endswith("{"), "").otherwise(",")
    field_json = to_json(struct(value.alias(name)), {"ignoreNullFields": "false"})
    appended = concat(prefix, separator, substr(field_json, lit(2)))
    # The parser keeps the last occurrence of a duplicate key, so reparsing drops the old value.
    rewritten = rewrite_preserving_numbers(
        appended, lambda marked: to_json(try_parse_json(marked))
    )
    return when(text.contains(f'"{name}"'), rewritten).otherwise(appended)


def rewrite_preserving_numbers(
    text: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply ``rewrite`` to JSON text, preserving oversized numbers verbatim.

    The parser would round very long numbers and turn 1e400 into a string, so they pass through as marked strings.
    """
    return unmark_numbers(rewrite(mark_numbers(text)))


def may_need_number_markers(text: Column) -> Column:
    """Return false only if ``mark_numbers`` is a no-op for both the text and any JSON encoded in its strings."""
    return text.rlike(_OVERSIZED_NUMBER)


def mark_numbers(text: Column) -> Column:
    """Replace JSON numbers that the parser would alter with marker-prefixed strings."""
    prefix_pattern = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_OVERSIZED_NUMBER})[\d-][\d.eE+-]*+)*+)'
    return regexp_replace(
        text, rf"{prefix_pattern}({_OVERSIZED_NUMBER})", f'$1"{_NUMBER_MARKER}$2"'
    )


def unmark_numbers(text: Column) -> Column:
    """Restore marked strings to numbers, either in JSON text or in a single unquoted value."""
    marked_pattern = f"{_NUMBER_MARKER}({_OVERSIZED_NUMBER})"
    return regexp_replace(text, rf'"{marked_pattern}"|\A{marked_pattern}\z', "$1$2")


def canonical_json(json_text: Column) -> Column:
    """Canonicalize a variant's ``to_json`` output so that equal JSON values have identical text.

    The input already has sorted keys, consistent escaping and no trailing zeros. That leaves numbers
    in scientific notation, which are expanded to plain decimals before the text is reparsed.
    """

    def expand_exponent(token: Column) -> Column:
        low_scale = token.try_cast("decimal(38,10)")
        high_scale = token.try_cast("decimal(38,37)")
        lossless = [
            when(value.cast("double") == token.try_cast("double"), value)
            for value in (low_scale, high_scale)
        ]
        decimal_text = coalesce(
            *(to_json(value.cast("variant")) for value in lossless), token
        )
        return when(token.rlike(rf"\A{_EXPONENT_NUMBER}\z"), decimal_text).otherwise(
            token
        )

    tokens = regexp_extract_all(json_text, lit(_JSON_TOKEN), 0)
    expanded = array_join(transform(tokens, expand_exponent), "")
    return (
        when(json_text.rlike(_EXPONENT_NUMBER), to_json(try_parse_json(expanded)))
        .when(json_text.rlike(r"\.0(?!\d)"), to_json(try_parse_json(json_text)))
        .otherwise(json_text)
    )


def _parse_json_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse a JSON object with a partial schema, using a sentinel to reject trailing content as in ``parse``."""
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"_seal":'), sentinel, lit("}]}"))
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields_ddl}, _seal: string>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (get(parsed["items"], 1)["_seal"] == sentinel) & parsed[
        "broken"
    ].isNull()
    return get(parsed["items"], when(is_valid, 0))


def _get_field(document: Column | str, name: str, data_type: str) -> Column:
    return try_variant_get(document, f"$['{name}']", data_type)
