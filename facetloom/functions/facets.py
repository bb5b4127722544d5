"""Facet-specific column expressions: typed fields, consent checks, record keys and merged events."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from facetloom.domain import FACETS, FIELDS_BY_NAME
from facetloom.functions import documents as doc
from facetloom.functions.text import parse_date, parse_id, parse_instant

# Record key fields that may hold the user id. Legacy producers use "id".
KEY_FIELDS = ("user_id", "id")

_READERS = {
    "string": doc.string_member,
    "boolean": doc.boolean_member,
    "number": doc.number_member,
    "array": doc.strings_member,
}
_CONVERSIONS = {"date": parse_date, "date-time": parse_instant}


def parsed_name(facet: str) -> str:
    """Return the name of the column that holds a facet's parsed document alongside its raw JSON."""
    return f"{facet}_document"


def typed_field(name: str, document: Column | str | None = None) -> Column:
    """Extract a schema field as its Spark type; return null if it is missing, JSON null or of the wrong type.

    ``document`` defaults to the parsed column of the field's facet.
    """
    facet, spec = FIELDS_BY_NAME[name]
    value = _READERS[spec.json_type](
        parsed_name(facet) if document is None else document, name
    )
    return _CONVERSIONS[spec.format](value) if spec.format in _CONVERSIONS else value


def typed_columns(*names: str) -> list[Column]:
    """Return schema fields as typed columns, each aliased to its field name."""
    return [typed_field(name).alias(name) for name in names]


def has_consent(privacy: Column | str | None = None) -> Column:
    """Check whether both the GDPR and marketing consent flags are boolean true; never null."""
    return (
        typed_field("gdpr_consent", privacy) & typed_field("marketing_consent", privacy)
    ).eqNullSafe(True)


def has_refused_consent(privacy: Column | str | None = None) -> Column:
    """Check whether either consent flag is boolean false; never null."""
    return (
        typed_field("gdpr_consent", privacy) & typed_field("marketing_consent", privacy)
    ).eqNullSafe(False)


def display_name() -> Column:
    """Return ``full_name``, falling back to ``name``, since producers may use either field."""
    return coalesce(typed_field("full_name"), typed_field("name"))


def facet_list(predicate: Callable[[str], Column]) -> Column:
    """Return the facets that match ``predicate`` as a comma-separated string in alphabetical order."""
    return concat_ws(",", *(when(predicate(facet), facet) for facet in sorted(FACETS)))


def record_key(user_id: Column) -> Column:
    """Build the JSON key used to publish a user's records."""
    return concat(lit('{"user_id":'), user_id.cast("string"), lit("}"))


def parse_key_user_id(key: Column, *, signed: bool = False) -> Column:
    """Extract the user id from a JSON record key."""
    fields = doc.extract_fields_as_text(key, KEY_FIELDS)
    return coalesce(*(parse_id(fields[name], signed=signed) for name in KEY_FIELDS))


def merged_event() -> Column:
    """Build a JSON event from ``user_id`` plus the ``updated_at`` and facet columns, which hold JSON text or null."""
    parts = [
        concat(lit(f'"{name}":'), col(name).cast("string"))
        for name in ("user_id", "updated_at", *FACETS)
    ]
    return concat(lit("{"), concat_ws(",", *parts), lit("}"))
