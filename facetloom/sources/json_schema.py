"""Read a facet's schema from the JSON Schema file published by its producer."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from facetloom.domain import FieldSpec

# Supported validation keywords, by field type.
_SUPPORTED_KEYWORDS = {
    "string": {"enum", "format"},
    "number": {"minimum", "maximum"},
    "array": {"items"},
    "boolean": set(),
    "object": set(),
}
_SUPPORTED_FORMATS = (None, "date", "date-time", "email")
_ANNOTATIONS = {
    "$id",
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
}


def read_json_schema(spark: SparkSession, path: str) -> tuple[FieldSpec, ...]:
    """Read field specs from a JSON Schema file on any Hadoop file system."""
    return parse_schema_members(
        json.loads(spark.read.text(path, wholetext=True).first().value)
    )


def parse_schema_members(schema: Mapping[str, Any]) -> tuple[FieldSpec, ...]:
    """Parse a flat object schema into field specs. Unsupported rules raise an error instead of being ignored."""
    _reject_unsupported_keywords(schema, {"properties", "required"}, "the document")
    properties = schema.get("properties", {})
    required = schema.get("required", [])
    field_names = dict.fromkeys([*properties, *required])
    if not field_names:
        raise ValueError("The schema describes no member.")
    return tuple(
        _parse_member(name, properties.get(name, {}), name in required)
        for name in field_names
    )


def _parse_member(name: str, rules: Mapping[str, Any], required: bool) -> FieldSpec:
    json_type = rules.get("type")
    if json_type is None:
        _reject_unsupported_keywords(rules, set(), name)
        return FieldSpec(name, required=required, type_checked=False)
    if (
        json_type not in list(_SUPPORTED_KEYWORDS)
        or rules.get("format") not in _SUPPORTED_FORMATS
    ):
        raise ValueError(f"The type or format of {name} cannot be checked.")
    _reject_unsupported_keywords(rules, _SUPPORTED_KEYWORDS[json_type], name)
    allowed_values = rules.get("enum", ())
    bounds = None
    if json_type == "array":
        item_rules = rules.get("items", {})
        if item_rules.get("type") != "string":
            raise ValueError(
                f"Only lists of strings can be checked, and {name} is none."
            )
        _reject_unsupported_keywords(item_rules, {"enum"}, f"the items of {name}")
        allowed_values = item_rules.get("enum", ())
    if "minimum" in rules or "maximum" in rules:
        bounds = (rules.get("minimum", -math.inf), rules.get("maximum", math.inf))
    return FieldSpec(
        name, json_type, required, rules.get("format"), tuple(allowed_values), bounds
    )


def _reject_unsupported_keywords(
    rules: Mapping[str, Any], supported: set[str], context: str
) -> None:
    if unsupported := set(rules) - supported - _ANNOTATIONS - {"type"}:
        raise ValueError(
            f"These rules for {context} cannot be checked: {', '.join(sorted(unsupported))}"
        )
