"""Schema validation for facet documents using column expressions, with no shuffles or Python UDFs.

A violation identifies a ``member`` and the ``rule`` it fails: 'required', 'type', 'format', 'enum',
'range', 'item_type' or 'item_enum'. A member of the wrong type is not checked against further rules, and
a non-object document yields a single 'type' violation for the member '$'.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_remove,
    col,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from facetloom.domain import FACET_SCHEMAS, FACETS, FieldSpec
from facetloom.functions import documents as doc
from facetloom.functions.facets import parsed_name
from facetloom.functions.text import is_email, parse_date, parse_instant
from facetloom.operators import changelog
from facetloom.operators.relational import with_columns_once
from facetloom.operators.views import parse_facets

VIOLATIONS_TYPE = "array<struct<member: string, rule: string, excused: boolean>>"

_FORMAT_VIOLATION_CHECKS = {
    "date": lambda text: parse_date(text).isNull(),
    "date-time": lambda text: parse_instant(text).isNull(),
    "email": lambda text: ~is_email(text),
}

# Members that may be missing in lenient mode: the record key already carries the ID, and producers
# send either ``full_name`` or ``name``.
_LENIENT_EXEMPTIONS = {
    "id": lambda document: lit(True),
    "full_name": lambda document: doc.string_member(document, "name").isNotNull(),
}


def with_violations(
    df: DataFrame, **checks: tuple[Sequence[FieldSpec], Column]
) -> DataFrame:
    """Add a violations column for each (schema, parsed document) pair; empty for a valid document."""
    df = with_columns_once(
        df,
        **{name: _extract_declared_members(*check) for name, check in checks.items()},
    )
    # Applying all checks in one projection would generate a method too large for the JVM to compile.
    for name, check in checks.items():
        df = with_columns_once(df, **{name: _find_violations(*check, col(name))})
    return df


def count_unexcused_violations(violations: Column) -> Column:
    """Count the violations that are not exempt in lenient mode."""
    return size(array_remove(violations["excused"], True))


def validate_table(
    table: DataFrame,
    facet: str,
    schema: Sequence[FieldSpec] | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add ``violations`` and ``is_valid`` for ``schema`` (default: the facet's). ``strict`` disables exemptions."""
    check = (schema or FACET_SCHEMAS[facet], col(parsed_name(facet)))
    validated = with_violations(parse_facets(table, [facet]), violations=check)
    violation_count = (
        size("violations") if strict else count_unexcused_violations(col("violations"))
    )
    return validated.withColumn("is_valid", violation_count == 0).drop(
        parsed_name(facet)
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add ``facet``, ``violations`` and ``is_valid`` to facet records. Tombstones are valid."""
    records = changelog.with_document(
        changelog.with_row(changelog.facet_records(changes))
    )
    checks = {
        facet: (FACET_SCHEMAS[facet], when(col("facet") == facet, col("document")))
        for facet in FACETS
    }
    violations = when(changelog.is_tombstone(), _empty_violations()).when(
        ~col("is_readable"), _make_violation("$", "unreadable")
    )
    for facet in FACETS:
        violations = violations.when(col("facet") == facet, col(facet))
    validated = with_violations(records, **checks).select(
        *changes.columns, "facet", violations.alias("violations")
    )
    return validated.withColumn(
        "is_valid", count_unexcused_violations(col("violations")) == 0
    )


def _extract_declared_members(schema: Sequence[FieldSpec], document: Column) -> Column:
    return doc.extract_typed_fields(
        document, {spec.name: spec.json_type for spec in schema}
    )


def _find_violations(
    schema: Sequence[FieldSpec], document: Column, members: Column
) -> Column:
    violations = concat(
        *(
            _find_member_violations(spec, document, members[spec.name])
            for spec in schema
        )
    )
    return when(members.isNull(), _make_violation("$", "type")).otherwise(violations)


def _find_member_violations(spec: FieldSpec, document: Column, value: Column) -> Column:
    """Validate a ``value`` from ``extract_typed_fields``, rereading ``document`` only if the type check fails."""
    has_expected_type = (
        value.isNotNull()
        if spec.json_type in ("string", "array")
        else doc.has_type(value, spec.json_type)
    )
    value_violations = [
        when(is_violated, _make_violation(spec.name, rule)).otherwise(
            _empty_violations()
        )
        for rule, is_violated in _iter_value_rules(spec, value)
    ]
    excused = (
        _LENIENT_EXEMPTIONS[spec.name](document)
        if spec.name in _LENIENT_EXEMPTIONS
        else None
    )
    required_violation = (
        _make_violation(spec.name, "required", excused)
        if spec.required
        else _empty_violations()
    )
    return (
        when(
            has_expected_type,
            concat(*value_violations) if value_violations else _empty_violations(),
        )
        .when(doc.member(document, spec.name).isNull(), required_violation)
        .otherwise(
            _make_violation(spec.name, "type")
            if spec.type_checked
            else _empty_violations()
        )
    )


def _iter_value_rules(spec: FieldSpec, value: Column) -> Iterator[tuple[str, Column]]:
    """Yield (rule name, violation condition) pairs for a value of the expected type."""
    if spec.json_type == "array":
        # Non-string items were parsed as null, and nulls sort first.
        yield "item_type", (size(value) > 0) & get(sort_array(value), 0).isNull()
        if spec.allowed:
            yield "item_enum", array_max(
                array_except(value, lit(list(spec.allowed)))
            ).isNotNull()
    elif spec.allowed:
        yield "enum", ~value.isin(*spec.allowed)
    if spec.format:
        yield "format", _FORMAT_VIOLATION_CHECKS[spec.format](value)
    if spec.bounds:
        yield "range", ~value.try_cast("double").between(*spec.bounds)


def _make_violation(member: str, rule: str, excused: Column | None = None) -> Column:
    excused = lit(False) if excused is None else excused
    return array(
        struct(
            lit(member).alias("member"),
            lit(rule).alias("rule"),
            excused.alias("excused"),
        )
    )


def _empty_violations() -> Column:
    return array().cast(VIOLATIONS_TYPE)
