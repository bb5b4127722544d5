"""Tests for validating documents against a custom JSON Schema file."""

from __future__ import annotations

import json

import pytest

from facetloom.plans import quality
from facetloom.sources.json_schema import parse_schema_members
from tests.support.data import assert_same_rows, write_tables


def test_schema_file_overrides_built_in_rules(spark, tmp_path):
    schema = {
        "title": "A stricter version",
        "type": "object",
        "properties": {
            "kyc_status": {"type": "string", "enum": ["verified"]},
            "aml_score": {
                "type": "number",
                "maximum": 50,
                "description": "Lower is better",
            },
            "papers": {"type": "array", "items": {"type": "string"}},
            "expires": {"type": "string", "format": "date"},
        },
        "required": ["officer"],
    }
    documents = [
        {
            "kyc_status": "verified",
            "aml_score": -3,
            "papers": ["passport"],
            "expires": "2030-01-01",
            "officer": 1,
        },
        {"kyc_status": "pending", "aml_score": 51, "papers": [1], "expires": "soon"},
    ]
    (tmp_path / "schema.json").write_text(json.dumps(schema, indent=2))
    rows = [
        (user_id, json.dumps(document), None)
        for user_id, document in enumerate(documents)
    ]
    violations_df = quality.compliance_contract_check(
        spark,
        write_tables(tmp_path / "data", user_compliance=rows),
        schema=str(tmp_path / "schema.json"),
    )
    violated_rules = {
        "kyc_status": "enum",
        "aml_score": "range",
        "papers": "item_type",
        "expires": "format",
    }
    assert_same_rows(
        violations_df,
        [
            (1, "officer", "required"),
            *((1, *violation) for violation in violated_rules.items()),
        ],
    )


@pytest.mark.parametrize(
    "rules",
    [
        {"type": "string", "pattern": "^a"},
        {"type": "string", "format": "uri"},
        {"type": ["string", "null"]},
        {"type": "array", "items": {"type": "number"}},
        {"enum": [1, 2]},
    ],
)
def test_rejects_unsupported_schema_rules(rules):
    with pytest.raises(ValueError, match="tags"):
        parse_schema_members({"properties": {"tags": rules}})
