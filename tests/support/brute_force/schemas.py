"""Facet schema validation in plain Python."""

from __future__ import annotations

from tests.support.json_values import as_date, parse_timestamp, kind

_REQUIRED_FIELDS = {
    "profile": ["id", "full_name", "email"],
    "preferences": ["language", "timezone"],
    "privacy": ["gdpr_consent", "consent_timestamp"],
    "compliance": ["kyc_status", "last_checked"],
}
_FIELD_TYPES = {
    "profile": dict.fromkeys(
        ["id", "name", "email", "dob", "phone", "address"], "string"
    ),
    "preferences": {
        "language": "string",
        "timezone": "string",
        "notification_channels": "array",
        "notification_time": "array",
    },
    "privacy": {
        "gdpr_consent": "boolean",
        "marketing_consent": "boolean",
        "consent_timestamp": "string",
    },
    "compliance": {
        "kyc_status": "string",
        "aml_score": "number",
        "last_checked": "string",
    },
}
ALLOWED_VALUES = {
    "language": ["en", "fr", "de", "es"],
    "kyc_status": ["pending", "verified", "failed"],
    "notification_channels": ["email", "sms", "push"],
    "notification_time": ["morning", "daytime", "evening", "night"],
}


def violations(facet: str, document):
    """Yield (field, rule, is_exempt) for each schema violation in the document."""
    if kind(document) != "object":
        yield "$", "type", False
        return
    for field in _REQUIRED_FIELDS[facet]:
        if field not in document:
            yield field, "required", field == "id" or (
                field == "full_name" and isinstance(document.get("name"), str)
            )
    for field, expected_type in _FIELD_TYPES[facet].items():
        if field in document:
            rules = (
                _check_value_rules(field, document[field])
                if kind(document[field]) == expected_type
                else {"type": True}
            )
            yield from (
                (field, rule, False)
                for rule, is_violated in rules.items()
                if is_violated
            )


def count_non_exempt_violations(facet: str, document) -> int:
    return sum(not is_exempt for _, _, is_exempt in violations(facet, document))


def _check_value_rules(field: str, value) -> dict[str, bool]:
    if isinstance(value, list):
        strings = [item for item in value if isinstance(item, str)]
        return {
            "item_type": strings != value,
            "item_enum": not set(strings) <= set(ALLOWED_VALUES[field]),
        }
    if field in ALLOWED_VALUES:
        return {"enum": value not in ALLOWED_VALUES[field]}
    if field == "aml_score":
        return {"range": not 0 <= value <= 100}
    if field == "email":
        local_part, _, domain = value.partition("@")
        return {
            "format": not (
                local_part
                and "@" not in domain
                and "." in domain[1:-1]
                and min(value) > " "
            )
        }
    if field in ("consent_timestamp", "last_checked"):
        return {"format": parse_timestamp(value) is None}
    return {"format": field == "dob" and as_date(value) is None}
