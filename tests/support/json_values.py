"""Pure-Python reference implementations for parsing JSON, typed fields, IDs and dates."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

MISSING = object()

_WHITE_SPACE = "".join(map(chr, range(0x21)))
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
}
_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))",
    re.ASCII,
)


def parse(text):
    """Parse a JSON string, returning MISSING if it is None or invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return (
            MISSING
            if text is None
            else json.loads(text, parse_constant=reject_constant)
        )
    except ValueError:
        return MISSING


def serialize_json(value):
    return (
        None
        if value is MISSING
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def canonical(value):
    """Return a hashable canonical form for comparing JSON values."""
    if isinstance(value, dict):
        return (
            "object",
            *sorted((name, canonical(item)) for name, item in value.items()),
        )
    if isinstance(value, list):
        return ("array", *map(canonical, value))
    return kind(value), Decimal(repr(value)) if kind(value) == "number" else value


def kind(value):
    return None if value is MISSING else _JSON_TYPE_NAMES.get(type(value), "null")


def get_field(value, name):
    return value.get(name, MISSING) if isinstance(value, dict) else MISSING


def parse_embedded_json(value):
    """Decode one level of a JSON-encoded string, returning any other value unchanged."""
    return (
        parse(value)
        if isinstance(value, str) and parse(value) is not MISSING
        else value
    )


def as_text(value):
    return (
        None
        if value is None
        else value if isinstance(value, str) else serialize_json(value)
    )


def as_id(value):
    text = as_text(value) or ""
    return int(text) if re.fullmatch("[0-9]+", text) and int(text) < 2**63 else None


def as_micros(value):
    return (
        value
        if type(value) is int and -62135596800 * 10**6 <= value < 253402300800 * 10**6
        else None
    )


def as_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_timestamp(text):
    if not (match := _TIMESTAMP_PATTERN.fullmatch(text or "")) or not (
        day := as_date(match[1])
    ):
        return None
    hour, minute, second, offset_hour, offset_minute = (
        int(match[group] or 0) for group in (2, 3, 4, 7, 8)
    )
    if max(hour, offset_hour) > 23 or max(minute, second, offset_minute) > 59:
        return None
    offset = (offset_hour * 60 + offset_minute) * (-1 if match[6] == "-" else 1)
    seconds = (
        (day - date(1970, 1, 1)).days * 86400
        + hour * 3600
        + (minute - offset) * 60
        + second
    )
    return seconds * 10**6 + int((match[5] or "").ljust(6, "0")[:6])


def micros_to_date(epoch_micros: int) -> date:
    return (datetime(1970, 1, 1) + timedelta(microseconds=epoch_micros)).date()


def typed(document, name):
    value = get_field(document, name)
    if name in ("gdpr_consent", "marketing_consent"):
        return value if kind(value) == "boolean" else None
    if name == "aml_score":
        return float(value) if kind(value) == "number" else None
    if name.startswith("notification_"):
        return (
            [item for item in value if isinstance(item, str)]
            if kind(value) == "array"
            else None
        )
    text = value if kind(value) == "string" else None
    if name in ("consent_timestamp", "last_checked"):
        return parse_timestamp(text)
    return as_date(text) if name == "dob" else text


def has_consent(privacy) -> bool:
    return (
        typed(privacy, "gdpr_consent") is True
        and typed(privacy, "marketing_consent") is True
    )


def has_refused_consent(privacy) -> bool:
    return (
        typed(privacy, "gdpr_consent") is False
        or typed(privacy, "marketing_consent") is False
    )


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def trim(text: str) -> str:
    return text.strip(_WHITE_SPACE)


def words(text: str) -> list[str]:
    return [word for word in re.split(r"[,\x00-\x20]", text.lower()) if word]
