"""SQL expressions that extract and cast values from JSON documents. Each function takes and returns SQL text."""

from __future__ import annotations


def parse(text: str) -> str:
    """Parse strict JSON, rejecting the trailing commas, NaN and Infinity that DuckDB would otherwise accept."""
    with_empty_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({with_empty_strings}, '(?i),\s*[}}\]]|nan|inf')"
    return (
        f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text}::JSON END"
    )


def member_named(value: str, name_expr: str) -> str:
    """Extract the member whose key equals the SQL expression ``name_expr``.

    For duplicate keys, return the last value; DuckDB's JSON paths would return the first.
    """
    return f"json_extract({value}, '$.*')[-list_position(list_reverse(json_keys({value})), {name_expr})]"


def member(value: str, name: str) -> str:
    return member_named(value, f"'{name}'")


def kind(value: str) -> str:
    return f"""CASE json_type({value}) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type({value})) END"""


def is_object(value: str) -> str:
    return f"coalesce(json_type({value}) = 'OBJECT', false)"


def as_text(value: str) -> str:
    return f"json_extract_string({value}, '$')"


def as_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {as_text(value)} END"


def as_boolean(value: str) -> str:
    return (
        f"CASE WHEN json_type({value}) = 'BOOLEAN' THEN {as_text(value)} = 'true' END"
    )


def as_number(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {as_text(value)}::DOUBLE END"


def as_digits(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN {as_text(value)} END"


def as_strings(value: str) -> str:
    items = f"[{as_text('item')} FOR item IN json_extract({value}, '$[*]') IF json_type(item) = 'VARCHAR']"
    return f"CASE WHEN json_type({value}) = 'ARRAY' THEN {items} END"


def as_micros(value: str) -> str:
    micros = f"try_cast({as_digits(value)} AS BIGINT)"
    return f"CASE WHEN {micros} BETWEEN -62135596800000000 AND 253402300799999999 THEN make_timestamp({micros}) END"


def parse_embedded_json(value: str) -> str:
    """Decode one level of a JSON-encoded string, leaving any other value unchanged."""
    return f"coalesce({parse(as_string(value))}, {value})"


def to_id(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN try_cast({text} AS BIGINT) END"


def to_date(text: str) -> str:
    has_valid_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {has_valid_format} THEN try_cast({text} AS DATE) END"


def to_instant(text: str) -> str:
    hour_minute_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    timestamp_pattern = rf"\d{{4}}-\d\d-\d\dT{hour_minute_pattern}:[0-5]\d(\.\d+)?(Z|[+-]{hour_minute_pattern})"
    utc_timestamp = f"timezone('UTC', try_cast({text} AS TIMESTAMPTZ))"
    return f"CASE WHEN regexp_full_match({text}, '{timestamp_pattern}') AND {text} >= '0001' THEN {utc_timestamp} END"


def trim(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def words(text: str) -> str:
    return rf"trim(regexp_replace(lower({text}), '[,\x00-\x20]+', ' ', 'g'), ' ')"


def typed_members(profile: str, preferences: str, privacy: str, compliance: str) -> str:
    """Build a select list of the documents' known members as typed columns, plus the ``consents`` flag."""
    member_specs = [
        (
            profile,
            as_string,
            ("name", "full_name", "email", "phone", "address", "zipcode"),
        ),
        (profile, lambda value: to_date(as_string(value)), ("dob",)),
        (preferences, as_string, ("language", "timezone")),
        (preferences, as_strings, ("notification_channels", "notification_time")),
        (privacy, as_boolean, ("gdpr_consent", "marketing_consent")),
        (privacy, as_string, ("doNotSellMyDataConsent",)),
        (privacy, lambda value: to_instant(as_string(value)), ("consent_timestamp",)),
        (compliance, as_string, ("kyc_status",)),
        (compliance, as_number, ("aml_score",)),
        (compliance, lambda value: to_instant(as_string(value)), ("last_checked",)),
    ]
    columns = [
        f"{cast(member(document, name))} AS {name}"
        for document, cast, names in member_specs
        for name in names
    ]
    return ",\n".join(
        [*columns, "coalesce(gdpr_consent AND marketing_consent, false) AS consents"]
    )
