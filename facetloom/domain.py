"""User domain model: facets, their fields, and constants shared by producers and consumers."""

from __future__ import annotations

from dataclasses import dataclass

FACETS = ("profile", "preferences", "privacy", "compliance")

# Topics are named <prefix>.<schema>.<table>.
TOPIC_PREFIX = "user_domain"
SOURCE_TABLES = {facet: f"public.user_{facet}" for facet in FACETS}
FACET_TOPICS = {
    facet: f"{TOPIC_PREFIX}.{table}" for facet, table in SOURCE_TABLES.items()
}

# SQL namespaces in which tables are registered.
USER_NAMESPACE = "user_domain"
MARKETING_NAMESPACE = "marketing"

# Sort keys for topic records: by log position and by producer timestamp.
LOG_ORDER = ("log_offset", "shard")
TIME_ORDER = ("msg_ts", "log_offset", "shard")

# Values that enrichment writes into published events.
DO_NOT_SELL = "doNotSellMyDataConsent"
DEFAULT_DO_NOT_SELL = "OPT_IN"
SERVED_CITY = "san jose"
UNKNOWN_ZIPCODE = "00000"
UNKNOWN_POSTCODE = "UNKNOWN"

# Values allowed by the facet schemas.
LANGUAGES = ("en", "fr", "de", "es")
CHANNELS = ("email", "sms", "push")
TIME_SLOTS = ("morning", "daytime", "evening", "night")
KYC_STATUSES = ("pending", "verified", "failed")

# Activity types.
LOGIN = "login"
LOGIN_FAILED = "login_failed"
CONVERSION_INITIATED = "conversion_initiated"
CONVERSION_COMPLETED = "conversion_completed"
MARKETING_SENT = "marketing_sent"


@dataclass(frozen=True)
class FieldSpec:
    """Schema definition for one field of a facet document.

    ``allowed`` lists the valid values for a string or for array elements. ``type_checked`` is false for a
    field that is read as ``json_type`` even though the schema does not enforce its type.
    """

    name: str
    json_type: str = "string"
    required: bool = False
    format: str | None = None
    allowed: tuple[str, ...] = ()
    bounds: tuple[float, float] | None = None
    type_checked: bool = True


FACET_SCHEMAS = {
    "profile": (
        FieldSpec("id", required=True),
        FieldSpec("name"),
        FieldSpec("full_name", required=True, type_checked=False),
        FieldSpec("email", required=True, format="email"),
        FieldSpec("dob", format="date"),
        FieldSpec("phone"),
        FieldSpec("address"),
    ),
    "preferences": (
        FieldSpec("language", required=True, allowed=LANGUAGES),
        FieldSpec("timezone", required=True),
        FieldSpec("notification_channels", "array", allowed=CHANNELS),
        FieldSpec("notification_time", "array", allowed=TIME_SLOTS),
    ),
    "privacy": (
        FieldSpec("gdpr_consent", "boolean", required=True),
        FieldSpec("marketing_consent", "boolean"),
        FieldSpec("consent_timestamp", required=True, format="date-time"),
    ),
    "compliance": (
        FieldSpec("kyc_status", required=True, allowed=KYC_STATUSES),
        FieldSpec("aml_score", "number", bounds=(0, 100)),
        FieldSpec("last_checked", required=True, format="date-time"),
    ),
}

# Fields that appear only in published events.
ENRICHED_FIELDS = {
    "profile": (FieldSpec("zipcode"),),
    "privacy": (FieldSpec(DO_NOT_SELL),),
}

# Field names are unique across facets, so a name is enough to look up its facet and type.
FIELDS_BY_NAME = {
    field.name: (facet, field)
    for facet in FACETS
    for field in FACET_SCHEMAS[facet] + ENRICHED_FIELDS.get(facet, ())
}
