"""Helpers for building input rows and temporarily overriding Spark settings."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from facetloom.domain import FACET_TOPICS
from tests.support.data import SECOND, iso_to_micros

START = iso_to_micros("2025-01-01")


def feature(
    number: str, street: str, postcode: str, city: str = "San Jose", region: str = "CA"
) -> str:
    properties = {
        "number": number,
        "street": street,
        "city": city,
        "region": region,
        "postcode": postcode,
    }
    return json.dumps({"type": "Feature", "properties": properties})


def make_change_record(
    offset: int, user_id: int | None, facet: str, document: dict | str | None
) -> tuple:
    """Build a ``facet_changes`` row. A string ``document`` is used as the raw payload; None produces a tombstone."""
    payload = (
        json.dumps({"user_id": user_id, facet: json.dumps(document)})
        if isinstance(document, dict)
        else document
    )
    return user_id, FACET_TOPICS[facet], 0, offset, START + offset * SECOND, payload


def event(offset: int, user_id: int, email: str | None, msg_ts: int = START) -> tuple:
    """Build a ``business_events`` row, or a tombstone if no email is given."""
    payload = (
        json.dumps({"user_id": user_id, "profile": {"email": email}}) if email else None
    )
    return offset, 0, msg_ts, json.dumps({"user_id": user_id}), payload


@contextmanager
def session_settings(spark, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
