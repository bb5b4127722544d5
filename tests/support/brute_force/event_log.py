"""Brute-force reference implementations of the jobs that read the merged business event topic."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

from tests.support.brute_force import schemas
from tests.support.brute_force.addresses import build_zipcode_lookup
from tests.support.brute_force.source_rows import (
    parse_policy_flag,
    get_sorted_policy_answers,
)
from tests.support.brute_force.tables import (
    FACETS,
    POLICY_FLAG,
    sort_by_time,
    group_by_key,
)
from tests.support.data import SECOND, iso_to_micros
from tests.support.json_values import (
    as_text,
    canonical,
    has_consent,
    micros_to_date,
    first_non_null,
    kind,
    get_field,
    trim,
    typed,
)

_LATE_START = iso_to_micros("2025-02-15")
_MARCH = iso_to_micros("2025-03-01")


def _group_by_user(events) -> dict:
    return group_by_key(
        (event for event in events if event.user is not None), lambda event: event.user
    )


def _get_latest_by_user(events) -> dict:
    return {event.user: event for event in events if event.user is not None}


def _get_latest_by_id(events) -> dict:
    return {event.id: event for event in events if event.id is not None}


def _extract_fields(event, consent_field: str) -> list:
    field_names = ("email", "language", consent_field, "kyc_status")
    return [
        typed(getattr(event, facet), name) for facet, name in zip(FACETS, field_names)
    ]


def _extract_stored_columns(event) -> list:
    return [
        *(as_text(get_field(event.event, facet)) for facet in FACETS),
        *_extract_fields(event, "gdpr_consent"),
    ]


def _extract_contact(event) -> tuple:
    return typed(event.profile, "email"), typed(event.profile, "zipcode")


def extract_marketing_columns(profile, preferences, privacy) -> tuple:
    notification_times = typed(preferences, "notification_time")
    return (
        typed(profile, "email"),
        typed(profile, "zipcode"),
        None if notification_times is None else ",".join(notification_times),
        typed(privacy, "marketing_consent"),
        typed(privacy, "consent_timestamp") if has_consent(privacy) else None,
    )


def events_to_tables(tables):
    for user, events in _group_by_user(tables.events).items():
        latest = events[-1]
        yield user, len(events), events[
            0
        ].log_offset, latest.shard, latest.log_offset, typed(latest.profile, "email")


def profile_snapshot_append(tables):
    return (
        (event.shard, event.log_offset, event.user, *_extract_stored_columns(event))
        for event in tables.events
    )


def profile_latest_upsert(tables):
    return (
        (user, event.shard, event.log_offset, *_extract_stored_columns(event))
        for user, event in _get_latest_by_user(tables.events).items()
    )


def profile_latest_guarded(tables):
    for user, event in _get_latest_by_user(sort_by_time(tables.events)).items():
        yield user, event.msg_ts, event.shard, event.log_offset, *_extract_fields(
            event, "marketing_consent"
        )


def profile_latest_with_deletes(tables):
    latest_by_user = {
        event.key_id if event.payload is None else event.id: event
        for event in tables.events
    }
    for user, event in latest_by_user.items():
        if user is not None and event.payload is not None:
            yield user, event.shard, event.log_offset, typed(event.profile, "email")


def newest_event_per_interval(tables):
    for user, events in _group_by_user(tables.events).items():
        for window_start, group in group_by_key(
            events, lambda event: event.msg_ts - event.msg_ts % (30 * SECOND)
        ).items():
            yield user, window_start, group[-1].shard, group[-1].log_offset, len(group)


def marketing_profile_latest(tables):
    for user, event in _get_latest_by_id(tables.events).items():
        *contact, consent, eligible_at = extract_marketing_columns(
            event.profile, event.preferences, event.privacy
        )
        yield user, *contact, as_text(consent), eligible_at


def marketing_profile_campaign_layout(tables):
    for user, event in _get_latest_by_user(tables.events).items():
        *columns, eligible_at = extract_marketing_columns(
            event.profile, event.preferences, event.privacy
        )
        yield user, *columns, None, eligible_at


def warehouse_sql_tables(tables):
    profiles = {
        user: (*row[:2], *row[3:]) for user, *row in marketing_profile_latest(tables)
    }
    notification_times = {
        row[0]: row[3] for row in marketing_profile_campaign_layout(tables)
    }
    for user, events in _group_by_user(tables.events).items():
        latest = events[-1]
        field_values = typed(latest.preferences, "language"), typed(
            latest.compliance, "kyc_status"
        )
        yield user, *field_values, len(events), notification_times[user], *profiles.get(
            latest.id, [None] * 4
        )


def start_at_latest_and_resume(tables):
    started_shards = set()
    for event in tables.events:
        if event.msg_ts >= _LATE_START:
            started_shards.add(event.shard)
        if event.shard in started_shards:
            yield event.shard, event.log_offset, event.msg_ts, event.user


def reset_and_rebuild(tables):
    recent_events = [event for event in tables.events if event.msg_ts >= _LATE_START]
    table_builders = {
        "user_profile_snapshot": list,
        "user_profile_latest": _get_latest_by_user,
        "marketing_profile_latest": _get_latest_by_id,
    }
    return (
        (name, len(build(recent_events)), 0, len(build(tables.events)))
        for name, build in table_builders.items()
    )


def snapshot_backfill_by_day(tables):
    for day, events in group_by_key(
        sort_by_time(tables.events), lambda event: micros_to_date(event.msg_ts)
    ).items():
        users = [event.user for event in events]
        yield day, len(events), len(set(users) - {None}), users.count(None), events[
            0
        ].msg_ts, events[-1].msg_ts


def snapshot_range_export(tables):
    start = iso_to_micros("2025-03-01T06")
    end = iso_to_micros("2025-03-08T06")
    for user, events in _group_by_user(
        event for event in tables.events if start <= event.msg_ts < end
    ).items():
        latest = events[-1]
        consent = typed(latest.privacy, "marketing_consent")
        yield user, len(
            events
        ), latest.shard, latest.log_offset, latest.msg_ts, *_extract_contact(
            latest
        ), consent


def snapshot_drop_unchanged(tables):
    def get_canonical_state(event):
        return [
            canonical(getattr(event, facet) if facet in event.event else None)
            for facet in FACETS
        ]

    for user, events in _group_by_user(tables.events).items():
        for _, (first, *duplicates) in groupby(events, get_canonical_state):
            yield user, first.shard, first.log_offset, first.msg_ts, 1 + len(duplicates)


def snapshot_retention(tables):
    baselines = _get_latest_by_user(
        sort_by_time(event for event in tables.events if event.msg_ts < _MARCH)
    ).values()
    for event in [
        *baselines,
        *(event for event in tables.events if event.msg_ts >= _MARCH),
    ]:
        yield event.shard, event.log_offset, event.user, event.msg_ts, event.msg_ts < _MARCH


def zipcode_backfill(tables):
    lookup_zipcode = build_zipcode_lookup(tables)
    for user, event in _get_latest_by_user(tables.events).items():
        old_zipcode = typed(event.profile, "zipcode")
        new_zipcode = lookup_zipcode(event.profile)[1]
        if kind(event.profile) == "object" and old_zipcode != new_zipcode:
            yield user, old_zipcode, new_zipcode


def policy_flag_refresh(tables):
    answers = {
        answer.user_id: answer
        for answer in get_sorted_policy_answers(tables)
        if parse_policy_flag(answer) is not None
    }
    for user, event in _get_latest_by_id(tables.events).items():
        published_flag, answer = typed(event.privacy, POLICY_FLAG), answers.get(user)
        if (
            kind(event.privacy) == "object"
            and answer
            and published_flag != parse_policy_flag(answer)
        ):
            yield user, published_flag, parse_policy_flag(answer), answer.answered_at


def business_event_quality_daily(tables):
    object_events = [event for event in tables.events if kind(event.event) == "object"]
    for day, events in group_by_key(
        object_events, lambda event: micros_to_date(event.msg_ts)
    ).items():
        for facet in FACETS:
            violation_counts = [
                schemas.count_non_exempt_violations(facet, getattr(e, facet))
                for e in events
                if e.event.get(facet) is not None
            ]
            yield day, facet, len(events) - len(
                violation_counts
            ), violation_counts.count(0), len(
                violation_counts
            ) - violation_counts.count(
                0
            ), sum(
                violation_counts
            )


def zipcode_quality_daily(tables):
    def classify_zipcode(event) -> str:
        zipcode = typed(event.profile, "zipcode") or ""
        address = typed(event.profile, "address") or ""
        if trim(zipcode) and zipcode != "00000":
            return "resolved"
        if not trim(address):
            return "no_address"
        return (
            "unmatched"
            if "san jose" in address.lower().replace(",", "")
            else "outside_city"
        )

    profile_events = [
        event for event in tables.events if kind(event.profile) == "object"
    ]
    for day, events in group_by_key(
        profile_events, lambda event: micros_to_date(event.msg_ts)
    ).items():
        counts = Counter(map(classify_zipcode, events))
        ordered_counts = (
            counts[outcome]
            for outcome in ("resolved", "no_address", "outside_city", "unmatched")
        )
        yield day, len(events), *ordered_counts, counts["resolved"] / len(events)


def audience_size_rollup(tables):
    user_counts = Counter()
    eligible_counts = Counter()
    for event in _get_latest_by_user(tables.events).values():
        zipcode = first_non_null(typed(event.profile, "zipcode"), "00000")
        language = first_non_null(typed(event.preferences, "language"), "unknown")
        group_keys = [
            ("zipcode_language", zipcode, language),
            ("zipcode", zipcode, "*"),
            ("language", "*", language),
            ("total", "*", "*"),
        ]
        user_counts.update(group_keys)
        eligible_counts.update(group_keys if has_consent(event.privacy) else ())
    return (
        (*key, count, eligible_counts[key], eligible_counts[key] / count)
        for key, count in user_counts.items()
    )


def marketing_audience_delta(tables):
    def build_audience(events) -> dict:
        return {
            user: _extract_contact(event)
            for user, event in _get_latest_by_user(events).items()
            if has_consent(event.privacy)
        }

    previous = build_audience(event for event in tables.events if event.msg_ts < _MARCH)
    current = build_audience(tables.events)
    for user, contact in (previous | current).items():
        if previous.get(user) != current.get(user):
            yield user, (
                "add"
                if user not in previous
                else "update" if user in current else "remove"
            ), *contact
