"""Brute-force reference implementations of the source table, CDC and wide-column store jobs."""

from __future__ import annotations

import re
from itertools import combinations

from tests.support.brute_force import schemas
from tests.support.brute_force.tables import (
    FACETS,
    POLICY_FLAG,
    extract_document,
    group_by_key,
)
from tests.support.data import iso_to_micros
from tests.support.json_values import (
    as_micros,
    has_consent,
    first_non_null,
    kind,
    get_field,
    parse,
    has_refused_consent,
    serialize_json,
    trim,
    typed,
    words,
)

CELLS = ("profile", "preferences", "auth", "privacy", "compliance", "internal_metadata")
TYPED_FIELDS = {
    "profile": ("email", "dob", "phone", "address"),
    "preferences": (
        "language",
        "timezone",
        "notification_channels",
        "notification_time",
    ),
    "privacy": ("gdpr_consent", "marketing_consent", "consent_timestamp"),
    "compliance": ("kyc_status", "aml_score", "last_checked"),
}


def _index_source_rows(tables) -> dict:
    """Map (facet, user_id) to the source row's (JSON text, updated_at)."""
    return {
        (facet, row.user_id): (getattr(row, facet), row.updated_at)
        for facet in FACETS
        for row in tables.rows(f"user_{facet}")
    }


def _get_profile_name(profile):
    return first_non_null(typed(profile, "full_name"), typed(profile, "name"))


def full_user_view(tables):
    rows = _index_source_rows(tables)
    for user in tables.documents("profile"):
        yield user, *(rows.get((facet, user), [None])[0] for facet in FACETS)


def user_view_typed(tables):
    for user, *raw_documents in full_user_view(tables):
        field_values = (
            typed(parse(text), name)
            for facet, text in zip(FACETS, raw_documents)
            for name in TYPED_FIELDS[facet]
        )
        yield user, _get_profile_name(parse(raw_documents[0])), *field_values


def facet_coverage(tables):
    rows = _index_source_rows(tables)
    users = {user for _, user in rows}
    for presence_flags, group in group_by_key(
        users, lambda user: tuple((facet, user) in rows for facet in FACETS)
    ).items():
        timestamps = {
            rows[facet, user][1]
            for user in group
            for facet in FACETS
            if (facet, user) in rows
        } - {None}
        yield *presence_flags, len(group), len(group) / len(users), max(
            timestamps, default=None
        )


def facet_tables_initial_publish(tables):
    for (facet, user), (text, updated_at) in _index_source_rows(tables).items():
        payload = serialize_json(
            {"user_id": user, facet: text, "updated_at": updated_at}
        )
        yield f"user_domain.public.user_{facet}", user, serialize_json(
            {"user_id": user}
        ), payload, text, updated_at


def change_capture_unwrap(tables):
    for change in sorted(
        tables.distinct("change_envelopes"), key=lambda change: change.change_seq
    ):
        if change.user_id is None or change.source_table not in [
            f"public.user_{facet}" for facet in FACETS
        ]:
            continue
        envelope = parse(change.envelope)
        metadata = (
            change.change_seq,
            f"user_domain.{change.source_table}",
            change.user_id,
        )
        operation = get_field(envelope, "op")
        after = get_field(envelope, "after")
        if change.envelope is None or operation == "d":
            yield *metadata, "tombstone", None, None
        elif operation in ("c", "u", "r") and kind(after) == "object":
            yield *metadata, "unwrapped", serialize_json(after), as_micros(
                after.get("updated_at")
            )
        elif kind(envelope) == "object" and "op" not in envelope:
            yield *metadata, "flat", change.envelope, as_micros(
                envelope.get("updated_at")
            )


def facet_tables_merge_changes(tables):
    initial_rows = _index_source_rows(tables)
    merged_rows = {key: ("kept", None, *row) for key, row in initial_rows.items()}
    for change_seq, topic, user, _, payload, updated_at in change_capture_unwrap(
        tables
    ):
        key = (topic.rpartition("_")[2], user)
        document = extract_document(parse(payload), key[0])
        if payload is None:
            merged_rows.pop(key, None)
        elif kind(document) == "object":
            merge_action = "updated" if key in initial_rows else "inserted"
            merged_rows[key] = (
                merge_action,
                change_seq,
                serialize_json(document),
                first_non_null(updated_at, iso_to_micros("2025-05-01")),
            )
    return ((*key, *row) for key, row in merged_rows.items())


def mirrored_user_view(tables):
    merged_documents = {
        (facet, user): text
        for facet, user, _, _, text, _ in facet_tables_merge_changes(tables)
    }
    for user in (user for facet, user in merged_documents if facet == "profile"):
        raw_documents = [merged_documents.get((facet, user)) for facet in FACETS]
        field_values = map(
            typed,
            map(parse, raw_documents),
            ("email", "language", "marketing_consent", "kyc_status"),
        )
        yield user, *raw_documents, ",".join(
            sorted(facet for facet in FACETS if (facet, user) in merged_documents)
        ), *field_values


def _extract_cell_changes(write) -> dict:
    if write.write_kind != "update":
        return dict.fromkeys(CELLS if write.write_kind == "delete" else ())
    values = {
        cell: getattr(write, cell) for cell in CELLS if getattr(write, cell) is not None
    }
    return values | {cell: None for cell in write.cleared or () if cell in CELLS}


def _build_wide_rows(tables) -> dict:
    """Replay writes in timestamp order and return each user's non-null cells as {cell: (text, write_ts)}."""
    rows = {}
    for write in sorted(
        tables.rows("wide_updates"), key=lambda write: (write.write_ts, write.write_no)
    ):
        cell_updates = {
            cell: (text, write.write_ts)
            for cell, text in _extract_cell_changes(write).items()
        }
        rows.setdefault(write.user_id, {}).update(cell_updates)
    return {
        user: {cell: entry for cell, entry in row.items() if entry[0] is not None}
        for user, row in rows.items()
    }


def wide_row_upsert(tables):
    for user, row in _build_wide_rows(tables).items():
        if row:
            yield user, *(row.get(cell, [None])[0] for cell in CELLS[:5])


def wide_updates_to_facet_feed(tables):
    for write in tables.distinct("wide_updates"):
        for cell, text in _extract_cell_changes(write).items():
            if cell != "internal_metadata":
                yield write.write_no, cell, write.user_id, write.write_ts, text is None, text


def user_point_lookup(tables):
    if wide_rows := _build_wide_rows(tables):
        user = min(wide_rows)
        source_rows = _index_source_rows(tables)
        yield from (
            (user, "relational", facet, *source_rows[facet, user])
            for facet in FACETS
            if (facet, user) in source_rows
        )
        yield from (
            (user, "wide", cell, *entry)
            for cell, entry in wide_rows[user].items()
            if cell != "internal_metadata"
        )


def parse_policy_flag(answer):
    return (
        typed(parse(answer.response), POLICY_FLAG)
        if answer.status_code == 200
        else None
    )


def get_sorted_policy_answers(tables) -> list:
    return sorted(
        tables.rows("policy_answers"),
        key=lambda answer: (answer.answered_at, answer.answer_id),
    )


def consent_policy_enrichment(tables):
    flags = {
        answer.user_id: parse_policy_flag(answer)
        for answer in get_sorted_policy_answers(tables)
    }
    for row in tables.rows("user_privacy"):
        privacy = parse(row.privacy)
        flag = flags.get(row.user_id, "OPT_IN")
        if kind(privacy) != "object" or flag is None:
            yield row.user_id, "unchanged", typed(privacy, POLICY_FLAG), row.privacy
        else:
            yield row.user_id, (
                "policy" if row.user_id in flags else "default"
            ), flag, serialize_json(privacy | {POLICY_FLAG: flag})


def _find_violations(tables, facet: str):
    for user, document in tables.documents(facet).items():
        yield from (
            (user, *violation) for violation in schemas.violations(facet, document)
        )


def profile_contract_check(tables):
    return _find_violations(tables, "profile")


def preferences_contract_check(tables):
    return (row[:3] for row in _find_violations(tables, "preferences"))


def privacy_contract_check(tables):
    return (row[:3] for row in _find_violations(tables, "privacy"))


def compliance_contract_check(tables):
    return (row[:3] for row in _find_violations(tables, "compliance"))


def campaign_audience(tables):
    for user, *raw_documents in full_user_view(tables):
        profile, preferences, privacy, _ = map(parse, raw_documents)
        channels, slots = (
            set(typed(preferences, name) or ()) & set(schemas.ALLOWED_VALUES[name])
            for name in ("notification_channels", "notification_time")
        )
        contacts = {
            "email": typed(profile, "email"),
            "sms": typed(profile, "phone"),
            "push": None,
        }
        for channel in channels if has_consent(privacy) else ():
            for slot in slots or ["any"]:
                yield user, channel, slot, contacts[channel], *(
                    typed(preferences, field) for field in ("language", "timezone")
                )


def duplicate_profile_pairs(tables):
    trigrams_by_user = {}
    for user, profile in sorted(tables.documents("profile").items()):
        name = _get_profile_name(profile) or ""
        address = typed(profile, "address") or ""
        text = " ".join(words(f"{name} {address}"))
        if trim(name) and trim(address) and len(text) >= 3:
            trigrams_by_user[user] = {
                text[start : start + 3] for start in range(len(text) - 2)
            }
    for (user_a, trigrams_a), (user_b, trigrams_b) in combinations(
        trigrams_by_user.items(), 2
    ):
        intersection_size = len(trigrams_a & trigrams_b)
        if (
            jaccard := intersection_size
            / (len(trigrams_a) + len(trigrams_b) - intersection_size)
        ) >= 0.8:
            yield user_a, user_b, jaccard


def _compute_link_distances(tables) -> dict:
    """Return the shortest hop count from each user to every user reachable through shared emails or phones."""
    contacts = {}
    for user, profile in tables.documents("profile").items():
        email = trim(typed(profile, "email") or "").lower()
        phone = re.sub("[^0-9]", "", typed(profile, "phone") or "")
        candidates = (email, email.count("@") == 1), (phone, len(phone) >= 7)
        contacts[user] = [value for value, is_valid in candidates if is_valid]
    contact_index = group_by_key(
        ((user, value) for user in contacts for value in contacts[user]),
        lambda pair: pair[1],
    )
    distances = {}
    for source_user in contacts:
        hops, queue = {source_user: 0}, [source_user]
        for user in queue:
            for neighbor in {
                neighbor
                for value in contacts[user]
                for neighbor, _ in contact_index[value]
            } - hops.keys():
                hops[neighbor] = hops[user] + 1
                queue.append(neighbor)
        distances[source_user] = hops
    return distances


def identity_clusters(tables):
    privacy_by_user = tables.documents("privacy")
    for user, cluster in _compute_link_distances(tables).items():
        yield user, min(cluster), len(cluster), any(
            has_refused_consent(privacy_by_user.get(linked_user))
            for linked_user in cluster
        )


def kyc_failure_link_distance(tables):
    compliance_by_user = tables.documents("compliance")
    failed_users = {
        user
        for user, document in compliance_by_user.items()
        if typed(document, "kyc_status") == "failed"
    }
    for user, cluster in _compute_link_distances(tables).items():
        if reachable_failures := [
            (hops, linked_user)
            for linked_user, hops in cluster.items()
            if linked_user in failed_users
        ]:
            yield user, *min(reachable_failures)
