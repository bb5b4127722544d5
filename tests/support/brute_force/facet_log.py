"""Brute-force reference implementations of the facet topic jobs. Each processes records sequentially."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from types import SimpleNamespace

from tests.support.brute_force import schemas
from tests.support.brute_force.addresses import build_zipcode_lookup
from tests.support.brute_force.event_log import extract_marketing_columns
from tests.support.brute_force.source_rows import (
    TYPED_FIELDS,
    parse_policy_flag,
    get_sorted_policy_answers,
    change_capture_unwrap,
    facet_tables_initial_publish,
)
from tests.support.brute_force.tables import (
    FACETS,
    POLICY_FLAG,
    sort_by_time,
    extract_document,
    group_by_key,
)
from tests.support.data import HOUR, MINUTE, iso_to_micros
from tests.support.json_values import (
    MISSING,
    as_id,
    as_micros,
    as_text,
    has_consent,
    micros_to_date,
    first_non_null,
    kind,
    get_field,
    parse,
    has_refused_consent,
    serialize_json,
    typed,
)

_SUMMARY_FIELDS = dict(
    zip(FACETS, ("email", "language", "marketing_consent", "kyc_status"))
)


def _group_by_user(records) -> dict:
    return group_by_key(records, lambda record: record.user_id)


def _group_by_facet_and_user(records) -> dict:
    return group_by_key(records, lambda record: (record.facet, record.user_id))


def _live(records) -> dict:
    """Return the latest document per facet from one user's records, excluding deleted facets."""
    latest_by_facet = {record.facet: record for record in records}
    return {
        facet: record.document
        for facet, record in latest_by_facet.items()
        if not record.deleted
    }


def _extract_summary_fields(state: dict) -> list:
    return [typed(state.get(facet), name) for facet, name in _SUMMARY_FIELDS.items()]


def _filter_valid_records(records) -> list:
    return [
        r
        for r in records
        if r.deleted or r.facet != "profile" or kind(r.document) == "object"
    ]


def _with_policy_flag(privacy, flag):
    return (
        privacy | {POLICY_FLAG: flag}
        if kind(privacy) == "object" and flag is not None
        else privacy
    )


def _merge_user_states(tables, records, lookup_flag=lambda record: "OPT_IN"):
    lookup_zipcode = build_zipcode_lookup(tables)
    for user, user_records in _group_by_user(_filter_valid_records(records)).items():
        if "profile" in (state := _live(user_records)):
            latest_by_facet = {record.facet: record for record in user_records}
            state["profile"] = state["profile"] | {
                "zipcode": lookup_zipcode(state["profile"])[1]
            }
            if "privacy" in state:
                state["privacy"] = _with_policy_flag(
                    state["privacy"], lookup_flag(latest_by_facet["privacy"])
                )
            yield user, state, get_field(latest_by_facet["profile"].row, "updated_at")


def _build_latest_events(tables, records):
    facet_fields = [
        ("email", "zipcode"),
        ("language",),
        ("marketing_consent", POLICY_FLAG),
        ("kyc_status", "aml_score"),
    ]
    for user, state, updated_at in _merge_user_states(tables, records):
        values = (
            typed(state.get(facet), name)
            for facet, names in zip(FACETS, facet_fields)
            for name in names
        )
        metadata = {"user_id": user} | (
            {} if updated_at is MISSING else {"updated_at": updated_at}
        )
        yield user, serialize_json(metadata | state), ",".join(sorted(state)), *values


def _build_flag_lookup(tables):
    answers_by_user = _group_by_user(get_sorted_policy_answers(tables))

    def lookup_flag(record):
        answers_as_of = [
            answer
            for answer in answers_by_user.get(record.user_id, ())
            if answer.answered_at <= record.msg_ts
        ]
        return parse_policy_flag(answers_as_of[-1]) if answers_as_of else None

    return lookup_flag


def policy_event_chain(tables):
    facet_fields = [
        ("email", "zipcode"),
        ("language",),
        ("marketing_consent", POLICY_FLAG),
        ("kyc_status",),
    ]
    for user, state, updated_at in _merge_user_states(
        tables, tables.changes(), _build_flag_lookup(tables)
    ):
        values = (
            typed(state.get(facet), name)
            for facet, names in zip(FACETS, facet_fields)
            for name in names
        )
        yield user, *values, as_micros(updated_at)


def business_event_builder(tables):
    return _build_latest_events(tables, tables.changes())


def source_to_business_events(tables):
    messages = [
        (topic, user, payload)
        for topic, user, _, payload, *_ in facet_tables_initial_publish(tables)
    ]
    messages += [
        (topic, user, payload)
        for _, topic, user, _, payload, _ in change_capture_unwrap(tables)
    ]
    records = []
    for topic, user, payload in messages:
        facet = topic.rpartition("_")[2]
        row = parse(payload)
        document = extract_document(row, facet)
        records.append(
            SimpleNamespace(
                user_id=user,
                facet=facet,
                deleted=payload is None,
                row=row,
                document=document,
            )
        )
    return _build_latest_events(tables, records)


def changes_to_marketing_end_to_end(tables):
    for user, state, _ in _merge_user_states(tables, tables.changes()):
        email, zipcode, notification_times, consent, eligible_at = (
            extract_marketing_columns(*map(state.get, FACETS[:3]))
        )
        yield user, email, zipcode, notification_times, as_text(consent), eligible_at


def business_event_per_change(tables):
    for user, records in _group_by_user(
        _filter_valid_records(tables.changes())
    ).items():
        state, event_seq = {}, 0
        for record in records:
            had_profile = "profile" in state
            state[record.facet] = record.document
            if record.deleted:
                del state[record.facet]
            if had_profile or "profile" in state:
                event_seq += 1
                emitted_state = state if "profile" in state else {}
                yield user, event_seq, record.facet, record.log_offset, not emitted_state, *_extract_summary_fields(
                    emitted_state
                )


def facet_latest_state(tables):
    for key, records in _group_by_facet_and_user(tables.changes()).items():
        if not (latest := records[-1]).deleted:
            yield *key, latest.shard, latest.log_offset, latest.msg_ts, latest.payload, len(
                records
            )


def profile_record_restructure(tables):
    for record in tables.changes("profile"):
        if record.deleted:
            continue
        row = dict(record.row)
        id_renamed = "id" in record.row
        user = as_id(get_field(row, "id" if id_renamed else "user_id"))
        if id_renamed:
            del row["id"]
            row["user_id"] = user
        if "profile" in row:
            row["profile"] = record.document
        checks = id_renamed, user == record.user_id, kind(record.document) == "object"
        yield record.shard, record.log_offset, user, *checks, typed(
            record.document, "address"
        ), serialize_json(row)


def facet_merge_forms(tables):
    for record in tables.changes(*FACETS[1:]):
        value = get_field(record.row, record.facet)
        document = record.document
        if value is MISSING:
            form = "absent" if record.deleted else "whole_row"
        elif isinstance(value, str):
            form = "kept_text" if parse(value) is MISSING else "parsed"
        else:
            form = "as_is"
        field_count = len(document) if kind(document) == "object" else None
        log_position = record.facet, record.shard, record.log_offset
        yield *log_position, record.user_id, form, kind(
            document
        ), field_count, serialize_json(document)


def facet_history_intervals(tables):
    for key, records in _group_by_facet_and_user(
        sort_by_time(tables.changes())
    ).items():
        versions = [
            (record, next_record)
            for record, next_record in pairwise([*records, None])
            if not record.deleted
        ]
        for version_number, (record, next_record) in enumerate(versions, 1):
            end_columns = (
                (next_record.msg_ts, "delete" if next_record.deleted else "update")
                if next_record
                else (None, None)
            )
            yield *key, version_number, record.msg_ts, *end_columns, record.payload


def user_view_as_of(tables):
    for as_of_ts in (iso_to_micros("2025-02-01"), iso_to_micros("2025-03-01")):
        for user, records in _group_by_user(
            r for r in sort_by_time(tables.changes()) if r.msg_ts <= as_of_ts
        ).items():
            if "profile" in (state := _live(records)):
                yield as_of_ts, user, ",".join(sorted(state)), *_extract_summary_fields(
                    state
                )


def member_change_log(tables):
    tracked_fields = [
        ("email", "phone", "address"),
        ("language", "timezone"),
        ("gdpr_consent", "marketing_consent"),
        ("kyc_status",),
    ]
    for (facet, user), records in _group_by_facet_and_user(tables.changes()).items():
        for name in tracked_fields[FACETS.index(facet)]:
            values = [
                None,
                *(as_text(typed(record.document, name)) for record in records),
            ]
            for record, (old_value, new_value) in zip(records, pairwise(values)):
                if old_value != new_value:
                    yield user, name, record.shard, record.log_offset, record.msg_ts, old_value, new_value


def kyc_status_transitions(tables):
    def get_status(record):
        return typed(record.document, "kyc_status")

    transitions = []
    for records in _group_by_user(
        r
        for r in sort_by_time(tables.changes("compliance"))
        if get_status(r) is not None
    ).values():
        transitions += pairwise(next(run) for _, run in groupby(records, get_status))
    for statuses, group in group_by_key(
        transitions, lambda transition: tuple(map(get_status, transition))
    ).items():
        total_duration = sum(after.msg_ts - before.msg_ts for before, after in group)
        yield *statuses, len(group), len(
            {before.user_id for before, _ in group}
        ), total_duration / len(group) / HOUR


def consent_periods(tables):
    for user, records in _group_by_user(
        sort_by_time(tables.changes("privacy"))
    ).items():
        run_starts = [
            next(run)
            for _, run in groupby(records, lambda record: has_consent(record.document))
        ]
        periods = [
            (start, end)
            for start, end in pairwise([*run_starts, None])
            if has_consent(start.document)
        ]
        for period_number, (start, end) in enumerate(periods, 1):
            end_reason = end and (
                "deleted"
                if end.deleted
                else "withdrawn" if has_refused_consent(end.document) else "unclear"
            )
            yield user, period_number, start.msg_ts, end and end.msg_ts, end_reason


def consented_users_daily(tables):
    records_by_day, consent_by_user, previous_users = (
        group_by_key(
            sort_by_time(tables.changes("privacy")),
            lambda record: micros_to_date(record.msg_ts),
        ),
        {},
        set(),
    )
    for day_offset in range(
        (max(records_by_day) - min(records_by_day)).days + 1 if records_by_day else 0
    ):
        day = min(records_by_day) + timedelta(day_offset)
        consent_by_user |= {
            record.user_id: has_consent(record.document)
            for record in records_by_day.get(day, ())
        }
        current_users = {user for user, granted in consent_by_user.items() if granted}
        yield day, len(current_users), len(current_users - previous_users), len(
            previous_users - current_users
        )
        previous_users = current_users


def consent_at_send_audit(tables):
    history_by_user = _group_by_user(sort_by_time(tables.changes("privacy")))
    for activity in tables.distinct("user_activity"):
        if activity.activity_type != "marketing_sent":
            continue
        if activity.user_id is None or activity.occurred_at is None:
            yield activity.activity_id, activity.user_id, "unknown", None
        elif records_as_of := [
            record
            for record in history_by_user.get(activity.user_id, ())
            if record.msg_ts <= activity.occurred_at
        ]:
            latest = records_as_of[-1]
            consent_status = (
                "deleted"
                if latest.deleted
                else "allowed" if has_consent(latest.document) else "not_consented"
            )
            yield activity.activity_id, activity.user_id, consent_status, latest.msg_ts
        else:
            yield activity.activity_id, activity.user_id, "no_record", None


def consent_policy_live_lookup(tables):
    lookup_flag = _build_flag_lookup(tables)
    for record in tables.changes("privacy"):
        privacy = _with_policy_flag(record.document, lookup_flag(record))
        outcome = "unchanged" if privacy is record.document else "policy"
        yield record.shard, record.log_offset, record.user_id, outcome, typed(
            privacy, POLICY_FLAG
        ), serialize_json(privacy)


def malformed_record_triage(tables):
    for record in tables.all_changes:
        value = get_field(record.row, record.facet)
        is_profile = record.facet == "profile"
        checks = [
            (record.row is MISSING, "payload_not_json", True),
            (kind(record.row) != "object", "payload_not_object", True),
            (
                isinstance(value, str) and parse(value) is MISSING,
                "document_not_json",
                is_profile,
            ),
            (kind(record.document) != "object", "document_not_object", is_profile),
            (
                is_profile and typed(record.document, "address") is None,
                "no_address",
                False,
            ),
        ]
        failures = [
            (reason, "quarantine" if is_fatal else "pass")
            for failed, reason, is_fatal in checks
            if failed
        ]
        if failures and not record.deleted:
            yield record.facet, record.shard, record.log_offset, record.user_id, *failures[
                0
            ], record.payload


def schema_drift_inventory(tables):
    object_records = [
        record for record in tables.changes() if kind(record.document) == "object"
    ]
    field_occurrences = [
        ((r.facet, name, kind(value)), r.user_id, r.msg_ts)
        for r in object_records
        for name, value in r.document.items()
    ]
    for key, group in group_by_key(field_occurrences, lambda entry: entry[0]).items():
        _, users, timestamps = zip(*group)
        yield *key, len(group), len(set(users)), min(timestamps), max(timestamps)


def feed_source_reconciliation(tables):
    for facet in FACETS:
        field_names = sorted(
            TYPED_FIELDS[facet] + (("name", "full_name") if facet == "profile" else ())
        )
        feed = {
            user: records[-1].document
            for user, records in _group_by_user(tables.changes(facet)).items()
            if not records[-1].deleted
        }
        source = tables.documents(facet)
        for user in feed.keys() ^ source.keys():
            yield facet, user, "feed_only" if user in feed else "source_only", None
        for user in feed.keys() & source.keys():
            mismatched_fields = ",".join(
                name
                for name in field_names
                if typed(feed[user], name) != typed(source[user], name)
            )
            yield facet, user, (
                "differs" if mismatched_fields else "same"
            ), mismatched_fields or None


def user_erasure(tables):
    counts_per_table = [
        Counter(first_non_null(event.id, event.key_id) for event in tables.events)
    ]
    for table_name in ("wide_updates", "policy_answers", "user_activity"):
        counts_per_table.append(
            Counter(row.user_id for row in tables.distinct(table_name))
        )
    for user, records in _group_by_user(tables.changes("profile")).items():
        if records[-1].deleted:
            yield user, records[-1].msg_ts, *(
                counts[user] for counts in counts_per_table
            )


def stream_contract_gate(tables):
    for key, records in _group_by_facet_and_user(tables.all_changes).items():
        valid_records = [
            r
            for r in records
            if r.deleted
            or (
                r.readable
                and not schemas.count_non_exempt_violations(r.facet, r.document)
            )
        ]
        latest_valid = valid_records[-1] if valid_records else None
        yield *key, len(valid_records), len(records) - len(
            valid_records
        ), latest_valid and latest_valid.log_offset, latest_valid is not records[-1]


def stream_change_throughput(tables):
    for key, rows in group_by_key(
        tables.rows("facet_changes"), lambda row: (row.topic, row.msg_ts // HOUR * HOUR)
    ).items():
        payloads = list(
            {(row.shard, row.log_offset): row.payload for row in rows}.values()
        )
        non_null_payloads = [payload for payload in payloads if payload is not None]
        malformed_count = sum(
            kind(parse(text)) != "object" for text in non_null_payloads
        )
        yield *key, len(rows), len(payloads), payloads.count(
            None
        ), malformed_count, len("".join(non_null_payloads).encode())


def stream_facet_completion(tables):
    for user, records in _group_by_user(
        record for record in sort_by_time(tables.changes()) if not record.deleted
    ).items():
        first_seen = {record.facet: record.msg_ts for record in reversed(records)}
        missing_facets = ",".join(sorted(set(FACETS) - set(first_seen)))
        facets_before_profile = ",".join(
            sorted(
                facet
                for facet in first_seen
                if first_seen[facet] < first_seen.get("profile", float("inf"))
            )
        )
        yield user, min(first_seen.values()), (
            None if missing_facets else max(first_seen.values())
        ), missing_facets, facets_before_profile


def stream_stale_overwrites(tables):
    for (facet, user), records in _group_by_facet_and_user(tables.changes()).items():
        max_updated_at = None
        for record in records:
            if (updated_at := as_micros(get_field(record.row, "updated_at"))) is None:
                continue
            if max_updated_at is not None and updated_at < max_updated_at:
                yield facet, record.shard, record.log_offset, user, updated_at, max_updated_at
            else:
                max_updated_at = updated_at


def stream_edit_bursts(tables):
    for user, records in _group_by_user(sort_by_time(tables.all_changes)).items():
        sessions = []
        for record in records:
            if not sessions or record.msg_ts - sessions[-1][-1].msg_ts > 5 * MINUTE:
                sessions.append([])
            sessions[-1].append(record)
        for session in sessions:
            yield user, session[0].msg_ts, session[-1].msg_ts, len(session), ",".join(
                sorted({r.facet for r in session})
            )


def stream_timezone_population(tables):
    states = [
        state
        for state in map(_live, _group_by_user(tables.changes()).values())
        if "profile" in state
    ]
    for timezone, group in group_by_key(
        states, lambda state: typed(state.get("preferences"), "timezone")
    ).items():
        if timezone is not None:
            yield timezone, len(group), sum(
                has_consent(state.get("privacy")) for state in group
            )
