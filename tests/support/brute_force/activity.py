"""Reference implementations of the activity log jobs."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo, available_timezones

from tests.support.brute_force.tables import group_by_key
from tests.support.data import DAY, SECOND
from tests.support.json_values import first_non_null, typed


def _filter_by_type(activities, *activity_types: str) -> list:
    return [
        activity for activity in activities if activity.activity_type in activity_types
    ]


def _get_activities_with_user(tables) -> list:
    return [
        activity
        for activity in tables.distinct("user_activity")
        if activity.user_id is not None
    ]


def _steps(activities) -> tuple:
    initiated, completed = (
        len(_filter_by_type(activities, f"conversion_{step}"))
        for step in ("initiated", "completed")
    )
    rate = (
        (Decimal(completed) / initiated).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        if initiated
        else None
    )
    return initiated, completed, rate


def get_dated_logins(tables) -> list:
    return [
        login
        for login in _filter_by_type(_get_activities_with_user(tables), "login")
        if login.occurred_at is not None
    ]


def stream_engagement_metrics(tables):
    for user_id, activities in group_by_key(
        _get_activities_with_user(tables), lambda activity: activity.user_id
    ).items():
        login_times = [
            login.occurred_at for login in _filter_by_type(activities, "login")
        ]
        yield user_id, len(login_times), *_steps(activities)[:2], max(
            set(login_times) - {None}, default=None
        )


def user_engagement_metrics(tables):
    return (row[:2] for row in stream_engagement_metrics(tables))


def active_user_metrics(tables):
    preferences = tables.documents("preferences")
    active_user_ids = {
        a.user_id for a in _filter_by_type(_get_activities_with_user(tables), "login")
    }
    users_by_timezone = group_by_key(
        active_user_ids, lambda user_id: typed(preferences.get(user_id), "timezone")
    )
    return (
        (timezone, len(user_ids))
        for timezone, user_ids in users_by_timezone.items()
        if timezone is not None
    )


def conversion_metrics(tables):
    initiated, completed, rate = _steps(tables.distinct("user_activity"))
    yield completed, initiated, rate


def conversion_by_preference(tables):
    preferences = tables.documents("preferences")
    groups = {}
    for event in _filter_by_type(
        tables.distinct("user_activity"), "conversion_initiated", "conversion_completed"
    ):
        user_preferences = preferences.get(event.user_id)
        for channel in set(
            typed(user_preferences, "notification_channels") or ["none"]
        ):
            groups.setdefault(
                (
                    first_non_null(typed(user_preferences, "language"), "unknown"),
                    channel,
                ),
                [],
            ).append(event)
    return ((*key, *_steps(events)) for key, events in groups.items())


def daily_active_users_local(tables):
    preferences = tables.documents("preferences")
    valid_timezones = {name for name in available_timezones() if "/" in name}

    def get_timezone_and_local_date(login) -> tuple:
        preferred_timezone = typed(preferences.get(login.user_id), "timezone")
        timezone = (
            preferred_timezone if preferred_timezone in valid_timezones else "UTC"
        )
        return (
            timezone,
            datetime.fromtimestamp(
                login.occurred_at // SECOND, ZoneInfo(timezone)
            ).date(),
        )

    for key, logins in group_by_key(
        get_dated_logins(tables), get_timezone_and_local_date
    ).items():
        yield *key, len({login.user_id for login in logins}), len(logins)


def stream_conversion_matching(tables):
    valid_events = [
        a
        for a in tables.distinct("user_activity")
        if a.conversion_id is not None and a.occurred_at is not None
    ]
    for conversion_id, events in group_by_key(
        valid_events, lambda event: event.conversion_id
    ).items():
        if start_events := _filter_by_type(events, "conversion_initiated"):
            first_start = min(
                start_events, key=lambda event: (event.occurred_at, event.activity_id)
            )
            completion_times = (
                event.occurred_at
                for event in _filter_by_type(events, "conversion_completed")
            )
            completed_at = min(
                (
                    time
                    for time in completion_times
                    if 0 <= time - first_start.occurred_at <= DAY
                ),
                default=None,
            )
            yield conversion_id, first_start.user_id, first_start.occurred_at, completed_at, completed_at is not None


def conversion_attribution(tables):
    timestamped_messages = (
        message
        for message in _filter_by_type(
            _get_activities_with_user(tables), "marketing_sent"
        )
        if message.occurred_at is not None
    )
    messages_by_user = group_by_key(
        timestamped_messages, lambda message: message.user_id
    )
    for completion in _filter_by_type(
        tables.distinct("user_activity"), "conversion_completed"
    ):
        candidates = [
            (message.occurred_at, message.activity_id, message.channel)
            for message in messages_by_user.get(completion.user_id, ())
            if completion.occurred_at is not None
            and 0 <= completion.occurred_at - message.occurred_at <= 7 * DAY
        ]
        sent_at, message_id, channel = max(candidates, default=(None, None, None))
        yield completion.activity_id, completion.user_id, message_id, sent_at, channel
