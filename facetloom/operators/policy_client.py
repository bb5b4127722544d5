"""Look up the do-not-sell flag for privacy changes, from the live policy service or its response log."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from facetloom.operators.consent import answered_flag
from facetloom.operators.relational import lookup_join
from facetloom.operators.timeline import as_of_join
from facetloom.sources.workspace import materialize

PolicyClient = Callable[[int], tuple[int | None, str | None]]
"""Returns the status code and response body for a user. The code is None if the request did not complete."""

Policy = Callable[[DataFrame], DataFrame]
"""Adds ``flag`` to deduplicated, narrow changes with ``user_id`` and ``msg_ts``; null without a usable response."""

TIMEOUT_SECONDS = 3.0
TASKS, CALLS_PER_TASK = 8, 16


def make_http_client(
    url: str, timeout: float = TIMEOUT_SECONDS, open_url: Callable = urlopen
) -> PolicyClient:
    """Create a client that sends ``GET <url>?userId=<id>``, with ``timeout`` as the connect and read timeout."""

    def fetch_policy(user_id: int) -> tuple[int | None, str | None]:
        try:
            with open_url(
                f"{url}{'&' if '?' in url else '?'}userId={user_id}", timeout=timeout
            ) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    return fetch_policy


def make_live_policy(
    client: PolicyClient, *, tasks: int = TASKS, calls_per_task: int = CALLS_PER_TASK
) -> Policy:
    """Create a policy that calls the service from the executors, once per change.

    Concurrency is capped at ``tasks * calls_per_task`` requests, so a large cluster cannot overload
    the service. Results are materialized so that downstream steps and their retries do not repeat requests.
    """

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                responses = list(pool.map(client, batch["user_id"].to_pylist()))
                status_codes = pa.array([code for code, _ in responses], pa.int32())
                bodies = pa.array([body for _, body in responses], pa.string())
                yield batch.append_column("status_code", status_codes).append_column(
                    "response", bodies
                )

    def with_flag(changes: DataFrame) -> DataFrame:
        schema = f"{changes.schema.toDDL()}, status_code int, response string"
        responses = changes.repartition(tasks, *changes.columns).mapInArrow(
            fetch_responses, schema
        )
        return materialize(
            responses.select(*changes.columns, answered_flag().alias("flag"))
        )

    return with_flag


def make_logged_policy(responses: DataFrame) -> Policy:
    """Create a policy for replays that uses the latest logged response as of each change."""

    def with_flag(changes: DataFrame) -> DataFrame:
        user_responses = lookup_join(
            responses, changes.select("user_id").distinct(), "user_id", "left_semi"
        )
        flags = user_responses.select(
            "user_id", "answered_at", "answer_id", answered_flag().alias("flag")
        )
        flags = flags.withColumnRenamed("answered_at", "msg_ts")
        return as_of_join(changes, flags, "user_id", "msg_ts").select(
            *changes.columns, "in_force.flag"
        )

    return with_flag


def choose_policy(
    read_responses: Callable[[], DataFrame],
    url: str | None,
    client: PolicyClient | None,
    tasks: int,
) -> Policy:
    """Use the live service if a client or URL is given; otherwise fall back to the logged responses."""
    if client or url:
        return make_live_policy(client or make_http_client(url), tasks=tasks)
    return make_logged_policy(read_responses())
