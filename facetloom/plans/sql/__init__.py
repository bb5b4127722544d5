"""DuckDB reference queries for the jobs, over views named after the input tables.

Each constant is named after its job. The queries favour readability over performance: they document the
expected results, and the tests compare job output against them. Jobs that compute approximations, train models,
or return JSON with unspecified formatting have no query. Times are returned as timezone-naive UTC timestamps.
"""

from __future__ import annotations

from facetloom.plans import get_jobs
from facetloom.plans.sql import (
    addresses,
    consent,
    facet_topics,
    history,
    identity,
    marketing,
    merged_events,
    quality,
    source_tables,
    wide_store,
)

MODULES = (
    source_tables,
    facet_topics,
    merged_events,
    history,
    wide_store,
    addresses,
    consent,
    quality,
    marketing,
    identity,
)


def get_statements() -> dict[str, str]:
    """Return the reference query for each job that has one, keyed by job name."""
    constants = {
        name: value for module in MODULES for name, value in vars(module).items()
    }
    return {
        name: constants[name.upper()]
        for name in get_jobs()
        if name.upper() in constants
    }
