"""Pure-Python reference implementations of the jobs with exact results. They share no code with the jobs.

Each implementation has the same name as its job, takes ``Tables``, and yields the expected rows as tuples.
"""

from __future__ import annotations

from facetloom.plans import get_jobs
from tests.support.brute_force import (
    activity,
    addresses,
    event_log,
    facet_log,
    source_rows,
)
from tests.support.brute_force.tables import Tables

EXPECTED = {
    name: getattr(module, name)
    for name in get_jobs()
    for module in (activity, addresses, event_log, facet_log, source_rows)
    if hasattr(module, name)
}

__all__ = ["EXPECTED", "Tables"]
