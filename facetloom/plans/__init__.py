"""Ready-to-run jobs.

Every public function in these modules takes a SparkSession and the input directory, and returns its
result as a DataFrame. Jobs that write tables also take an ``output`` directory, which defaults to a
new directory under ``spark.checkpoint.dir``.

Streaming jobs replay a retained log through their service in several batches. The service stops
after each batch and resumes from its checkpoint.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from facetloom.plans import (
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


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
