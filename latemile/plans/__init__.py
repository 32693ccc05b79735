"""Named queries. Each takes a SparkSession and a directory of source tables, and returns a DataFrame.

A query only wires source tables to a transformation or job. Queries that run a job write to a scratch
warehouse and return the job's main output; to persist the outputs, call the job with your own target.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from latemile.plans import geography, ingest, lateness, mart, model, profiling

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            profiling,
            mart,
            lateness,
            geography,
            model,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
