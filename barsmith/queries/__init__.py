"""Built-in queries: each takes a Spark session and a folder of tables and returns a DataFrame.

Queries that run a job write its tables to a new scratch folder that exists for the lifetime of
the application. To persist the tables, call the job directly with your own output folder.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barsmith.queries import (
    futures,
    history,
    quotes,
    responses,
    saved,
    series,
    streams,
    symbols,
    trades,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            futures,
            history,
            quotes,
            responses,
            saved,
            series,
            streams,
            symbols,
            trades,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }
