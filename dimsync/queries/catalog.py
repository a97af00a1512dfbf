"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dimsync.queries import (
    audits,
    dimensions,
    facts,
    messages,
    monitoring,
    routing,
    sync,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (sync, messages, routing, dimensions, facts, audits, monitoring)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
