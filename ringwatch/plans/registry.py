"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringwatch.plans import (
    analysts,
    deliveries,
    features,
    graph,
    ledger,
    streams,
    tracking,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ledger,
    deliveries,
    graph,
    features,
    tracking,
    analysts,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
