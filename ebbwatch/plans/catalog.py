"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ebbwatch.plans import billing, churn, drift, fraud, sales, segments, streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sales, churn, billing, drift, segments, fraud, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return a formatted listing of each query's name and docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
