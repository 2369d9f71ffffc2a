"""Registry of built-in queries. Each takes a session and data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assaylake.analytics import queries as analytics
from assaylake.learning import queries as learning
from assaylake.plans import queries as plans
from assaylake.quality import queries as quality
from assaylake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (plans, quality, analytics, streaming, learning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_query_summary(name: str) -> str:
    """Return the first line of the named query's docstring."""
    return inspect.getdoc(QUERIES[name]).partition("\n")[0]
