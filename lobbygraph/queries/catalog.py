"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lobbygraph.queries import (
    features,
    feed,
    files,
    graph,
    learning,
    outcomes,
    partners,
    rounds,
    upkeep,
    walk,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            features,
            graph,
            walk,
            partners,
            upkeep,
            files,
            rounds,
            feed,
            learning,
            outcomes,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
