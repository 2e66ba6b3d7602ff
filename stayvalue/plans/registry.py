"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayvalue.plans import (
    catalog,
    collection,
    learning,
    loads,
    prices,
    quality,
    rankings,
    searches,
    stays,
    steps,
    streams,
    valuation,
)

QUERY_MODULES = (*(collection, catalog, valuation, rankings, stays, prices, quality),)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
