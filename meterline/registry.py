"""Registry of all queries that run on a data directory, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs import queries as jobs
from meterline.models import queries as models
from meterline.plans import queries as plans
from meterline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules by name. Each takes a SparkSession and a data directory."""
    return {
        name: function
        for module in (plans, jobs, streaming, models)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
