"""Registry of built-in queries. Each takes a SparkSession and a directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import queries as incremental
from tillhouse.jobs import queries as jobs
from tillhouse.models import queries as models
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (jobs, quality, reports, incremental, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
