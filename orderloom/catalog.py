"""Registry of named queries. Each takes a SparkSession and an input table directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import queries as jobs
from orderloom.models import queries as models
from orderloom.plans import queries as plans
from orderloom.quality import queries as quality
from orderloom.reports import queries as reports
from orderloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, jobs, quality, reports, streaming, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
