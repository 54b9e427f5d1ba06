"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starkeep.ingest import queries as ingest
from starkeep.maintenance import queries as maintenance
from starkeep.models import queries as models
from starkeep.plans import queries as plans
from starkeep.quality import queries as quality
from starkeep.reports import queries as reports
from starkeep.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, plans, quality, maintenance, reports, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
