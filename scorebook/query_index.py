"""Registry of queries by name. Each query takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.analysis import queries as analysis
from scorebook.operators.dashboard import queries as dashboard
from scorebook.operators.documents import queries as documents
from scorebook.operators.models import queries as models
from scorebook.operators.quality import queries as quality
from scorebook.operators.reports import queries as reports
from scorebook.plans import queries as jobs
from scorebook.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            jobs,
            documents,
            reports,
            dashboard,
            analysis,
            quality,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
