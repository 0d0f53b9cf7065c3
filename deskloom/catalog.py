"""Registry of the queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from deskloom.plans.dashboard import queries as dashboard
from deskloom.plans.insights import queries as insights
from deskloom.plans.intake import queries as intake
from deskloom.plans.learning import queries as learning
from deskloom.plans.meetings import queries as meetings
from deskloom.plans.scoring import queries as scoring
from deskloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (dashboard, insights, intake, scoring, meetings, learning, streaming)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(*MODULES)
