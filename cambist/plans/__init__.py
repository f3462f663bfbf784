"""Predefined queries over a directory of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Those
that run a job or a stream write to a new scratch directory, then read back and return the output.

Where a result can be expressed in plain SQL, a ``<NAME>_SQL`` reference query follows the function.
It targets DuckDB in UTC and favours clarity over speed. The tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    "ingest",
    "transform",
    "curation",
    "market",
    "runs",
    "metrics",
    "alarms",
    "audit",
)


def all_plans() -> dict[str, Plan]:
    """Return all predefined queries, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _PLAN_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
