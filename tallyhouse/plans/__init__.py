"""Predefined queries over a directory of raw tables, each a function taking ``(spark, data_dir)``.

They apply the operators and jobs to one retailer's tables, using the dates in :mod:`settings`. Jobs write
to new tables in the cluster's shared directory and return the written data. The ``*_SQL`` constant next to each
query is an independent reference implementation in DuckDB SQL, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query in this package, keyed by function name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(__path__)
        if module.name != "settings"
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{module_name}")
            for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
