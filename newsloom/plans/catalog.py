"""Registry of the predefined queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_AREAS_WITH_SQL = (
    "archive copies headlines indexes messages searches sentiment vectors".split()
)
_AREAS = [*_AREAS_WITH_SQL, "models", "samples"]


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Every public function defined in an area module is a query."""
    modules = [importlib.import_module(f"{__package__}.{area}") for area in _AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the DuckDB SQL for each query that has a matching uppercase constant."""
    modules = [
        importlib.import_module(f"{__package__}.{area}_sql") for area in _AREAS_WITH_SQL
    ]
    return {
        name: getattr(module, name.upper())
        for name in queries()
        for module in modules
        if hasattr(module, name.upper())
    }
