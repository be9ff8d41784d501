"""Discover the lake's queries: public functions that take a session and a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "producer",
    "bronze",
    "silver",
    "gold",
    "plans",
    "streaming",
    "reports",
    "sketches",
    "models",
)


def find_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in module order."""
    queries = {}
    for package in (importlib.import_module(f"cupel.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
