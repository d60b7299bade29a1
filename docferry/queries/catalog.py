"""Discover the built-in queries and look them up by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import docferry.queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions from every module in the query subpackages, keyed by name."""
    packages = [
        module
        for module in _import_submodules(docferry.queries)
        if hasattr(module, "__path__")
    ]
    queries = {
        name: function
        for package in packages
        for module in _import_submodules(package)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
    return dict(sorted(queries.items()))


def _import_submodules(package: ModuleType) -> list[ModuleType]:
    entries = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    return [importlib.import_module(entry.name) for entry in entries]


def expected_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no fixed expected result."""
    package = query.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / f"{query.__name__}.sql"
    return (
        sql_file.read_text(encoding="utf-8")
        if sql_file and sql_file.is_file()
        else None
    )
