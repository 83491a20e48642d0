"""Registry of predefined queries, discovered from the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ledger",
    "metrics",
    "rosters",
    "reports",
    "audits",
    "models",
    "plans",
    "streaming",
)


def queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions in ``packages`` (all packages by default), keyed by name.

    Each query takes a SparkSession and an extract directory.
    """
    modules = (
        import_module(f"tallybook.{package}.queries")
        for package in packages or PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
