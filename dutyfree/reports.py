"""Registry of built-in queries. Each takes a SparkSession and a data folder and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("flights", "visits", "plans", "streaming", "models", "sources")


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [import_module(f"dutyfree.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }
