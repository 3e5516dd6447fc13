"""Predefined jobs and queries over the tables in `sources.tables`, grouped by topic.

A plan is a function of `(spark, data_dir)` that returns a DataFrame. Plans that also write tables
or reports take an `output_dir`. If a plan can be expressed in plain SQL, the equivalent DuckDB
statement is stored next to it in a file of the same name, and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame


def get_plan_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    plans = {}
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if module.name.endswith((".jobs", ".queries")):
            module_functions = (
                member for member in members if member[1].__module__ == module.name
            )
            plans |= {
                name: plan
                for name, plan in module_functions
                if not name.startswith("_")
            }
    return plans


def get_sql_statements() -> dict[str, str]:
    """Return the available DuckDB statements, keyed by plan name."""
    topic_dirs = (
        entry for entry in resources.files(__name__).iterdir() if entry.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for topic_dir in topic_dirs
        for file in topic_dir.iterdir()
        if file.name.endswith(".sql")
    }
