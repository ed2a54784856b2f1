"""Registry of built-in jobs. Each takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_REGISTRY: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for package in map(import_module, ("skuloom.plans", "skuloom.streaming")):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))


def get_equivalent_sql(function: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the landed tables, or None if it has none."""
    package = function.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{function.__name__}.sql"
    return sql_file.read_text() if sql_file.is_file() else None
