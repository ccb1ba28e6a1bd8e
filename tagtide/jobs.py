"""Discover built-in jobs and load their equivalent SQL queries."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tagtide import models, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]

_SHARED_SQL_DIR = Path(plans.__file__).parent / "sql" / "shared"


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir)`` functions defined in job modules, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name. Imported jobs are excluded."""
    members = vars(module).items()
    return {
        name: job
        for name, job in members
        if _is_job(job) and job.__module__ == module.__name__
    }


def load_equivalent_sql(job: Job) -> str | None:
    """Load the job's equivalent DuckDB query, or return None if it cannot be expressed in SQL.

    The query runs on the input tables and is stored in ``sql/<job>.sql`` next to the job's module.
    Each ``<<name>>`` placeholder expands to the common table expressions in ``shared/<name>.sql``.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_sql_includes(path) if path.exists() else None


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    )


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"<<(\w+)>>",
        lambda match: _expand_sql_includes(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        sql,
    )
