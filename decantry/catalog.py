"""Job discovery and lookup of the reference SQL that defines each job's expected output."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from decantry import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Find the public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query over the input tables that matches the job's default output.

    The query is read from ``<job name>.sql`` next to the job's module. Jobs with approximate or
    model-based results have no reference SQL and return None.
    """
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := resources.files(package) / f"{job.__name__}.sql").is_file()
    ):
        return None
    return with_shared_ctes(sql_file.read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a SELECT to form a complete statement."""
    return (resources.files(plans) / "common_tables.sql").read_text(
        encoding="utf-8"
    ) + query
