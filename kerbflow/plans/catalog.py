"""Discover jobs by name for the CLI and the tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbflow import plans

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the functions under ``kerbflow.plans`` that take ``(spark, data_dir, ...)``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and parameters(function)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs_by_name[name] = function
    return jobs_by_name


def parameters(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
