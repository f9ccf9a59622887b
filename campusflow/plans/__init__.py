"""Runnable jobs: each takes ``(spark, location, **params)`` and returns a DataFrame.

``catalog()`` lists them by name for tools that run every job.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = ("payables", "vendors", "transit", "roster", "students", "hierarchy", "load_checks", "streams")


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Job name -> job function, over all job modules."""
    import importlib

    jobs: dict[str, Callable[..., DataFrame]] = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"campusflow.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "location"]:
                    jobs[name] = fn
    return jobs


__all__ = ["SparkSession", "catalog"]
