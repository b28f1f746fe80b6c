"""Registry of the jobs that run on a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from skyledger import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Discover the functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if has_job_signature and function.__module__ == module.name:
                    registry[name] = function
    return registry
