"""Registry of runnable jobs."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("tallyhouse.plans", "tallyhouse.streaming")

_jobs: dict[str, Job] = {}
_load_jobs: set[Job] = set()


def job(function: Job) -> Job:
    """Register ``function(spark, source, **parameters)`` as a job under its function name."""
    _jobs[function.__name__] = function
    return function


def load_job(function: Job) -> Job:
    """Register a job whose main purpose is to write tables to its ``warehouse``."""
    _load_jobs.add(function)
    return job(function)


def is_load_job(function: Callable) -> bool:
    """Return whether the function was registered with ``load_job``."""
    return function in _load_jobs


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
