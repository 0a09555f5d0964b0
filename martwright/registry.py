"""Registry of the jobs available from the CLI."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = "plans quality incremental streaming web identity reports learning".split()

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, source_dir)`` as a job entry point.

    Jobs that write tables also accept ``warehouse_dir``. If it is omitted, they use a new warehouse
    under the cluster's checkpoint directory.
    """
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"martwright.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_JOBS)
