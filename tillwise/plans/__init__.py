"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Parameters are keyword arguments that default to the retail chain's standard values. Jobs that write
tables take an ``output_dir`` or ``model_dir``, defaulting to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains reference SQL for the jobs' output.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in this package's modules, keyed by name."""
    entries = [entry for entry in pkgutil.iter_modules(__path__) if not entry.ispkg]
    modules = [import_module(f"{__name__}.{entry.name}") for entry in entries]
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
