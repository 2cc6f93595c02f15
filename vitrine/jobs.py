"""Discovers the built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from vitrine import plans


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all job modules in ``vitrine.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.name.endswith("_sql"):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs
