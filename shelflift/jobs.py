"""Job discovery. A job is a public function with the signature ``job(spark, source_dir, **options)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelflift import (
    ingest,
    insights,
    layers,
    models,
    plans,
    quality,
    reports,
    segments,
    stock,
    streaming,
    web,
)

Job = Callable[..., DataFrame]

_PACKAGES = (
    ingest,
    layers,
    reports,
    plans,
    segments,
    quality,
    insights,
    stock,
    web,
    models,
    streaming,
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. Jobs are detected by signature and need no registration."""
    jobs = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and _is_job(name, func)
    }


def _is_job(name: str, func: Callable) -> bool:
    leading_params = list(inspect.signature(func).parameters)[:2]
    return not name.startswith("_") and leading_params == ["spark", "source_dir"]
