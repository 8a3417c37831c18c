"""Registry of the jobs available from the command line."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from spinney import plans, streaming

_JOB_REGISTRY: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function taking ``(spark, data_dir)`` as a job under its own name."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def get_registered_jobs() -> dict[str, Callable[..., DataFrame]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))
