"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# The packages that define jobs, in pipeline order.
PACKAGES = (
    "plans",
    "ingest",
    "cleansing",
    "star",
    "cube",
    "reports",
    "quality",
    "market",
    "models",
    "streaming",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions of a package's `queries` module. Each takes a session and a data directory."""
    module = importlib.import_module(f"flatstar.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_jobs() -> dict[str, Job]:
    """Return the jobs of all packages, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
