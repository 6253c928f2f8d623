"""Job discovery. A job is a ``plans`` or ``streaming`` function whose first parameters are ``(spark, source_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from giftferry import plans, streaming


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "source_dir"]


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed and sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return dict(sorted(jobs.items()))
