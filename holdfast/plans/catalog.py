"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast import plans


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's jobs by name: public functions that take ``(spark, data_dir, ...)`` and return a DataFrame."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_defined_in_module = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if is_defined_in_module and not name.startswith("_") and _is_job(member):
                jobs_by_name[name] = member
    return jobs_by_name
