"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from threadtone import plans, streaming

Query = Callable[..., DataFrame]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame


def discover_queries() -> dict[str, Query]:
    """Return all batch and streaming jobs callable as ``query(spark, data_dir)``, in name order."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: function for name, function in functions if _is_query(function)
            }
    return dict(sorted(queries.items()))
