"""Job entry points that read a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

Input files are never modified. Jobs that publish output write to a temporary store under
``spark.checkpoint.dir``, which exists for the lifetime of the application. To persist the output,
call the plan with your own store or use the CLI.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    "loading",
    "feed",
    "integrity",
    "maintenance",
    "summary",
    "dashboard",
    "analysis",
    "streams",
    "record_steps",
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in _TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
