"""Job entry points. Each takes ``(spark, data_dir)``, where ``data_dir`` contains the tables defined in ``inputs``.

Jobs that write output also take ``out_dir``, which defaults to a new scratch directory. Each module has a matching
``*_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "ingest",
    "ratios",
    "cohorts",
    "reports",
    "audits",
    "amendments",
    "holdings",
    "system",
    "lending",
    "series",
    "models",
    "streams",
    "steps",
)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of a topic's module, in definition order."""
    module = importlib.import_module(f"{__name__}.{topic}")
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: fn
        for name, fn in functions.items()
        if fn.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
