"""Look up the available queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kiosklens.queries import (
    forecasts,
    insights,
    quality,
    responses,
    sessions,
    snapshots,
    star,
    streams,
    summaries,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sessions,
    star,
    summaries,
    responses,
    snapshots,
    warehouse,
    forecasts,
    quality,
    insights,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public query module functions that take ``(spark, tables)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
