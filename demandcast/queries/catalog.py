"""Discovery of queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from demandcast.queries import (
    encodings,
    features,
    forecasts,
    panels,
    scoring,
    spatial,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            panels,
            features,
            spatial,
            encodings,
            scoring,
            forecasts,
            streams,
            training,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no SQL equivalent."""
    sql_module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(sql_module_name), query.__name__.upper(), None)
        if find_spec(sql_module_name)
        else None
    )
