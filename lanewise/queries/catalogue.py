"""Look up built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from lanewise.queries import (
    checks,
    intake,
    models,
    operations,
    processing,
    streams,
    summaries,
    tracks,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files(__package__) / "sql"
_SHARED_SQL_NAME = "shared_definitions"


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            intake,
            processing,
            checks,
            summaries,
            tracks,
            models,
            streams,
            operations,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_statements() -> dict[str, str]:
    """Return DuckDB statements keyed by query name. They read views named after the input tables.

    These are simple reference implementations, not optimised for scale, that the tests compare
    the queries against. Columns that depend on the run time are omitted.
    """
    files = [file for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")]
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files
    }
    shared_sql = sql_by_name.pop(_SHARED_SQL_NAME)
    return {
        name: f"{shared_sql}\nSELECT * FROM (\n{sql})"
        for name, sql in sorted(sql_by_name.items())
    }
