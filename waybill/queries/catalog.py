"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from waybill.queries import dashboard, exports, feed, models, orders, streams

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("waybill.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (exports, orders, dashboard, feed, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference SQL for each query with an exact result. The SQL is not optimized for scale."""
    sql_files = (file for file in _SQL_DIR.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): with_shared_views(file.read_text("utf-8"))
        for file in sql_files
    }


def with_shared_views(statement: str) -> str:
    """Prepend the ``sql/shared`` views listed in the statement's ``-- uses:`` lines as CTEs."""
    views = _resolve_shared_views(statement)
    if not views:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_shared_views(statement: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for view_names in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in view_names.split(", "):
            body = (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
            views |= {**_resolve_shared_views(body), name: body}
    return views
