"""Registry of queries by name, with reference SQL for those that have exact results.

The SQL targets DuckDB, over views named after the input tables. It shares no code with the Spark
plans, so tests can compare the two implementations. A `{name}` placeholder expands to the SQL file
of that name as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from ledgerline.queries import (
    cleaning,
    conversion,
    ingestion,
    predictions,
    publishing,
    quality,
    sales,
    streams,
)

_QUERY_MODULES = (
    ingestion,
    cleaning,
    conversion,
    publishing,
    quality,
    sales,
    predictions,
    streams,
)
_SQL_FOLDER = files(__package__) / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def plain_sql() -> dict[str, str]:
    """Return the reference SQL for each query with an exact result, keyed by name."""
    names_with_sql = (
        name for name in all_queries() if (_SQL_FOLDER / f"{name}.sql").is_file()
    )
    return {name: _expand_sql_template(name) for name in names_with_sql}


def _expand_sql_template(name: str) -> str:
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{_expand_sql_template(match[1])})",
        template,
    )
