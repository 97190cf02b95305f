"""Registry of named queries and their equivalent SQL."""

import re
from collections.abc import Callable
from importlib.resources import files
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from weightbook.queries import (
    analytics,
    audits,
    batch,
    charts,
    portfolios,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (batch, charts, streams, audits, analytics, portfolios, steps)
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = files(__package__) / "sql"


def has_equivalent_sql(name: str) -> bool:
    """Return whether the query has an equivalent SQL file.

    Queries that are approximate, fit a model, count files or have a dynamic schema do not.
    """
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_equivalent_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively expanding each ``${other}`` into that file's query."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"({load_equivalent_sql(match[1])})", sql
    )
