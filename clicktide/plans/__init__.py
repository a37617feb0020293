"""Predefined queries. Each takes a SparkSession and an archive directory, and returns a DataFrame.

Queries that write tables do so in a new directory under ``spark.checkpoint.dir``. A query that can
be expressed in SQL has a ``.sql`` file of the same name next to it; see ``get_reference_sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clicktide.plans import (
    estimates,
    feed,
    fraud,
    learning,
    live,
    network,
    reports,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (live, tables, feed, reports, fraud, network, estimates, learning)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL over the archive's tables, or None if it has none.

    The SQL is written for clarity rather than scale; tests validate the query results against it.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_archive_definitions(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_archive_definitions(statement: str) -> str:
    """Prepend the shared definitions in ``clicks.sql`` to a DuckDB statement."""
    definitions = Path(__file__).with_name("clicks.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{statement})"
