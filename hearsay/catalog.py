"""Catalog of built-in queries and their reference SQL.

A query is a function of ``(spark, data_dir)`` in a package's ``queries`` module. If its result can be expressed
exactly in SQL, the adjacent ``sql`` directory contains a DuckDB statement with the same name. The SQL is not
used in production; it documents the expected result, and the tests validate the query against it.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = [
    f"hearsay.{name}"
    for name in ("operators", "jobs", "streaming", "analytics", "curation", "learning")
]
_USES_DIRECTIVE = "-- uses:"


def queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (import_module(f"{package}.queries") for package in _PACKAGES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_for(name: str) -> str | None:
    """Return a query's reference SQL with dependencies resolved, or None if it has none.

    The statement reads from views named after the input tables.
    """
    sql = _read_sql_file(name)
    return sql and resolve_sql_dependencies(sql)


def resolve_sql_dependencies(sql: str) -> str:
    """Prepend the files listed in a statement's ``-- uses:`` directive as common table expressions.

    ``a as b`` substitutes file ``a`` for ``b``, including in dependencies listed later.
    """
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for line in statement.splitlines():
            for dependency in (
                line.removeprefix(_USES_DIRECTIVE).split(",")
                if line.startswith(_USES_DIRECTIVE)
                else ()
            ):
                file_name = dependency.split()[0]
                cte_name = dependency.split()[-1]
                if cte_name not in ctes:
                    body = _read_sql_file(file_name)
                    collect_dependencies(body)
                    ctes[cte_name] = body

    collect_dependencies(sql)
    definitions = ",\n".join(
        f"{name} AS (\n{body})" for name, body in {**ctes, "result": sql}.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"


def _read_sql_file(name: str) -> str | None:
    files = (resources.files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next(
        (file.read_text(encoding="utf-8") for file in files if file.is_file()), None
    )
