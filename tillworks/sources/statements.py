"""Run parameterized SQL statements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_statement(
    spark: SparkSession,
    statement: str,
    params: Mapping[str, Any] | Sequence[Any] = (),
    tables: Mapping[str, DataFrame] | None = None,
    first_only: bool = False,
) -> DataFrame:
    """Run a SQL statement, binding ``params`` to its ``:name`` or ``?`` markers without string interpolation.

    ``{name}`` references a DataFrame in ``tables``. If ``first_only`` is set, return at most one row.
    """
    sql_args = dict(params) if isinstance(params, Mapping) else list(params)
    result = spark.sql(statement, args=sql_args, **(tables or {}))
    return result.limit(1) if first_only else result
