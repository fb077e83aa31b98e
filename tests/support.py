"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import inspect
import math
import uuid
from collections.abc import Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillworks.session import create_local_dataframe
from tillworks.sources.schemas import TABLE_COLUMNS, schema_of
from tillworks.sources.warehouse import Warehouse

# Disable partition coalescing and automatic broadcast joins so that small inputs are planned like large ones.
LARGE_DATA_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@dataclass(frozen=True)
class MemoryWarehouse(Warehouse):
    content: Mapping[str, DataFrame]

    def read(self, name):
        return self.content[name]


def create_business_table(spark, name, rows):
    """Create a DataFrame with the table's declared schema from tuples or dicts. Missing dict keys become null."""
    row_tuples = [
        tuple(map(row.get, TABLE_COLUMNS[name])) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_dataframe(spark, row_tuples, schema_of(name))


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def executed_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def task_metrics(spark, action):
    """Run the action and return the metrics of every task it launches."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    task_lists = (
        jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    ]


def assert_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to about nine significant digits."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(actual, expected, strict=True):
        assert len(found) == len(wanted) and all(
            map(_same, found, wanted)
        ), f"{found} instead of {wanted}"


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's schema and rows match the result of running the query in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows(df, expected.fetchall())


def public_functions(module):
    members = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in members
        if func.__module__ == module.__name__ and name[0] != "_"
    }


def _sorted_rows(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows),
        key=lambda row: [f"{v:.7g}" if isinstance(v, float) else repr(v) for v in row],
    )


def _same(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
