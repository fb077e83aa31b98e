"""Tests that every predefined query with a SQL equivalent matches DuckDB's result on the same tables."""

from importlib import import_module

import pytest

from tests.rough_tables import write_dirty_tables
from tests.support import LARGE_DATA_CONFIG, assert_matches_sql, public_functions
from tillworks.session import run_concurrently

SUBJECT_AREAS = (
    "purchases",
    "pricing",
    "transactions",
    "rentals",
    "segments",
    "students",
    "accounts",
)


def iter_queries_with_sql():
    for area in SUBJECT_AREAS:
        sql_module = import_module(f"tillworks.plans.{area}.sql")
        for name, query in public_functions(
            import_module(f"tillworks.plans.{area}.queries")
        ).items():
            if hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def rough_data_dir(small_data_dir, tmp_path_factory):
    dirty_data_dir = str(tmp_path_factory.mktemp("rough"))
    write_dirty_tables(small_data_dir, dirty_data_dir)
    return dirty_data_dir


@pytest.fixture(scope="module")
def spark_as_if_large(spark):
    session = spark.newSession()
    for key, value in LARGE_DATA_CONFIG.items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(
    spark, spark_as_if_large, data_dir, rough_data_dir, query, statement
):
    def check_sample_tables():
        assert_matches_sql(query(spark, data_dir), statement, data_dir)

    def check_dirty_tables():
        assert_matches_sql(
            query(spark_as_if_large, rough_data_dir), statement, rough_data_dir
        )

    run_concurrently(spark, [check_sample_tables, check_dirty_tables])
