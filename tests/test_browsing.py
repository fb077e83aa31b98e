"""Tests for projections, lookups, previews and grouped aggregations."""

import pytest
from pyspark.sql.functions import desc

from tests.support import assert_rows
from tillworks.operators import browsing, grouping
from tillworks.session import create_local_dataframe
from tillworks.sources.statements import run_statement


@pytest.fixture
def people(spark):
    rows = [(3, "AB", 22), (1, "ab ", 26), (2, "Ab", None), (4, None, 27)]
    return create_local_dataframe(spark, rows, "id long, code string, age int")


def test_project_selects_drops_and_renames_columns(people):
    projected_df = browsing.project(
        people,
        keep=["age", "code", "id"],
        drop=["code"],
        rename={"age": "Age in years"},
    )
    assert projected_df.columns == ["Age in years", "id"]
    with pytest.raises(ValueError, match="agee"):
        browsing.project(people, drop=["agee"])


@pytest.mark.parametrize(
    ("low", "high", "ids"),
    [(22, 26, {1, 3}), (None, 22, {3}), (26, None, {1, 4}), (None, None, {1, 3, 4})],
)
def test_range_filter_bounds_are_inclusive(people, low, high, ids):
    assert {
        row.id for row in browsing.filter_by_range(people, "age", low, high).collect()
    } == ids


def test_lookups_ignore_case_but_not_whitespace(people):
    assert_rows(browsing.first_match(people, "code", "aB", ["id"]), [(2, "Ab", None)])
    assert_rows(browsing.first_match(people, "id", 9, ["id"]), [])


def test_head_and_tail_number_rows_ascending_with_nulls_last(people):
    assert_rows(
        browsing.head(people, ["age"], 2).select("position", "id"), [(1, 3), (2, 1)]
    )
    assert_rows(
        browsing.tail(people, ["age"], 2).select("position", "id"), [(1, 4), (2, 2)]
    )
    assert_rows(browsing.tail(people, ["age"], 9), browsing.head(people, ["age"], 9))


def test_total_by_drops_null_keys_and_treats_null_amounts_as_zero(people):
    assert_rows(
        grouping.total_by(people, ["code"], "age", "years"),
        [("AB", 22), ("ab ", 26), ("Ab", 0)],
    )


def test_latest_by_preserves_nulls_in_latest_row(spark):
    updates_df = create_local_dataframe(
        spark,
        [(1, 1, "old"), (1, 2, None), (None, 3, "lost")],
        "id long, at long, name string",
    )
    assert_rows(grouping.latest_by(updates_df, ["id"], ["at"]), [(1, 2, None)])


def test_distinct_estimates_ignore_duplicates_order_and_partitioning(spark):
    unique_df = spark.range(60_000, numPartitions=1)
    duplicated_df = (
        unique_df.union(unique_df).repartition(7).sortWithinPartitions(desc("id"))
    )
    unique_estimate, duplicated_estimate = (
        df.agg(grouping.estimate_distinct_count("id")).first()[0]
        for df in (unique_df, duplicated_df)
    )
    assert unique_estimate == duplicated_estimate == pytest.approx(60_000, rel=0.03)


def test_distinct_estimates_count_empty_string_but_not_null(spark):
    df = create_local_dataframe(spark, [("",), (None,), ("a",), ("a",)], "x string")
    assert df.agg(grouping.estimate_distinct_count("x")).first()[0] == 2
    assert (
        df.filter("x IS NULL").agg(grouping.estimate_distinct_count("x")).first()[0]
        == 0
    )


def test_bound_parameters_prevent_sql_injection(spark, people):
    statement = "SELECT id FROM {people} WHERE code = ? OR age > ? ORDER BY id"
    tables = {"people": people}
    assert_rows(run_statement(spark, statement, ["x' OR '1'='1", 99], tables), [])
    assert_rows(run_statement(spark, statement, ["AB", 26], tables), [(3,), (4,)])
    assert_rows(
        run_statement(spark, statement, ["AB", 26], tables, first_only=True), [(3,)]
    )
