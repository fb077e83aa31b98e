"""Tests for distributed row numbers and running totals against a local sort."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from tests.support import LARGE_DATA_CONFIG, assert_rows, executed_plan, settings
from tillworks.operators import browsing, ranking
from tillworks.session import create_local_dataframe

GROUPS = (None, "a", "b")


@pytest.fixture(
    params=[{}, LARGE_DATA_CONFIG], ids=["one block", "many blocks"], autouse=True
)
def blocks(spark, request):
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = rng.sample(range(-(10**12), 10**12), 600)
    return [
        (key, rng.choices(GROUPS, [1, 8, 1])[0], rng.randint(-3, 5)) for key in keys
    ]


@pytest.fixture
def table(spark, rows):
    return create_local_dataframe(
        spark, rows, "key long, team string, score int"
    ).repartition(5)


def test_row_numbers_follow_sort_order(table, rows):
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected = [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    assert_rows(ranking.with_position(table, [desc("score"), "key"]), expected)


def test_row_numbers_restart_per_group_including_null_group(table, rows):
    groups = [sorted(row for row in rows if row[1] == team) for team in GROUPS]
    expected = [
        (*row, row_number, len(group))
        for group in groups
        for row_number, row in enumerate(group, 1)
    ]
    assert_rows(
        ranking.with_position(table, ["key"], within=["team"], size="members"), expected
    )


def test_running_totals(table, rows):
    expected = []
    for team in GROUPS:
        group_rows = sorted(row for row in rows if row[1] == team)
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals, strict=True)
        ]
    assert_rows(
        ranking.with_running_total(
            table, ["key"], "score", "so_far", ["team"], total="all"
        ),
        expected,
    )


def test_empty_input_returns_expected_columns(table):
    ranked_df = ranking.with_position(
        table.filter("key = 0"), ["key"], within=["team"], size="members"
    )
    assert ranked_df.columns == ["key", "team", "score", "position", "members"]
    assert ranked_df.count() == 0


def test_small_group_limit_is_applied_before_shuffle(table):
    top_df = ranking.top_rows_per_group(table, ["team"], ["key"], 3)
    assert "Partial" in next(
        line
        for line in executed_plan(top_df).splitlines()[::-1]
        if "WindowGroupLimit" in line
    )
    assert_rows(
        top_df,
        ranking.top_rows_per_group(table, ["team"], ["key"]).filter("position <= 3"),
    )


def test_large_limits_use_distributed_ranking(table, monkeypatch):
    top_df = ranking.top_rows(table, ["key"], 7)
    group_top_df = ranking.top_rows_per_group(table, ["team"], ["key"], 7)
    monkeypatch.setattr(ranking, "MAX_TOP_ROWS", 2)
    monkeypatch.setattr(ranking, "MAX_GROUP_LIMIT", 2)
    assert_rows(ranking.top_rows(table, ["key"], 7), top_df)
    assert_rows(ranking.top_rows_per_group(table, ["team"], ["key"], 7), group_top_df)


def test_pagination_includes_each_row_exactly_once(table, rows):
    expected = [
        (*row, *divmod(index, 7), len(rows)) for index, row in enumerate(sorted(rows))
    ]
    assert_rows(browsing.paginate(table, ["key"], 7), expected)


@pytest.mark.parametrize("offset", [0, 3, 598, 600, 20_000])
def test_page_applies_offset_and_limit(table, rows, offset):
    expected = [(row_number, *row) for row_number, row in enumerate(sorted(rows), 1)][
        offset : offset + 3
    ]
    assert_rows(browsing.page(table, ["key"], offset, 3), expected)
