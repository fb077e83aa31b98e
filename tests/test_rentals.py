"""Tests for rental reports and account matching, using a small handwritten dataset."""

from decimal import Decimal

import pytest

from tests.support import (
    MemoryWarehouse,
    assert_rows,
    create_business_table,
    connect_duckdb,
    settings,
)
from tillworks.operators.kmeans import Centroids
from tillworks.plans.accounts import jobs as account_jobs
from tillworks.plans.rentals import activity, jobs, queries, sql
from tillworks.plans.rentals.activity import RentalTables
from tillworks.plans.segments.behaviour import category_mix
from tillworks.session import create_local_dataframe

# All names, addresses and tokens are synthetic test data.
TABLES = {
    "rental_customer": [
        (1, "bea", "Ash", "b@example.com"),
        (2, "Al", None, None),
        (3, "Cy", "Idle", None),
    ],
    "film": [
        (10, "Noon", Decimal("0.99")),
        (11, "NOON", Decimal("4.99")),
        (12, "", None),
    ],
    "inventory": [(100, 10), (101, 11), (102, 12), (103, 99), (104, None)],
    "rental": [
        (1, 100, 1),
        (2, 100, 1),
        (3, 101, 1),
        (4, 100, 2),
        (5, 102, 2),
        (6, 103, 2),
        (7, 104, 2),
    ]
    + [(8, None, 2), (9, 100, None), (10, 100, 77)],
    "category": [(1, "Action"), (2, "action"), (3, "Drama")],
    "film_category": [(10, 1), (10, 2), (11, 2), (11, 3)],
    "retail_account": [
        (5, "customer", "a@example.com", "t1"),
        (2, "customer", "a@example.com", "t1"),
    ]
    + [(9, "employee", "a@example.com", "t1"), (3, "employee", None, "t2")],
    "customer": [(1, "One", 7), (2, "Two", 99), (3, "Three", 7), (4, "Idle", 7)],
    "orders": [
        (1, 0.005),
        (1, 0.005),
        (2, 0.02),
        (3, float("nan")),
        (88, 1e6),
        (None, 1e6),
    ],
    "nation": [(7, "PERU")],
}


@pytest.fixture
def warehouse(spark):
    return MemoryWarehouse(
        spark,
        {
            name: create_business_table(spark, name, rows)
            for name, rows in TABLES.items()
        },
    )


def test_customer_features_average_over_rentals_and_default_to_zero(warehouse):
    expected = [
        (1, "bea Ash", 3, 2, 6.97 / 3, 1.5),
        (2, None, 5, 3, 0.99, 5 / 3),
        (3, "Cy Idle", 0, 0, 0.0, 0.0),
    ]
    assert_rows(activity.customer_features(RentalTables.load(warehouse)), expected)


@pytest.mark.parametrize("broadcast_limit", ["-1", "1m"])
def test_category_mix_handles_null_unmatched_and_duplicate_ids(
    spark, warehouse, broadcast_limit
):
    customers_df, rentals_df, inventory_df = warehouse.tables(
        "rental_customer", "rental", "inventory"
    )
    film_rows = [
        (10, None, ["Action", "action", None]),
        (12, None, []),
        (None, None, ["Lost"]),
        *[(11, None, ["Drama"])] * 2,
    ]
    films_df = create_local_dataframe(
        spark,
        film_rows,
        "film_id bigint, rental_rate decimal(4,2), categories array<string>",
    )
    customers_df = customers_df.union(customers_df.filter("customer_id = 2"))
    centroids = Centroids(["total_rentals"], [(4,), (5,)])
    spark.catalog.clearCache()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        mix_df = category_mix(
            RentalTables(customers_df, rentals_df, inventory_df, films_df), centroids
        )
        assert_rows(
            mix_df,
            [
                (0, "action", 2, 1, 50.0),
                (0, "drama", 2, 1, 50.0),
                (1, "action", 2, 2, 100.0),
            ],
        )
        assert_rows(
            category_mix(
                RentalTables(customers_df, rentals_df.limit(0), inventory_df, films_df),
                centroids,
            ),
            [],
        )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_ranks_only_known_customers_with_rentals(warehouse, output):
    assert_rows(
        jobs.rank_renters(warehouse, output)["customers"],
        [(2, None, 5, 1), (1, "bea Ash", 3, 2)],
    )


def test_title_match_is_case_insensitive_and_null_names_sort_first(warehouse, output):
    renters_df = jobs.list_film_renters(warehouse, output, " noon ")["customers"]
    assert_rows(
        renters_df,
        [(2, "Noon", None, None, 1, 1), (1, "NOON", "bea Ash", "b@example.com", 3, 2)],
    )


def test_blank_titles_and_categories_match_nothing(warehouse, output):
    assert_rows(jobs.list_film_renters(warehouse, output, " ")["customers"], [])
    assert_rows(jobs.list_category_renters(warehouse, output, "")["customers"], [])


def test_loads_categories_from_bridge_table(warehouse, output):
    renters_df = jobs.list_category_renters(warehouse, output, "ACTION")["customers"]
    assert_rows(
        renters_df.select("customer_id", "category_name"),
        [(1, "Action"), (2, "Action")],
    )


def test_duplicate_film_categories_do_not_double_count_rentals(warehouse):
    tables = RentalTables.load(warehouse, categories=True)
    assert_rows(
        activity.category_customers(tables),
        [("action", 1, 3, 2), ("drama", 1, 1, 1), ("action", 2, 1, 1)],
    )
    assert_rows(
        activity.category_audiences(tables), [("action", 4, 2), ("drama", 1, 1)]
    )


def test_approx_category_audience_is_within_tolerance(spark, data_dir):
    statement = f"SELECT category, count(*), count(DISTINCT customer_id) FROM {sql.CATEGORY_RENTALS} GROUP BY ALL"
    exact_counts = sorted(connect_duckdb(data_dir).sql(statement).fetchall())
    expected = [
        (name, rentals, pytest.approx(customers, rel=0.05, abs=2))
        for name, rentals, customers in exact_counts
    ]
    assert (
        sorted(map(tuple, queries.approx_category_audience(spark, data_dir).collect()))
        == expected
    )


def test_account_match_requires_exact_email_and_password_hash(spark, warehouse, output):
    credentials = [
        (1, "a@example.com", "t1"),
        (2, "A@example.com", "t1"),
        (3, "a@example.com", "t2"),
        (4, None, "t2"),
    ]
    warehouse.content["probes"] = create_local_dataframe(
        spark, credentials, "probe int, email string, password_hash string"
    )
    matches_df = account_jobs.resolve_accounts(warehouse, output, "probes")["matches"]
    assert_rows(
        matches_df,
        [(1, 2, 9, True), *[(probe_id, None, None, False) for probe_id in (2, 3, 4)]],
    )


def test_invoices_are_rounded_before_summing_and_null_totals_rank_last(
    warehouse, output
):
    top_df = account_jobs.find_top_customers(warehouse, output)["customers"]
    total = Decimal("0.02")
    assert_rows(
        top_df,
        [
            (1, 1, "One", "PERU", total),
            (2, 2, "Two", None, total),
            (3, 3, "Three", "PERU", None),
        ],
    )
