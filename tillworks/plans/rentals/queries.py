"""Predefined queries on the rental tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, explode, when

from tillworks.functions.text import matches_search
from tillworks.operators.browsing import union_with_label
from tillworks.plans.rentals import activity
from tillworks.plans.rentals.activity import RentalTables
from tillworks.sources.statements import run_statement
from tillworks.sources.warehouse import ParquetWarehouse, load_table

SEARCHES = (" AN ", "^1", "")

# The last two would cause a syntax error or SQL injection if interpolated into a statement.
TITLES = ("amber abacus", "AMBER ABACUS'S HEIR", "x' OR '1'='1")

TITLE_DEMAND_STATEMENT = """
    SELECT count(*) AS rentals, count(DISTINCT customer_id) AS customers
    FROM {film} JOIN {inventory} USING (film_id) JOIN {rental} USING (inventory_id)
    WHERE lower(title) = lower(:title)
"""


def rentals_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with rentals, ranked by rental count."""
    return activity.rank_customers_by_rentals(
        *ParquetWarehouse(spark, data_dir).tables("rental_customer", "rental")
    )


def customers_by_film(
    spark: SparkSession, data_dir: str, title: str = " amber abacus "
) -> DataFrame:
    """Return the customers who rented a title, with their rental counts, numbered in name order."""
    return activity.renters_of_title(_load_rental_tables(spark, data_dir), title)


def customers_by_category(
    spark: SparkSession, data_dir: str, category: str = "Action"
) -> DataFrame:
    """Return the customers who rented any film in a category, numbered in name order."""
    return activity.renters_of_category(
        _load_rental_tables(spark, data_dir, categories=True), category
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rental count, distinct film count, average rental rate and repeat ratio."""
    return activity.customer_features(_load_rental_tables(spark, data_dir))


def customer_category_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals and distinct films per category and customer."""
    return activity.category_customers(
        _load_rental_tables(spark, data_dir, categories=True)
    )


def approx_category_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals and estimate distinct customers per category."""
    return activity.category_audiences(
        _load_rental_tables(spark, data_dir, categories=True)
    )


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's full name and email. The name is null if the first or last name is null."""
    return activity.select_customer_details(
        load_table(spark, data_dir, "rental_customer")
    )


def search_customers(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = SEARCHES
) -> DataFrame:
    """Find the customers whose name or ID matches each search pattern, in a single scan."""
    matches = array(
        *(
            when(matches_search(pattern, "customer_name", "customer_id"), pattern)
            for pattern in patterns
        )
    )
    matched_pattern = explode(array_compact(matches)).alias("search")
    return full_name(spark, data_dir).select(
        matched_pattern, "customer_id", "customer_name"
    )


def sql_with_params(
    spark: SparkSession, data_dir: str, titles: Sequence[str] = TITLES
) -> DataFrame:
    """Count rentals and distinct customers for each title using a parameterised SQL statement."""
    table_names = ("film", "inventory", "rental")
    tables = dict(
        zip(
            table_names,
            ParquetWarehouse(spark, data_dir).tables(*table_names),
            strict=True,
        )
    )
    results = {
        title: run_statement(spark, TITLE_DEMAND_STATEMENT, {"title": title}, tables)
        for title in titles
    }
    return union_with_label(results, "title")


def _load_rental_tables(
    spark: SparkSession, data_dir: str, categories: bool = False
) -> RentalTables:
    return RentalTables.load(ParquetWarehouse(spark, data_dir), categories)
