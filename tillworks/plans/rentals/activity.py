"""Customer rental aggregations and behavioural features.

Rentals are aggregated per customer before joining the customer table, so a high-volume account
does not skew the join. The inventory join uses unaggregated rentals and relies on adaptive query execution
to split partitions skewed by popular items. Spark broadcasts any of the other tables that are small enough.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    transform,
    zeroifnull,
)

from tillworks.functions.numbers import safe_ratio
from tillworks.functions.text import equals_ignoring_case, full_name
from tillworks.operators.grouping import (
    count_by,
    estimate_distinct_count,
    drop_null_keys,
)
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import with_position
from tillworks.sources.warehouse import Warehouse

BEHAVIOUR_FEATURES = (
    "total_rentals",
    "unique_films",
    "avg_rental_rate",
    "repeat_ratio",
)


@dataclass(frozen=True)
class RentalTables:
    """The customer, rental, inventory and film source tables."""

    customers: DataFrame
    rentals: DataFrame
    inventory: DataFrame
    films: DataFrame

    @classmethod
    def load(cls, warehouse: Warehouse, categories: bool = False) -> RentalTables:
        """Read the tables. If ``categories`` is set and films lack that column, build it from the bridge table."""
        customers, rentals, inventory, films = warehouse.tables(
            "rental_customer", "rental", "inventory", "film"
        )
        if categories and "categories" not in films.columns:
            films = with_category_lists(
                films, *warehouse.tables("film_category", "category")
            )
        return cls(customers, rentals, inventory, films)


def with_category_lists(
    films: DataFrame, bridge: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add a small ``categories`` array to each film from a film-to-category bridge table."""
    film_categories = bridge.join(categories, "category_id")
    return films.join(
        film_categories.groupBy("film_id").agg(collect_set("name").alias("categories")),
        "film_id",
        "left",
    )


def select_customer_details(customers: DataFrame) -> DataFrame:
    """Select each customer's ID, ``customer_name`` and email."""
    return customers.select("customer_id", full_name().alias("customer_name"), "email")


def rank_customers_by_rentals(customers: DataFrame, rentals: DataFrame) -> DataFrame:
    """Rank customers with rentals by descending rental count (``number_of_total``), adding ``position``."""
    rental_counts = count_by(rentals, ["customer_id"]).join(customers, "customer_id")
    renters = rental_counts.select(
        "customer_id", full_name().alias("name"), col("count").alias("number_of_total")
    )
    return with_position(renters, [desc("number_of_total"), "customer_id"])


def renters_of_title(tables: RentalTables, title: str) -> DataFrame:
    """Return a title's renters and their rental counts. Matching ignores case; a blank title returns no rows."""
    films = tables.films.filter(_matches_search_term(col("title"), title)).select(
        "film_id", "title"
    )
    renters = _aggregate_renters(
        tables,
        films,
        F.min("title").alias("film_title"),
        count("*").alias("times_rented"),
    )
    return renters.select(
        "customer_id",
        "film_title",
        "customer_name",
        "email",
        "times_rented",
        "position",
    )


def renters_of_category(tables: RentalTables, category: str) -> DataFrame:
    """Return a category's distinct renters. Matching ignores case; a blank category returns no rows."""
    matched_category = array_min(
        F.filter("categories", lambda name: _matches_search_term(name, category))
    )
    films = tables.films.select("film_id", matched_category.alias("entry")).filter(
        "entry IS NOT NULL"
    )
    return _aggregate_renters(tables, films, F.min("entry").alias("category_name"))


def rentals_by_film(tables: RentalTables) -> DataFrame:
    """Compute ``times_rented`` per customer and film; ``film_id`` is null for rentals with no inventory match."""
    rentals = drop_null_keys(tables.rentals, ["customer_id"]).join(
        tables.inventory, "inventory_id", "left"
    )
    return rentals.groupBy("customer_id", "film_id").agg(
        count("*").alias("times_rented")
    )


def customer_features(
    tables: RentalTables, film_rental_counts: DataFrame | None = None
) -> DataFrame:
    """Return each customer's name and ``BEHAVIOUR_FEATURES``, which are zero for customers with no rentals.

    Pass ``film_rental_counts`` to reuse an existing ``rentals_by_film`` result.
    """
    film_rental_counts = (
        rentals_by_film(tables) if film_rental_counts is None else film_rental_counts
    )
    customer_aggregates = (
        film_rental_counts.join(
            tables.films.select("film_id", "rental_rate"), "film_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            F.sum("times_rented").alias("rentals"),
            count("film_id").alias("films"),
            expr("sum(times_rented * rental_rate)").alias("rate_sum"),
            expr("sum(times_rented) FILTER (WHERE rental_rate IS NOT NULL)").alias(
                "rated_rentals"
            ),
        )
    )
    all_customers = select_customer_details(tables.customers).join(
        customer_aggregates, "customer_id", "left"
    )
    return all_customers.select(
        "customer_id", "customer_name", *features_from_aggregates()
    )


def features_from_aggregates() -> list[Column]:
    """Build ``BEHAVIOUR_FEATURES`` from a customer's ``rentals``, ``films``, ``rate_sum`` and ``rated_rentals``."""
    return [
        zeroifnull("rentals").alias("total_rentals"),
        zeroifnull("films").alias("unique_films"),
        safe_ratio("rate_sum", "rated_rentals").alias("avg_rental_rate"),
        safe_ratio("rentals", "films").alias("repeat_ratio"),
    ]


def rentals_by_category(film_rental_counts: DataFrame, films: DataFrame) -> DataFrame:
    """Compute ``times_rented`` and ``unique_films`` per lower-cased category and customer, including unknown IDs."""
    return (
        _explode_categories(film_rental_counts, films)
        .groupBy("category", "customer_id")
        .agg(
            F.sum("times_rented").alias("times_rented"),
            count("*").alias("unique_films"),
        )
    )


def category_customers(tables: RentalTables) -> DataFrame:
    """Return ``rentals_by_category`` for all categories, keeping only customers in the customer table."""
    category_counts = rentals_by_category(rentals_by_film(tables), tables.films)
    return category_counts.join(tables.customers, "customer_id", "left_semi").select(
        *category_counts.columns
    )


def category_audiences(tables: RentalTables) -> DataFrame:
    """Count ``rentals`` and estimate distinct ``customers`` per category, without building customer lists."""
    rentals = tables.rentals.select("customer_id", "inventory_id")
    matched_rentals = lookup_join(
        rentals, tables.customers.select("customer_id"), ["customer_id"], "left_semi"
    )
    return (
        _explode_categories(
            matched_rentals.join(tables.inventory, "inventory_id"), tables.films
        )
        .groupBy("category")
        .agg(
            count("*").alias("rentals"),
            estimate_distinct_count("customer_id").alias("customers"),
        )
    )


def _matches_search_term(column: Column, search_term: str) -> Column:
    return (
        equals_ignoring_case(column, search_term.strip())
        if search_term.strip()
        else lit(False)
    )


def _aggregate_renters(
    tables: RentalTables, films: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate each customer's rentals of the given films and assign ``position`` by customer name."""
    film_inventory = tables.inventory.join(films, "film_id")
    customer_aggregates = (
        tables.rentals.join(film_inventory, "inventory_id")
        .groupBy("customer_id")
        .agg(*agg_exprs)
    )
    renters = customer_aggregates.join(
        select_customer_details(tables.customers), "customer_id"
    )
    return with_position(renters, [lower("customer_name"), "customer_id"])


def _explode_categories(df: DataFrame, films: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct lower-cased category of its film."""
    categories = array_distinct(transform(array_compact("categories"), lower))
    return df.join(
        films.select("film_id", explode(categories).alias("category")), "film_id"
    )
