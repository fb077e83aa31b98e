"""Behavioural customer segmentation and segment profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, count, count_distinct, desc

from tillworks.functions.numbers import safe_ratio
from tillworks.operators.grouping import drop_null_keys, with_percent
from tillworks.operators.joins import fits_broadcast
from tillworks.operators.kmeans import Centroids, Clustering, fit_kmeans
from tillworks.operators.ranking import top_rows_per_group
from tillworks.plans.rentals import activity
from tillworks.plans.rentals.activity import RentalTables
from tillworks.sources.scratch import checkpoint_dataframe

SHOPPER_FEATURES = ("purchases", "categories", "avg_price", "repeat_ratio")


def shopper_features(purchases: DataFrame) -> DataFrame:
    """Compute ``SHOPPER_FEATURES`` per customer, mirroring the rental features with categories instead of films."""
    customer_aggregates = (
        drop_null_keys(purchases, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchases"),
            count_distinct("category").alias("categories"),
            safe_ratio(F.sum("price"), count("price")).alias("avg_price"),
        )
    )
    return customer_aggregates.withColumn(
        "repeat_ratio", safe_ratio("purchases", "categories")
    )


def segment_customers(
    customers: DataFrame, features: Sequence[str], k: int, seed: int
) -> tuple[DataFrame, Clustering]:
    """Return the customers with their ``cluster``, and the k-means result. Features are computed only once."""
    customers = checkpoint_dataframe(customers)
    (clustering,) = fit_kmeans(customers, [(features, k)], seed)
    return clustering.centroids.assign(customers), clustering


def summary(members: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each cluster's ``customers`` count and feature means, rounded half to even to two decimals."""
    means = (bround(avg(name), 2).alias(name) for name in features)
    return members.groupBy("cluster").agg(count("*").alias("customers"), *means)


def rank_members_by_activity(members: DataFrame, limit: int | None = None) -> DataFrame:
    """Assign ``position`` within each cluster by rentals, then distinct films, keeping the top ``limit`` if set."""
    order_by = [desc("total_rentals"), desc("unique_films"), "customer_id"]
    return top_rows_per_group(members, ["cluster"], order_by, limit)


def category_mix(tables: RentalTables, centroids: Centroids) -> DataFrame:
    """Compute ``rentals``, ``customers`` and ``percent`` of segment rentals per segment and film category.

    If Spark broadcasts the films, the features, category counts and their join share one shuffle by customer.
    It runs after the per-film aggregation, so even a high-volume account contributes only one row per film.
    """
    film_rental_counts = activity.rentals_by_film(tables)
    if fits_broadcast(tables.films.select("film_id", "rental_rate", "categories")):
        film_rental_counts = film_rental_counts.repartition("customer_id")
    # Persist because a checkpoint would hide the partitioning from the planner. Lost blocks are recomputed.
    film_rental_counts.persist(StorageLevel.DISK_ONLY)
    try:
        assignments = centroids.assign(
            activity.customer_features(tables, film_rental_counts)
        ).select("customer_id", "cluster")
        # A shuffle hash join avoids sorting. Besides its counts, a task holds only its partition's (ID, cluster) pairs.
        assignments = checkpoint_dataframe(assignments).hint("shuffle_hash")
        category_counts = (
            activity.rentals_by_category(film_rental_counts, tables.films)
            .join(assignments, "customer_id")
            .groupBy("cluster", "category")
            .agg(F.sum("times_rented").alias("rentals"), count("*").alias("customers"))
        )
        return with_percent(checkpoint_dataframe(category_counts), "rentals", "cluster")
    finally:
        film_rental_counts.unpersist()
