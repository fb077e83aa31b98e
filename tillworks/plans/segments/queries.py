"""Predefined queries for customer profiling, segmentation and reporting on stored segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tillworks.functions import numbers
from tillworks.operators import distributions, profiling
from tillworks.operators.kmeans import Centroids
from tillworks.plans.rentals.activity import (
    BEHAVIOUR_FEATURES,
    RentalTables,
    customer_features,
)
from tillworks.plans.segments import behaviour, demographics, jobs
from tillworks.plans.segments.demographics import FEATURE_SETS, FEATURES
from tillworks.sources.scratch import scratch_path
from tillworks.sources.warehouse import ParquetWarehouse, load_table

# Predefined renter segments: occasional, regular, heavy, and shared accounts.
BEHAVIOUR_SEGMENTS = Centroids(
    BEHAVIOUR_FEATURES,
    [(4, 4, 2.8, 1), (25, 22, 2.9, 1.2), (81, 64, 3, 1.3), (500, 300, 3, 2)],
)

# Predefined mall customer segments, by age, income and spending score.
DEMOGRAPHIC_SEGMENTS = Centroids(
    FEATURES,
    [
        (24, 30, 75),
        (28, 63, 52),
        (35, 101, 80),
        (45, 105, 20),
        (50, 29, 22),
        (60, 62, 47),
    ],
)

# Initial centroids for refinement: the corners and centre of the income and spending score plane.
INCOME_SCORE_INITIAL_CENTROIDS = [(20, 30), (20, 70), (50, 50), (80, 30), (80, 70)]


def customer_scores_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of mall customer id, age, income and spending score."""
    return demographics.distinct_scores(*_load_mall_tables(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join mall customer records to their spending scores without deduplicating."""
    return demographics.profiles(*_load_mall_tables(spark, data_dir))


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of customer age, income and spending score."""
    return profiling.describe(customer_scores_distinct(spark, data_dir), FEATURES)


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ratio of spending score to income (in thousands) to each score record, or 0 where undefined."""
    ratio = numbers.safe_ratio("spending_score", "annual_income")
    return load_table(spark, data_dir, "customer_spend_score").withColumn(
        "score_per_income", ratio
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 32-bin density histograms of customer age, income and spending score."""
    return distributions.histogram(customer_scores_distinct(spark, data_dir), FEATURES)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact kernel density estimates of customer age, income and spending score."""
    return distributions.density_curve(
        customer_scores_distinct(spark, data_dir), FEATURES
    )


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-means inertia for k from 1 to 10 on three feature sets, to help choose the number of segments."""
    return demographics.elbow_table(
        spark, demographics.fit_elbow(customer_scores_distinct(spark, data_dir))
    )


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment and silhouette of each mall customer with complete features, for the best k from 2 to 10."""
    return jobs.choose_segment_count(
        ParquetWarehouse(spark, data_dir), scratch_path(spark, "choice")
    )["members"]


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine five initial centroids on income and spending score, and return them with cluster size and inertia."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output = scratch_path(spark, "refined")
    return jobs.refine_segments(
        warehouse, output, FEATURE_SETS["income_score"], INCOME_SCORE_INITIAL_CENTROIDS
    )["centroids"]


def demographic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment mall customers with complete features by age and score, by income and score, and by all three."""
    return jobs.segment_demographics(
        ParquetWarehouse(spark, data_dir), scratch_path(spark, "segments")
    )["members"]


def export_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customer profiles partitioned into six segments, and read them back."""
    return jobs.export_segments(
        ParquetWarehouse(spark, data_dir), scratch_path(spark, "export")
    )["members"]


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental customer's features, behaviour segment and rank within the segment."""
    return jobs.segment_renters(
        ParquetWarehouse(spark, data_dir), scratch_path(spark, "renters")
    )["members"]


def segment_report(
    spark: SparkSession, data_dir: str, search: str = " AN ", k: int = 4
) -> DataFrame:
    """Rank the rental customers matching a search within each segment, and join a per-segment summary of matches."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output = scratch_path(spark, "matches")
    release = jobs.segment_renters(warehouse, output, k, search=search)
    summary = release["summary"].selectExpr(
        "cluster",
        "customers",
        "total_rentals AS avg_rentals",
        "unique_films AS avg_unique",
    )
    members = release["members"]
    return members.join(broadcast(summary), "cluster").select(
        *members.columns, *summary.columns[1:]
    )


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mall shopper's purchase features and behaviour segment."""
    return jobs.segment_shoppers(
        ParquetWarehouse(spark, data_dir), scratch_path(spark, "shoppers")
    )["members"]


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature means of each predefined behaviour segment."""
    return behaviour.summary(
        _assign_behaviour_segments(spark, data_dir), BEHAVIOUR_FEATURES
    )


def top_members_per_cluster(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the most active renters per predefined behaviour segment, or rank all of them if ``limit`` is None."""
    return behaviour.rank_members_by_activity(
        _assign_behaviour_segments(spark, data_dir), limit
    ).select(
        "cluster",
        col("position").cast("long" if limit is None else "int"),
        "customer_id",
        "customer_name",
        "total_rentals",
        "unique_films",
        "repeat_ratio",
    )


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each predefined behaviour segment's rentals by film category."""
    tables = RentalTables.load(ParquetWarehouse(spark, data_dir), categories=True)
    return behaviour.category_mix(tables, BEHAVIOUR_SEGMENTS)


def _load_mall_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return ParquetWarehouse(spark, data_dir).tables(
        "mall_customer", "customer_spend_score"
    )


def _assign_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return BEHAVIOUR_SEGMENTS.assign(
        customer_features(RentalTables.load(ParquetWarehouse(spark, data_dir)))
    )
