"""Tests for query plan properties that matter at scale: data skew, column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    LARGE_DATA_CONFIG,
    assert_rows,
    executed_plan,
    settings,
    task_metrics,
)
from tillworks.operators.joins import find_hot_keys, fits_broadcast, lookup_join
from tillworks.operators.ranking import with_position, with_running_total
from tillworks.plans.accounts.matching import match_accounts
from tillworks.plans.purchases import queries as purchases
from tillworks.plans.rentals.activity import RentalTables, customer_features
from tillworks.plans.segments.behaviour import category_mix
from tillworks.plans.segments.demographics import distinct_scores, profiles
from tillworks.plans.segments.queries import BEHAVIOUR_SEGMENTS
from tillworks.plans.students import queries as students
from tillworks.plans.transactions.orders import (
    latest_order_lines,
    lines_of_orders_within_range,
)

NUM_ROWS = 30_000

# Lower the thresholds so adaptive query execution (AQE) treats a partition of a few kilobytes as skewed.
AGGRESSIVE_SKEW_JOIN_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def large(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 7."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key"
    )


def max_partition_fraction(df):
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_find_hot_keys_returns_only_skewed_keys(spark, skewed):
    assert find_hot_keys(skewed, ["key"]) == {
        spark.sql("SELECT xxhash64(7L)").first()[0]: pytest.approx(1 / 3, 0.01)
    }
    assert (
        find_hot_keys(skewed, ["id"]) == find_hot_keys(skewed.limit(0), ["key"]) == {}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    left_df = skewed.union(skewed.selectExpr("0", "NULL"))
    lookup_df = spark.range(0, 2000).selectExpr("int(id div 2) AS key", "id AS value")
    assert_rows(
        lookup_join(left_df, lookup_df, ["key"], how),
        left_df.join(lookup_df, "key", how),
    )


def build_order_lines_query(skewed_df):
    lines_df = skewed_df.selectExpr(
        "key AS order_id",
        "id AS product_id",
        "0.0 AS unit_price",
        "1 quantity",
        "0 discount",
    )
    return lines_of_orders_within_range(lines_df, 0, 1)


def build_latest_deliveries_query(skewed_df):
    return latest_order_lines(
        skewed_df.selectExpr(
            "id", "key AS order_id", "'a.csv' AS file_path", "1 AS modified_at"
        )
    )


def accounts(skewed_df):
    df = skewed_df.selectExpr(
        "id",
        "'customer' AS account_type",
        "string(key) AS email",
        "string(key) password_hash",
    )
    return match_accounts(df, df)


def build_positions_query(skewed_df):
    return with_position(
        skewed_df.withColumn("hot", col("key") == 7), ["key", "id"], within=["hot"]
    )


def build_running_totals_query(skewed_df):
    return with_running_total(skewed_df, ["key", "id"], "id", "so_far")


def test_aqe_applies_skew_join_to_hot_inventory_id(spark, skewed):
    keys_df = spark.range(NUM_ROWS)
    tables = RentalTables(
        customers=keys_df.selectExpr(
            "id AS customer_id", "'' AS first_name", "'' AS last_name", "'' AS email"
        ),
        rentals=skewed.selectExpr("key AS inventory_id", "xxhash64(id) AS customer_id"),
        inventory=keys_df.selectExpr("id + 1 AS inventory_id", "id % 50 AS film_id"),
        films=keys_df.selectExpr("id AS film_id", "0.99 AS rental_rate"),
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONFIG):
        assert re.search(
            r"Join\(skew=true\) \[inventory_id",
            executed_plan(customer_features(tables)),
        )


def test_fits_broadcast_respects_session_threshold(spark):
    assert not fits_broadcast(spark.range(10))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert fits_broadcast(spark.range(10)) and not fits_broadcast(
            spark.range(NUM_ROWS)
        )


def test_category_mix_avoids_shuffle_fan_out_and_customer_skew(spark, skewed):
    keys_df, mix_rows = spark.range(NUM_ROWS), []
    tables = RentalTables(
        customers=spark.range(1000).selectExpr(
            "id AS customer_id", "'' AS first_name", "'' AS last_name", "'' AS email"
        ),
        rentals=skewed.selectExpr("id AS inventory_id", "key % 1000 AS customer_id"),
        inventory=keys_df.selectExpr(
            "id AS inventory_id", "pmod(xxhash64(id), 200) AS film_id"
        ),
        films=spark.range(200).selectExpr(
            "id AS film_id",
            "0.99 AS rental_rate",
            "array('a', 'b', string(id)) AS categories",
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        tasks = task_metrics(
            spark,
            lambda: mix_rows.extend(category_mix(tables, BEHAVIOUR_SEGMENTS).collect()),
        )
    assert sum(row.rentals for row in mix_rows) == 3 * NUM_ROWS
    # Rentals and inventory are shuffled once; the per-film counts (two thirds as many rows) are shuffled twice.
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        < 3.5 * NUM_ROWS
    )
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < NUM_ROWS / 3


@pytest.mark.parametrize("pairing", [distinct_scores, profiles])
def test_aqe_applies_skew_join_to_hot_customer_id(spark, skewed, pairing):
    customers_df = spark.range(NUM_ROWS).selectExpr(
        "id", "id + 1 AS customer_id", "'' name", "'' gender", "id % 70 AS age"
    )
    scores_df = skewed.selectExpr(
        "key AS customer_id", "sqrt(id) AS annual_income", "1D AS spending_score"
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONFIG):
        assert "Join(skew=true)" in executed_plan(pairing(customers_df, scores_df))


@pytest.mark.parametrize(
    ("query", "scanned", "pushed"),
    [
        (purchases.age_distribution, "struct<age:int>", "GreaterThanOrEqual(age,30)"),
        (
            purchases.category_spending,
            "struct<category:string,price:decimal(12,2)>",
            "IsNotNull(category)",
        ),
        (
            students.filter_range,
            "struct<id:bigint,code:string,name:string,age:int>",
            "LessThanOrEqual(age,26)",
        ),
        (
            students.ingest_attachments,
            "struct<file_path:string,content:binary>",
            "StartsWith(file_path,avatars/)",
        ),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, small_data_dir, query, scanned, pushed
):
    plan = executed_plan(query(spark, small_data_dir))
    assert f"ReadSchema: {scanned}" in plan
    assert pushed in plan
