"""Predefined queries on the purchase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, count

from tillworks.functions.dates import date_pieces
from tillworks.operators import browsing, distributions, grouping, profiling
from tillworks.operators.browsing import decimals_as_doubles
from tillworks.plans.purchases import jobs
from tillworks.plans.purchases.reports import (
    DIMENSIONS,
    REPORTS,
    report,
    with_parsed_date,
    with_sales_amount,
)
from tillworks.sources.scratch import scratch_path
from tillworks.sources.warehouse import ParquetWarehouse, load_table

FROM_AGE, TO_AGE = 30, 50
PREVIEW_ROWS = 5


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per gender, ranked by descending count."""
    return grouping.ranked_counts(_load_purchases(spark, data_dir), "gender")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per product category, ranked by descending count."""
    return grouping.ranked_counts(_load_purchases(spark, data_dir), "category")


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per payment method, ranked by descending count."""
    return grouping.ranked_counts(_load_purchases(spark, data_dir), "payment_method")


def mall_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per mall, ranked by descending count."""
    return grouping.ranked_counts(_load_purchases(spark, data_dir), "shopping_mall")


def age_distribution(
    spark: SparkSession,
    data_dir: str,
    from_age: int | None = FROM_AGE,
    to_age: int | None = TO_AGE,
) -> DataFrame:
    """Count purchases per age within inclusive bounds, either of which may be None."""
    return report(
        _load_purchases(spark, data_dir), "age_distribution", from_age, to_age
    )


def gender_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per gender and product category."""
    return report(_load_purchases(spark, data_dir), "gender_category_counts")


def age_gender_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per age and gender."""
    return report(_load_purchases(spark, data_dir), "age_gender_frequency")


def category_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum unit prices per product category."""
    return decimals_as_doubles(
        report(_load_purchases(spark, data_dir), "category_spending")
    )


def gender_category_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum unit prices per gender and product category."""
    return decimals_as_doubles(
        report(_load_purchases(spark, data_dir), "gender_category_spending")
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per calendar month across all years. Purchases with an invalid date are quarantined."""
    return _run_date_report(spark, data_dir, "monthly_sales")


def year_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per year and month. Purchases with an invalid date are quarantined."""
    return _run_date_report(spark, data_dir, "year_month_sales")


def purchase_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eleven reports and return their rows as ``(report, key1, key2, value)``."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output = scratch_path(spark, "reports")
    release = jobs.publish_reports(warehouse, output, from_age=FROM_AGE, to_age=TO_AGE)
    when_clauses = []
    for name, definition in REPORTS.items():
        first_key, second_key = (*definition.keys, "''")[:2]
        struct_fields = f"string({first_key}) AS key1, string({second_key}) AS key2, double({definition.measure}) AS value"
        when_clauses.append(f"WHEN '{name}' THEN struct({struct_fields})")
    return release.routed_rows().selectExpr(
        "`table` AS report", f"inline(array(CASE `table` {' '.join(when_clauses)} END))"
    )


def load_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases with parsed dates and sales amounts, quarantine invalid dates, and read back the valid rows."""
    release = jobs.load_purchases(
        ParquetWarehouse(spark, data_dir), scratch_path(spark, "purchases")
    )
    return decimals_as_doubles(release["purchases"])


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of purchases for each gender, category, payment method and mall, for pie charts."""
    counts = grouping.dimension_counts(_load_purchases(spark, data_dir), DIMENSIONS)
    return grouping.with_percent(counts, "count", "dimension").withColumn(
        "percent", bround("percent", 2)
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and estimate distinct customers for each gender, category, payment method and mall."""
    unpivoted_df = grouping.unpivot_dimensions(
        _load_purchases(spark, data_dir), DIMENSIONS, keep=["customer_id"]
    )
    return unpivoted_df.groupBy("dimension", "value").agg(
        count("*").alias("purchases"),
        grouping.estimate_distinct_count("customer_id").alias("customers"),
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all purchases."""
    return profiling.row_count(_load_purchases(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each purchase column."""
    return profiling.column_info(_load_purchases(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of age, quantity and price."""
    return profiling.describe(
        _load_purchases(spark, data_dir), ["age", "quantity", "price"]
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of age, quantity, price and sales amount in one scan, with at most 0.1% rank error."""
    purchases = with_sales_amount(_load_purchases(spark, data_dir))
    return profiling.approx_percentiles(
        purchases, ["age", "quantity", "price", "sales_amount"]
    )


def approx_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the kernel density of all prices, with error within 1% of the peak density."""
    curve = distributions.density_curve(
        _load_purchases(spark, data_dir), ["price"], cells_per_bandwidth=32
    )
    return curve.drop("column_name")


def head_rows(
    spark: SparkSession, data_dir: str, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` purchases, ordered by invoice number and then the remaining columns."""
    purchases = _load_purchases(spark, data_dir)
    return decimals_as_doubles(browsing.head(purchases, purchases.columns, num_rows))


def tail_rows(
    spark: SparkSession, data_dir: str, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the last ``num_rows`` purchases, ordered by invoice number and then the remaining columns."""
    purchases = _load_purchases(spark, data_dir)
    return decimals_as_doubles(browsing.tail(purchases, purchases.columns, num_rows))


def head_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and last rows of the purchase table."""
    return browsing.union_with_label(
        {"head": head_rows(spark, data_dir), "tail": tail_rows(spark, data_dir)}, "side"
    )


def sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with its sales amount (quantity times price)."""
    return decimals_as_doubles(with_sales_amount(_load_purchases(spark, data_dir)))


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's raw date string with the parsed date, year and month (null if invalid)."""
    dates = _load_purchases(spark, data_dir).selectExpr(
        "invoice_no", "invoice_date AS date_text", "invoice_date"
    )
    return with_parsed_date(dates)


def split_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each purchase's date string into day, month and year without validation."""
    return (
        _load_purchases(spark, data_dir)
        .select("invoice_no", "invoice_date")
        .withColumns(date_pieces("invoice_date"))
    )


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "purchasehistory")


def _run_date_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    release = jobs.publish_reports(
        ParquetWarehouse(spark, data_dir), scratch_path(spark, name), names=[name]
    )
    return decimals_as_doubles(release[name])
