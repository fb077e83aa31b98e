"""Batch jobs over the purchase table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Observation
from pyspark.sql.functions import col, count_if, isnull, when

from tillworks.operators.profiling import column_info, describe, numeric_columns
from tillworks.plans.purchases.reports import (
    REPORTS,
    UNDATED,
    invalid_dates,
    build_reports,
    with_parsed_date,
    with_sales_amount,
)
from tillworks.sources.releases import Release, new_release, publish
from tillworks.sources.warehouse import Warehouse


def publish_reports(
    warehouse: Warehouse,
    output: str,
    table: str = "purchasehistory",
    names: Sequence[str] = tuple(REPORTS),
    from_age: int | None = None,
    to_age: int | None = None,
) -> Release:
    """Compute purchase reports in a single scan and publish each as a separate table.

    Purchases excluded from date-based reports are written to ``invalid_dates``.
    This requires a second scan, which runs only if the first scan finds missing or invalid dates.
    """
    purchases = warehouse.table(table, like="purchasehistory")
    observation = Observation()
    is_undated = col("report") == UNDATED
    reports_df = build_reports(purchases, names, from_age, to_age).observe(
        observation, count_if(is_undated).alias(UNDATED)
    )
    with new_release(warehouse.spark, output) as release:
        release.route(
            reports_df.filter(~is_undated),
            col("report"),
            {name: REPORTS[name].columns for name in names},
        )
        if any(REPORTS[name].dated for name in names):
            release.write(
                "invalid_dates",
                (
                    invalid_dates(purchases)
                    if observation.get[UNDATED]
                    else purchases.limit(0)
                ),
            )
    return release


def load_purchases(
    warehouse: Warehouse, output: str, table: str = "purchasehistory"
) -> Release:
    """Publish ``purchases`` with parsed dates and sales amounts, routing rejected rows to ``invalid_dates``."""
    purchases = warehouse.table(table, like="purchasehistory")
    parsed_df = with_sales_amount(
        with_parsed_date(purchases.withColumn("date_text", col("invoice_date")))
    )
    columns_by_table = {
        "purchases": [name for name in parsed_df.columns if name != "date_text"],
        "invalid_dates": {
            "date_text" if name == "invoice_date" else name: name
            for name in purchases.columns
        },
    }
    is_invalid_date = isnull("invoice_date")
    with new_release(warehouse.spark, output) as release:
        output_df = parsed_df.withColumn(
            "date_text", when(is_invalid_date, col("date_text"))
        )
        release.route(
            output_df,
            when(is_invalid_date, "invalid_dates").otherwise("purchases"),
            columns_by_table,
        )
    return release


def profile_table(
    warehouse: Warehouse, output: str, table: str = "purchasehistory"
) -> Release:
    """Publish a table's data types and non-null counts as ``columns``, plus ``statistics`` for any numeric columns."""
    df = warehouse.read(table)
    tables = {"columns": column_info(df)}
    if numeric_columns(df):
        tables["statistics"] = describe(df)
    return publish(output, tables)
