"""Streaming jobs over purchases and order lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from tillworks.operators.grouping import dimension_counts
from tillworks.plans.pricing.models import score_with_saved_model
from tillworks.plans.purchases.reports import DIMENSIONS, invalid_dates, report
from tillworks.plans.transactions import orders
from tillworks.sources import records
from tillworks.sources.folders import DropFolder
from tillworks.streaming.keyed import TOMBSTONE_COLUMN
from tillworks.streaming.outputs import StreamOutput


def track_monthly_sales(purchases: DataFrame, output: StreamOutput) -> None:
    """Maintain ``year_month_sales`` and append the purchases excluded from it to ``invalid_dates``."""
    output.upsert(
        "year_month_sales", report(purchases, "year_month_sales"), ["year", "month"]
    )
    output.append("invalid_dates", invalid_dates(purchases))


def track_purchase_counts(purchases: DataFrame, output: StreamOutput) -> None:
    """Maintain purchase ``counts`` per gender, category, payment method and mall."""
    output.upsert(
        "counts", dimension_counts(purchases, DIMENSIONS), ["dimension", "value"]
    )


def score_purchases(
    purchases: DataFrame, output: StreamOutput, model_path: str
) -> None:
    """Score each purchase with a saved model and append its invoice number, price and prediction to ``scored``."""
    output.append(
        "scored", score_with_saved_model(purchases, model_path, ["invoice_no", "price"])
    )


def ingest_csv_files(folder: DropFolder, output: StreamOutput) -> None:
    """Append valid order lines from incoming CSV files to ``lines``, and invalid ones to ``rejected``."""
    parsed_df = orders.read_csv_records(folder).drop("modified_at")
    table_columns = {
        "lines": records.accepted(parsed_df).columns,
        "rejected": records.rejected(parsed_df).columns,
    }
    output.route(
        parsed_df, when(isnull("reason"), "lines").otherwise("rejected"), table_columns
    )


def track_top_products(lines: DataFrame, output: StreamOutput, count: int = 3) -> None:
    """Maintain the best-selling ``products``. Product returns can lower a total, so all totals are kept in state."""
    output.replace(
        "products",
        orders.product_totals(lines),
        lambda totals: orders.top_products_by_total(totals, count),
    )


def track_orders_within_range(
    lines: DataFrame, output: StreamOutput, low: Decimal, high: Decimal
) -> None:
    """Maintain the ``orders`` whose net total is between ``low`` and ``high``, deleting any that leave the range."""
    totals = orders.order_totals(lines).drop("n_lines")
    output.upsert(
        "orders",
        totals.withColumn(TOMBSTONE_COLUMN, ~orders.total_between(low, high)),
        ["order_id"],
    )
