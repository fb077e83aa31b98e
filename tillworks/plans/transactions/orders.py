"""Source file schema and aggregations for order lines."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc
from pyspark.sql.types import DecimalType, IntegerType, LongType

from tillworks.functions.money import net_amount, total
from tillworks.operators.grouping import latest_by, total_by, drop_null_keys
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import top_rows
from tillworks.sources.folders import DropFolder
from tillworks.sources.records import (
    READERS,
    Field,
    RecordSchema,
    read_delimited,
    read_records,
    cast_numeric_fields,
)

ORDER_LINE_SCHEMA = RecordSchema(
    [
        Field("OrderID", "order_id", LongType()),
        Field("ProductID", "product_id", LongType()),
        Field("UnitPrice", "unit_price", DecimalType(12, 2)),
        Field("Quantity", "quantity", IntegerType()),
        Field("Discount", "discount", DecimalType(4, 2)),
    ],
    root_tag="SalesExport",
    record_tag="SalesItem",
)


def read_csv_records(folder: DropFolder) -> DataFrame:
    """Read the folder's CSV files as typed records, both valid and rejected, with each file's ``modified_at``."""
    return cast_numeric_fields(
        read_delimited(folder, ORDER_LINE_SCHEMA), ORDER_LINE_SCHEMA
    )


def read_typed_records(
    folder: DropFolder, formats: Sequence[str] = tuple(READERS)
) -> DataFrame:
    """Read the folder's files as typed records, both valid and rejected, with each file's ``format``."""
    return cast_numeric_fields(
        read_records(folder, ORDER_LINE_SCHEMA, formats), ORDER_LINE_SCHEMA
    )


def with_net_amount(lines: DataFrame) -> DataFrame:
    """Add each line's ``net_amount`` after its discount."""
    return lines.withColumn("net_amount", net_amount())


def order_totals(lines: DataFrame) -> DataFrame:
    """Compute ``n_lines`` and the exact net ``total`` per order, for batch or streaming input."""
    grouped = drop_null_keys(lines, ["order_id"]).groupBy("order_id")
    return grouped.agg(count("*").alias("n_lines"), total(net_amount()).alias("total"))


def product_totals(lines: DataFrame) -> DataFrame:
    """Compute the exact net ``total`` per product, for batch or streaming input."""
    return total_by(lines, ["product_id"], net_amount(), "total")


def top_products_by_total(totals: DataFrame, limit: int) -> DataFrame:
    """Return the top products by total with their ``position``, breaking ties by lowest product id."""
    return top_rows(totals, [desc("total"), "product_id"], limit)


def total_between(low: Decimal | float, high: Decimal | float) -> Column:
    """Return a predicate that is true when ``total`` is within the inclusive bounds, compared as decimals."""
    return col("total").between(Decimal(str(low)), Decimal(str(high)))


def orders_within_range(
    lines: DataFrame, low: Decimal | float, high: Decimal | float
) -> DataFrame:
    """Return the ``order_id`` and ``total`` of orders whose net total is within the bounds."""
    return order_totals(lines).filter(total_between(low, high)).drop("n_lines")


def lines_of_orders_within_range(
    lines: DataFrame, low: Decimal | float, high: Decimal | float
) -> DataFrame:
    """Return all lines of orders whose net total is within the bounds, with ``net_amount`` and ``order_total``."""
    orders = orders_within_range(lines, low, high).withColumnRenamed(
        "total", "order_total"
    )
    matched = lookup_join(
        drop_null_keys(lines, ["order_id"]), orders, ["order_id"], "inner"
    )
    return with_net_amount(matched).select(*lines.columns, "net_amount", "order_total")


def latest_order_lines(lines: DataFrame) -> DataFrame:
    """Return each order's lines from the latest file containing that order, breaking ties by greatest file path."""
    order_files = lines.select("order_id", "modified_at", "file_path")
    latest_files = latest_by(order_files, ["order_id"], ["modified_at", "file_path"])
    return lookup_join(
        lines, latest_files, ["order_id", "file_path"], "left_semi"
    ).drop("modified_at")
