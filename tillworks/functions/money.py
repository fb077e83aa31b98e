"""Monetary expressions. Amounts stay decimal so that sums are exact regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillworks.functions.columns import ColumnOrName, as_column


def sales_amount(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "price"
) -> Column:
    """Return quantity times unit price, or null if either is null."""
    return as_column(quantity) * as_column(price)


def net_amount(
    unit_price: ColumnOrName = "unit_price",
    quantity: ColumnOrName = "quantity",
    discount: ColumnOrName = "discount",
) -> Column:
    """Return the order line amount after ``discount`` (a fraction), or null if any input is null."""
    return sales_amount(quantity, unit_price) * (1 - as_column(discount))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a floating-point amount to cents, half away from zero. NaN and infinite values become null."""
    return as_column(amount).try_cast("decimal(28,2)")


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning 0 if they are all null."""
    return coalesce(F.sum(amount), lit(0))
