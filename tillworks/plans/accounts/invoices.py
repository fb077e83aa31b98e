"""Customer spend aggregated from invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from tillworks.functions.money import round_to_cents
from tillworks.operators.ranking import top_rows


def top_customers(
    customers: DataFrame, invoices: DataFrame, nations: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top customers by invoice total with their name and country, breaking ties by lowest id.

    Invoices are aggregated before the customer join, and only the top rows are joined to ``nations``.
    """
    totals = invoices.groupBy(col("o_custkey").alias("c_custkey")).agg(
        F.sum(round_to_cents("o_totalprice")).alias("total_spent")
    )
    top_df = top_rows(
        totals.join(customers, "c_custkey"),
        [desc_nulls_last("total_spent"), "c_custkey"],
        count,
    )
    return top_df.join(
        nations, col("c_nationkey") == col("n_nationkey"), "left"
    ).selectExpr(
        "position",
        "c_custkey AS customer_id",
        "c_name AS name",
        "n_name AS country",
        "total_spent",
    )
