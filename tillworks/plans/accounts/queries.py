"""Predefined reports on accounts and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.browsing import decimals_as_doubles
from tillworks.plans.accounts import invoices, matching
from tillworks.sources.warehouse import ParquetWarehouse, load_table


def match_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account, return the lowest customer and employee ids with the same email and password hash."""
    accounts = load_table(spark, data_dir, "retail_account")
    return matching.match_accounts(
        accounts.select("id", "account_type", *matching.MATCH_KEYS), accounts
    )


def top_customers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top customers by invoice total, with their name and country."""
    tables = ParquetWarehouse(spark, data_dir).tables("customer", "orders", "nation")
    return decimals_as_doubles(invoices.top_customers(*tables, count))
