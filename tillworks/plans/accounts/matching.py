"""Bulk matching of (email, password hash) pairs to accounts. This is record linkage, not authentication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillworks.operators.grouping import drop_null_keys
from tillworks.operators.joins import lookup_join

MATCH_KEYS = ("email", "password_hash")
ACCOUNT_TYPES = ("customer", "employee")


def match_accounts(probes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Replace the email and password hash in ``probes`` with the lowest exactly matching id per account type.

    Deleted accounts are included, and null keys never match. Accounts are first aggregated to one row per
    join key, so placeholder values shared by many accounts do not cause join fan-out.
    """
    match_columns = [f"{account_type}_match_id" for account_type in ACCOUNT_TYPES]
    min_id_exprs = (
        F.min(when(col("account_type") == account_type, col("id"))).alias(name)
        for account_type, name in zip(ACCOUNT_TYPES, match_columns, strict=True)
    )
    account_lookup = (
        drop_null_keys(accounts, MATCH_KEYS).groupBy(*MATCH_KEYS).agg(*min_id_exprs)
    )
    resolved = lookup_join(probes, account_lookup, MATCH_KEYS).drop(*MATCH_KEYS)
    return resolved.withColumn("matched", coalesce(*match_columns).isNotNull())
