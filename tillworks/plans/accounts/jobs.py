"""Batch jobs for accounts and invoices."""

from __future__ import annotations

from tillworks.plans.accounts.invoices import top_customers
from tillworks.plans.accounts.matching import match_accounts
from tillworks.sources.releases import Release, publish
from tillworks.sources.warehouse import Warehouse


def resolve_accounts(
    warehouse: Warehouse, output: str, probes: str = "retail_account"
) -> Release:
    """Match a table of (email, password hash) pairs to customer and employee accounts and publish ``matches``."""
    return publish(
        output,
        {
            "matches": match_accounts(
                warehouse.read(probes), warehouse.table("retail_account")
            )
        },
    )


def find_top_customers(warehouse: Warehouse, output: str, count: int = 10) -> Release:
    """Publish the top ``customers`` by invoice total."""
    return publish(
        output,
        {
            "customers": top_customers(
                *warehouse.tables("customer", "orders", "nation"), count
            )
        },
    )
