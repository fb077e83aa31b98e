"""Batch jobs that publish customer lists from the rental tables."""

from __future__ import annotations

from tillworks.plans.rentals import activity
from tillworks.plans.rentals.activity import RentalTables
from tillworks.sources.releases import Release, publish
from tillworks.sources.warehouse import Warehouse


def rank_renters(warehouse: Warehouse, output: str) -> Release:
    """Publish all ``customers`` with rentals, ranked by rental count."""
    ranked_customers = activity.rank_customers_by_rentals(
        *warehouse.tables("rental_customer", "rental")
    )
    return publish(output, {"customers": ranked_customers})


def list_film_renters(warehouse: Warehouse, output: str, title: str) -> Release:
    """Publish the ``customers`` who rented a title, with their rental counts."""
    return publish(
        output,
        {"customers": activity.renters_of_title(RentalTables.load(warehouse), title)},
    )


def list_category_renters(warehouse: Warehouse, output: str, category: str) -> Release:
    """Publish the ``customers`` who rented any film in a category."""
    tables = RentalTables.load(warehouse, categories=True)
    return publish(
        output, {"customers": activity.renters_of_category(tables, category)}
    )
