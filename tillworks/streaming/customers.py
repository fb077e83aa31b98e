"""Streaming jobs over rentals, customer spending scores and student change events."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, when

from tillworks.operators.grouping import drop_null_keys
from tillworks.operators.kmeans import Centroids
from tillworks.plans.rentals.activity import RentalTables, features_from_aggregates
from tillworks.plans.segments.demographics import is_complete, profiles
from tillworks.plans.students import changes
from tillworks.session import ship_with_tasks
from tillworks.sources.scratch import stage_as_parquet
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.keyed import TOMBSTONE_COLUMN
from tillworks.streaming.outputs import StreamOutput

_AGGREGATE_COLUMNS = ("rentals", "films", "rate_sum", "rated_rentals")


def track_customer_features(
    rentals: DataFrame, warehouse: Warehouse, output: StreamOutput
) -> None:
    """Incrementally maintain the behavioural ``features`` of every rental customer.

    The state is flat: one entry per customer-film pair for counting distinct films, and one row of
    aggregates per customer. No entry grows with a customer's activity. Rentals are joined to films in
    a stateless upstream query, where Spark can split partitions skewed by a hot ``inventory_id``.
    """
    tables = RentalTables.load(warehouse)
    customers = tables.customers.select("customer_id")
    inventory = stage_as_parquet(
        tables.inventory.join(
            tables.films.select("film_id", "rental_rate"), "film_id", "left"
        ),
        "copies",
    )
    enriched_rentals = drop_null_keys(rentals, ["customer_id"]).join(
        inventory, "inventory_id", "left"
    )
    rented_films = output.relay(
        "rented_films", enriched_rentals.select("customer_id", "film_id", "rental_rate")
    )
    rental_increments = rented_films.selectExpr(
        "customer_id",
        "1 AS rentals",
        "rental_rate AS rate_sum",
        "int(rental_rate IS NOT NULL) AS rated_rentals",
    )
    customer_films = drop_null_keys(rented_films, ["film_id"]).select(
        "customer_id", "film_id"
    )
    distinct_films = customer_films.mapInArrow(
        _deduplicate_before_shuffle, customer_films.schema
    ).distinct()
    aggregates = (
        rental_increments.unionByName(
            distinct_films.selectExpr("customer_id", "1 AS films"),
            allowMissingColumns=True,
        )
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS))
    )
    initial_aggregates = customers.withColumns(
        dict.fromkeys(_AGGREGATE_COLUMNS, lit(0).cast("long"))
    )
    columns = ["customer_id", *features_from_aggregates()]
    output.update(
        "features",
        aggregates.select(*columns),
        "customer_id",
        initial_aggregates.select(*columns),
    )


def assign_segments(
    scores: DataFrame, warehouse: Warehouse, output: StreamOutput, centroids: Centroids
) -> None:
    """Join each score to its customer profile and append it to ``members``, partitioned by nearest cluster.

    Rows with an unknown customer or a missing feature are routed to ``set_aside``.
    """
    joined_df = profiles(warehouse.table("mall_customer"), scores, "left")
    reason = when(isnull("id"), "unknown customer").otherwise("missing feature")
    assignment_cols = {
        "cluster": when(is_complete(), centroids.nearest()),
        "reason": when(~is_complete(), reason),
    }
    table_columns = {
        "members": [*joined_df.columns, "cluster"],
        "set_aside": [*joined_df.columns, "reason"],
    }
    destination = when(is_complete(), "members").otherwise("set_aside")
    output.route(
        joined_df.withColumns(assignment_cols), destination, table_columns, ["cluster"]
    )


def track_students(log: DataFrame, warehouse: Warehouse, output: StreamOutput) -> None:
    """Apply updates and deletes to a copy of ``student``, handling late, out-of-order and duplicate events.

    Per student, the state holds the valid update with the highest ``change_id`` and whether a delete was
    seen, neither of which depends on arrival order. Invalid updates go to ``rejected``.
    """
    students = warehouse.table("student").select("id", *changes.FIELDS)
    latest_changes = changes.last_edits(changes.accepted(log))
    updates = latest_changes.select(
        "id", "last_update.*", isnotnull("last_delete").alias(TOMBSTONE_COLUMN)
    )
    output.update("student", updates.drop("change_id"), "id", students)
    output.append("rejected", changes.rejected(log, ["update"]))


@ship_with_tasks
def _deduplicate_before_shuffle(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit shuffle skew, since streaming ``distinct`` has no map-side aggregation."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
