"""Connected components via large-star/small-star (Kiveris et al., 2014), in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from tillworks.llm.tables import materialize_to_storage
from tillworks.operators.joins import find_hot_keys, lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Neighbours are only processed through aggregations and salted joins, never
    collected into a list, so arbitrarily skewed node degrees are supported.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = materialize_to_storage(
        edges.filter(col("node") != col("root")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(
            edges.select(explode(array("node", "root")).alias("end")), ["end"]
        )
        # Large-star: replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller still.
        edges = _with_min_neighbour(edges, "root", hot_keys).select(
            "node", coalesce("lowest", "root").alias("root")
        )
        # Small-star: link each node and its other smaller neighbours to its minimum neighbour.
        src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
        edges = _with_min_neighbour(edges, "node", hot_keys).select(
            src.alias("node"), col("lowest").alias("root")
        )
        edges = materialize_to_storage(edges.distinct(), "edges")
    return edges


def _with_min_neighbour(
    edges: DataFrame, join_key: str, hot_keys: dict[int, float]
) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, [join_key], hot_keys=hot_keys)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has no other incoming or outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    violation_flags = endpoints.groupBy("end").agg(
        (F.max("points") & (count("*") > 1)).alias("crowded")
    )
    return violation_flags.filter("crowded").count() == 0
