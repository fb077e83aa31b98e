"""Customer segmentation batch jobs. Each publishes ``centroids`` that ``stored_centroids`` can load."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.text import matches_search
from tillworks.operators.distributions import histogram
from tillworks.operators.kmeans import (
    Centroids,
    fit_kmeans,
    mean_silhouettes,
    refine_centroids,
    with_silhouette,
)
from tillworks.operators.profiling import describe
from tillworks.plans.rentals.activity import (
    BEHAVIOUR_FEATURES,
    RentalTables,
    customer_features,
)
from tillworks.plans.segments import behaviour, demographics
from tillworks.plans.segments.demographics import FEATURES, SEGMENT_COUNTS, is_complete
from tillworks.session import run_concurrently, create_local_dataframe
from tillworks.sources.releases import Release, latest_release, new_release, publish
from tillworks.sources.scratch import checkpoint_dataframe
from tillworks.sources.warehouse import Warehouse


def segment_demographics(warehouse: Warehouse, output: str, seed: int = 42) -> Release:
    """Profile the scored mall customers and segment them by each of three feature sets.

    Publishes ``members`` with their three cluster assignments, partitioned by ``full_cluster``; the centroids
    of each model; feature ``statistics`` and ``histograms``; the ``elbow`` curves; and the ``incomplete``
    rows, which have missing features.
    """
    spark = warehouse.spark
    scores = checkpoint_dataframe(
        demographics.distinct_scores(*_load_mall_tables(warehouse))
    )
    points = scores.filter(is_complete())
    with new_release(spark, output) as release:

        def write_segments() -> None:
            models = demographics.fit_elbow(points, seed=seed)
            selected_models = {
                name: models[name, k] for name, k in SEGMENT_COUNTS.items()
            }
            cluster_cols = {
                f"{name}_cluster": model.centroids.nearest()
                for name, model in selected_models.items()
            }
            tables = {
                "members": points.withColumns(cluster_cols),
                "elbow": demographics.elbow_table(spark, models),
                **{
                    f"{name}_centroids": model.as_table(spark)
                    for name, model in selected_models.items()
                },
            }
            release.write_all(tables, partition_by={"members": "full_cluster"})

        write_tasks = [
            write_segments,
            lambda: release.write("statistics", describe(points, FEATURES)),
            lambda: release.write("histograms", histogram(points, FEATURES)),
            partial(release.write, "incomplete", scores.filter(~is_complete())),
        ]
        run_concurrently(spark, write_tasks)
    return release


def choose_segment_count(
    warehouse: Warehouse,
    output: str,
    features: Sequence[str] = FEATURES,
    min_k: int = 2,
    max_k: int = 10,
    seed: int = 42,
) -> Release:
    """Segment the scored mall customers for every k in a range, and select the k with the best mean silhouette.

    Publishes the inertia and mean silhouette of all ``candidates``, and the best model's ``centroids`` and
    ``members``, with a silhouette score per member. Ties go to the lowest k. The release report records the chosen k.
    """
    if not 2 <= min_k <= max_k:
        raise ValueError(
            f"k must run upwards from at least 2, not from {min_k} to {max_k}"
        )
    spark = warehouse.spark
    k_values = range(min_k, max_k + 1)
    points = checkpoint_dataframe(
        demographics.distinct_scores(*_load_mall_tables(warehouse)).filter(
            is_complete()
        )
    )
    models = dict(
        zip(
            k_values,
            fit_kmeans(points, [(features, k) for k in k_values], seed),
            strict=True,
        )
    )
    silhouette_scores = dict(
        zip(k_values, mean_silhouettes(points, list(models.values())), strict=True)
    )
    # Round so that floating-point summation order cannot break ties between equivalent models.
    best_k = max(k_values, key=lambda k: round(silhouette_scores[k], 12))
    candidates = [(k, models[k].inertia, silhouette_scores[k]) for k in k_values]
    tables = {
        "members": with_silhouette(
            points.selectExpr("*", f"{best_k} AS k"), models[best_k]
        ),
        "centroids": models[best_k].as_table(spark),
        "candidates": create_local_dataframe(
            spark, candidates, "k int, inertia double, mean_silhouette double"
        ),
    }
    with new_release(spark, output) as release:
        release.write_all(tables)
        release.report["k"] = best_k
    return release


def export_segments(
    warehouse: Warehouse,
    output: str,
    k: int = SEGMENT_COUNTS["full"],
    file_format: str = "parquet",
    seed: int = 42,
) -> Release:
    """Segment full customer profiles and publish ``members`` as Parquet, CSV or JSON, partitioned by cluster.

    Profiles with missing features are written to ``incomplete``. A rerun replaces the whole export.
    """
    profiles = checkpoint_dataframe(
        demographics.profiles(*_load_mall_tables(warehouse))
    )
    (model,) = fit_kmeans(profiles, [(FEATURES, k)], seed)
    tables = {
        "members": model.centroids.assign(profiles.filter(is_complete())),
        "incomplete": profiles.filter(~is_complete()),
        "centroids": model.as_table(warehouse.spark),
    }
    return publish(output, tables, {"members": "cluster"}, file_format)


def refine_segments(
    warehouse: Warehouse,
    output: str,
    features: Sequence[str],
    start: Sequence[Sequence[float]],
) -> Release:
    """Run k-means on the scored customers from the ``start`` centroids to convergence, and publish ``members``."""
    points = checkpoint_dataframe(
        demographics.distinct_scores(*_load_mall_tables(warehouse)).filter(
            is_complete()
        )
    )
    model = refine_centroids(points, Centroids(features, start))
    return publish(
        output,
        {
            "members": model.centroids.assign(points),
            "centroids": model.as_table(warehouse.spark),
        },
    )


def segment_renters(
    warehouse: Warehouse,
    output: str,
    k: int = 4,
    limit: int | None = None,
    search: str = "",
    seed: int = 42,
) -> Release:
    """Segment all rental customers by behaviour, and publish a ``summary`` and the ranked ``members``.

    A ``search`` pattern filters both tables by customer name or id. It is applied after clustering, so it
    does not affect segment assignments. ``limit`` keeps only the top N members of each segment.
    """
    features = customer_features(RentalTables.load(warehouse))
    members, model = behaviour.segment_customers(features, BEHAVIOUR_FEATURES, k, seed)
    matches = members.filter(matches_search(search, "customer_name", "customer_id"))
    tables = {
        "members": behaviour.rank_members_by_activity(matches, limit),
        "summary": behaviour.summary(matches, BEHAVIOUR_FEATURES),
        "centroids": model.as_table(warehouse.spark),
    }
    return publish(output, tables)


def segment_shoppers(
    warehouse: Warehouse, output: str, k: int = 4, seed: int = 42
) -> Release:
    """Segment mall shoppers by purchase history, and publish a ``summary`` and the ``members``."""
    features = behaviour.shopper_features(warehouse.table("purchasehistory"))
    members, model = behaviour.segment_customers(
        features, behaviour.SHOPPER_FEATURES, k, seed
    )
    tables = {
        "members": members,
        "summary": behaviour.summary(members, behaviour.SHOPPER_FEATURES),
        "centroids": model.as_table(warehouse.spark),
    }
    return publish(output, tables)


def stored_centroids(
    spark: SparkSession, output: str, table: str = "centroids"
) -> Centroids:
    """Load the centroids from a job's latest release, for assigning new customers to existing segments."""
    centroids_df = (
        latest_release(spark, output)[table]
        .orderBy("cluster")
        .drop("cluster", "size", "inertia")
    )
    return Centroids(
        centroids_df.columns, [tuple(row) for row in centroids_df.collect()]
    )


def _load_mall_tables(warehouse: Warehouse) -> list[DataFrame]:
    return warehouse.tables("mall_customer", "customer_spend_score")
