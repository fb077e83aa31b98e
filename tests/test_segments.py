"""Tests for k-means and the segmentation jobs against a local brute-force reference implementation."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    settings,
)
from tillworks.operators.kmeans import Centroids, fit_kmeans, refine_centroids
from tillworks.plans.rentals.activity import BEHAVIOUR_FEATURES
from tillworks.plans.rentals.sql import CUSTOMER_FEATURES
from tillworks.plans.segments import behaviour, jobs, queries, sql
from tillworks.plans.segments.demographics import FEATURE_SETS, FEATURES, SEGMENT_COUNTS
from tillworks.session import create_local_dataframe
from tillworks.sources.releases import latest_release
from tillworks.sources.warehouse import ParquetWarehouse

VALID_FEATURES_FILTER = (
    "age IS NOT NULL AND isfinite(annual_income) AND isfinite(spending_score)"
)
POINTS_SQL = (
    f"SELECT * FROM ({sql.CUSTOMER_SCORES_DISTINCT}) WHERE {VALID_FEATURES_FILTER}"
)


def squared_centroid_distances(points, centroids):
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def reference_lloyd_kmeans(points, centroids):
    centroids = np.array(centroids, float)
    labels = None
    while not np.array_equal(
        labels, labels := squared_centroid_distances(points, centroids).argmin(axis=1)
    ):
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return centroids, labels


def best_reference_inertia(points, k):
    rng, inertias = np.random.default_rng(7), []
    for _ in range(10):
        seeds = [rng.choice(points)]
        while len(seeds) < k:
            weights = squared_centroid_distances(points, seeds).min(axis=1)
            seeds.append(rng.choice(points, p=weights / weights.sum()))
        inertias.append(
            squared_centroid_distances(points, reference_lloyd_kmeans(points, seeds)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def assert_good_clustering(pdf, feature_cols, k, cluster_col="cluster"):
    points = pdf[list(feature_cols)].to_numpy(float)
    labels = pdf[cluster_col].to_numpy()
    assert set(labels) == set(range(k))
    centroids = [tuple(points[labels == label].mean(axis=0)) for label in range(k)]
    assert centroids == sorted(centroids)
    squared_distances = squared_centroid_distances(points, centroids)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert squared_distances[
        np.arange(len(points)), labels
    ].sum() <= 1.05 * best_reference_inertia(points, k)
    assert pdf.groupby(list(feature_cols))[cluster_col].nunique().max() == 1


def create_points_df(spark, points):
    return create_local_dataframe(spark, points, "x double, y double")


@pytest.fixture(scope="module")
def scores(data_dir):
    return connect_duckdb(data_dir).sql(POINTS_SQL).df()


@pytest.fixture(scope="module")
def renters(spark, data_dir):
    return queries.behaviour_segments(spark, data_dir)


def test_kmeans_finds_optimal_clusters_for_rectangle_corners(spark):
    corners_df = create_points_df(
        spark, [(10, 0), (10, 2), (0, 0), (0, 2), (None, 1), (math.nan, 1)]
    )
    models = fit_kmeans(corners_df, [(["x", "y"], k) for k in (1, 2, 4, 9)])
    assert [model.inertia for model in models] == [104, 4, 0, 0]
    assert models[1].means.tolist() == [[0, 1], [10, 1]]
    assert len(models[3].means) == 4


def test_empty_input_produces_no_clusters(spark):
    (model,) = fit_kmeans(create_points_df(spark, []), [(["x", "y"], 3)])
    assert (model.inertia, model.as_table(spark).count()) == (0, 0)
    assert model.centroids.assign(create_points_df(spark, [])).dtypes[-1] == (
        "cluster",
        "int",
    )


def test_outliers_and_heavily_duplicated_point_get_separate_clusters(spark):
    inliers = np.random.default_rng(0).normal(size=(20_000, 2)).tolist()
    points_df = create_points_df(
        spark, inliers + [(30.0, 0.1)] * 10_000 + [(1e3, 0.0), (1e9, 0.0)]
    )
    (model,) = fit_kmeans(points_df, [(["x", "y"], 4)])
    assert model.sizes.tolist() == [20_000, 10_000, 1, 1]


def test_rare_feature_values_get_separate_clusters(spark):
    points_df = create_points_df(
        spark,
        [(0.1 * (y % 2), y) for y in range(3000)]
        + [(0.1 + 0.001 * x, 0) for x in range(1, 5)],
    )
    x_model, _ = fit_kmeans(points_df, [(["x"], 6), (["x", "y"], 2)])
    assert (x_model.sizes.tolist(), x_model.inertia) == ([1500, 1500, 1, 1, 1, 1], 0)


def test_kmeans_is_independent_of_partitioning(spark):
    points_df = create_points_df(
        spark, np.random.default_rng(1).uniform(size=(3000, 2)).tolist()
    )
    (baseline_model,) = fit_kmeans(points_df, [(["x", "y"], 7)])
    with settings(spark, {**LARGE_DATA_CONFIG, "spark.sql.shuffle.partitions": "40"}):
        (repartitioned_model,) = fit_kmeans(points_df.repartition(5), [(["x", "y"], 7)])
    np.testing.assert_allclose(baseline_model.means, repartitioned_model.means)


def test_ties_use_lowest_cluster_id_and_empty_cluster_keeps_centroid(spark):
    initial_centroids = Centroids(["x", "y"], [(2, 0), (0, 0), (-50, -50)])
    assert_rows(
        initial_centroids.assign(create_points_df(spark, [(1, 0)])), [(1.0, 0.0, 0)]
    )
    model = refine_centroids(
        create_points_df(spark, [(1, 0), (1, 0), (-1, 0)]), initial_centroids
    )
    assert_rows(
        model.as_table(spark),
        [(0, 1.0, 0.0, 2, 0.0), (1, -1.0, 0.0, 1, 0.0), (2, -50.0, -50.0, 0, 0.0)],
    )


def test_refinement_stops_at_max_iterations(spark):
    points_df = create_points_df(spark, [(0, 0), (1, 0), (2, 0), (9, 0)])
    model = refine_centroids(
        points_df, Centroids(["x"], [(0,), (1,)]), max_iterations=1
    )
    assert_rows(model.as_table(spark), [(0, 0.0, 1, 0.0), (1, 4.0, 3, 38.0)])


def test_refined_centroids_match_reference_lloyd_kmeans(spark, data_dir, scores):
    points = scores[["annual_income", "spending_score"]].to_numpy()
    centroids, labels = reference_lloyd_kmeans(
        points, queries.INCOME_SCORE_INITIAL_CENTROIDS
    )
    inertias = np.bincount(
        labels, squared_centroid_distances(points, centroids).min(axis=1)
    )
    expected = zip(
        range(5),
        *centroids.T.tolist(),
        np.bincount(labels).tolist(),
        inertias.tolist(),
        strict=True,
    )
    assert_rows(queries.kmeans(spark, data_dir), expected)


def test_elbow_curve_is_close_to_best_reference_inertia(spark, data_dir, scores):
    curve = queries.elbow_curve(spark, data_dir).collect()
    assert {(row.feature_set, row.k) for row in curve} == {
        (name, k) for name in FEATURE_SETS for k in range(1, 11)
    }
    for name, k, n_points, inertia in curve:
        best_inertia = best_reference_inertia(
            scores[list(FEATURE_SETS[name])].to_numpy(float), k
        )
        assert (n_points, inertia) == (
            len(scores),
            pytest.approx(best_inertia, rel=1e-9 if k == 1 else 0.1),
        )


def test_demographic_segmentation_publishes_all_outputs(spark, data_dir, output):
    release = jobs.segment_demographics(ParquetWarehouse(spark, data_dir), output)
    assert_matches_sql(
        release["members"].select("customer_id", *FEATURES), POINTS_SQL, data_dir
    )
    assert_matches_sql(
        release["incomplete"],
        f"({sql.CUSTOMER_SCORES_DISTINCT}) EXCEPT {POINTS_SQL}",
        data_dir,
    )
    members_pdf = release["members"].toPandas()
    for name, k in SEGMENT_COUNTS.items():
        assert_good_clustering(members_pdf, FEATURE_SETS[name], k, f"{name}_cluster")
        means = members_pdf.groupby(f"{name}_cluster")[list(FEATURE_SETS[name])].mean()
        np.testing.assert_allclose(
            jobs.stored_centroids(spark, output, f"{name}_centroids").places, means
        )
    assert [
        release[name].count() for name in ("statistics", "histograms", "elbow")
    ] == [3, 96, 30]
    assert len(list(Path(release.path, "members").glob("full_cluster=*"))) == 6


def test_export_contains_each_complete_profile_exactly_once(spark, data_dir):
    exported_df = queries.export_segments(spark, data_dir)
    assert_matches_sql(
        exported_df.drop("cluster"),
        f"{sql.CUSTOMER_PROFILES} WHERE {VALID_FEATURES_FILTER}",
        data_dir,
    )
    assert_good_clustering(exported_df.toPandas(), FEATURES, 6)


def test_new_export_leaves_no_stale_clusters(spark, small_data_dir, output):
    warehouse = ParquetWarehouse(spark, small_data_dir)
    first_df = jobs.export_segments(warehouse, output, k=5, file_format="json")[
        "members"
    ]
    jobs.export_segments(warehouse, output, k=2, file_format="csv")
    second_df = latest_release(spark, output)["members"]
    assert_rows(second_df.select("cluster").distinct(), [(0,), (1,)])
    assert_rows(second_df.drop("cluster"), first_df.drop("cluster"))


def test_behaviour_segments_rank_every_customer(renters, data_dir):
    assert_matches_sql(renters.drop("cluster", "position"), CUSTOMER_FEATURES, data_dir)
    sort_cols = ["total_rentals", "unique_films", "customer_id"]
    pdf = renters.toPandas().sort_values(sort_cols, ascending=[False, False, True])
    assert_good_clustering(pdf, BEHAVIOUR_FEATURES, 4)
    assert (pdf.position == pdf.groupby("cluster").cumcount() + 1).all()


def test_name_search_preserves_cluster_assignments(spark, renters, data_dir):
    renters_pdf = renters.toPandas().sort_values(["cluster", "position"])
    matches_pdf = renters_pdf[
        renters_pdf.customer_name.str.lower().str.contains("an", na=False)
    ]
    groups = matches_pdf.groupby("cluster")
    expected = matches_pdf.assign(
        position=groups.cumcount() + 1,
        customers=groups.cluster.transform("size"),
        avg_rentals=groups.total_rentals.transform("mean").round(2),
        avg_unique=groups.unique_films.transform("mean").round(2),
    )
    assert_rows(
        queries.segment_report(spark, data_dir), expected.itertuples(index=False)
    )


def test_limit_applies_to_members_but_not_summary(spark, small_data_dir, output):
    release = jobs.segment_renters(
        ParquetWarehouse(spark, small_data_dir), output, k=3, limit=2
    )
    sizes = [row.customers for row in release["summary"].collect()]
    assert (len(sizes), sum(sizes)) == (
        3,
        spark.read.parquet(f"{small_data_dir}/rental_customer.parquet").count(),
    )
    assert release["members"].count() == sum(min(size, 2) for size in sizes)


def test_summaries_round_half_to_even(spark):
    members_df = create_local_dataframe(
        spark, [(0, 0.125), (1, 0.135)], "cluster int, x double"
    )
    assert_rows(behaviour.summary(members_df, ["x"]), [(0, 1, 0.12), (1, 1, 0.14)])


def test_shopper_segments(spark, data_dir):
    shoppers_df = queries.shopper_segments(spark, data_dir)
    purchases_pdf = pd.read_parquet(f"{data_dir}/purchasehistory.parquet").astype(
        {"price": float}
    )
    expected = purchases_pdf.groupby("customer_id").agg(
        n=("price", "size"), kinds=("category", "nunique"), price=("price", "mean")
    )
    expected["ratio"] = (expected.n / expected.kinds).replace(np.inf, 0)
    assert_rows(shoppers_df.drop("cluster"), expected.fillna(0).itertuples())
    assert_good_clustering(shoppers_df.toPandas(), behaviour.SHOPPER_FEATURES, 4)
