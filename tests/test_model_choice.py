"""Tests for regression on arbitrary columns and segment count selection, verified against NumPy."""

import math

import numpy as np
import pytest

from tests.support import MemoryWarehouse, assert_rows, create_business_table
from tillworks.plans.pricing import jobs as pricing
from tillworks.plans.pricing.queries import FEATURES_BY_TARGET, train_purchase_model
from tillworks.plans.segments import jobs as segments
from tillworks.sources.warehouse import ParquetWarehouse


def test_purchase_models_match_least_squares_fit_on_training_split(
    spark, small_data_dir
):
    scored_pdf = train_purchase_model(spark, small_data_dir).toPandas()
    for target, features in FEATURES_BY_TARGET.items():
        target_pdf = scored_pdf[scored_pdf.target == target]
        design_matrix = np.column_stack(
            [np.ones(len(target_pdf)), target_pdf[list(features)]]
        )
        train_mask = (target_pdf.split == "train").to_numpy()
        coefficients = np.linalg.lstsq(
            design_matrix[train_mask], target_pdf[target].to_numpy(float)[train_mask]
        )[0]
        assert (~train_mask).sum() == math.ceil(len(target_pdf) / 5) > 0
        np.testing.assert_allclose(
            target_pdf.predicted, design_matrix @ coefficients, rtol=1e-6, atol=1e-6
        )


def test_saved_model_preserves_categorical_encoding(spark, tmp_path, output):
    rows = [
        {"invoice_no": "I", "gender": gender, "quantity": 10 * code}
        for code, gender in enumerate(["A", "Female", "b"])
    ]
    warehouse = MemoryWarehouse(
        spark,
        {
            "purchasehistory": create_business_table(
                spark, "purchasehistory", [*rows, {"invoice_no": "J"}]
            )
        },
    )
    release = pricing.train_purchase_model(
        warehouse, output, str(tmp_path / "model"), ["gender"], "quantity", test_share=0
    )
    assert_rows(release["unusable"].select("invoice_no"), [("J",)])
    scored_df = pricing.score_table(
        warehouse, output, str(tmp_path / "model"), keep=[]
    )["scored"]
    assert_rows(scored_df, [("A", 0.0), ("Female", 10.0), ("b", 20.0), (None, 0.0)])


def test_selected_k_maximizes_exact_mean_silhouette(spark, small_data_dir, output):
    release = segments.choose_segment_count(
        ParquetWarehouse(spark, small_data_dir), output
    )
    members_pdf = release["members"].toPandas()
    points = members_pdf[["age", "annual_income", "spending_score"]].to_numpy(float)
    labels = members_pdf.cluster.to_numpy()
    for point, label, silhouette in zip(
        points, labels, members_pdf.silhouette, strict=True
    ):
        squared_distances, n_cluster_peers = (
            np.square(points - point).sum(axis=1),
            (labels == label).sum() - 1,
        )
        intra_cluster_dist = squared_distances[labels == label].sum() / max(
            n_cluster_peers, 1
        )
        nearest_cluster_dist = min(
            squared_distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        assert silhouette == pytest.approx(
            (nearest_cluster_dist - intra_cluster_dist)
            / max(intra_cluster_dist, nearest_cluster_dist)
            if n_cluster_peers
            else 0
        )
    best_candidate = max(
        release["candidates"].collect(), key=lambda row: row.mean_silhouette
    )
    assert (set(members_pdf.k), members_pdf.silhouette.mean()) == (
        {best_candidate.k},
        pytest.approx(best_candidate.mean_silhouette),
    )
    assert (
        segments.stored_centroids(spark, output)
        .assign(release["members"], "again")
        .where("again != cluster")
        .isEmpty()
    )


@pytest.mark.parametrize("count", [0, 2])
def test_too_few_points_yield_zero_silhouette_and_minimum_k(spark, output, count):
    rows_by_table = {
        "mall_customer": [{"id": n, "customer_id": n, "age": n} for n in range(count)],
        "customer_spend_score": [(n, 1.0, 1.0) for n in range(count)],
    }
    warehouse = MemoryWarehouse(
        spark,
        {
            name: create_business_table(spark, name, rows)
            for name, rows in rows_by_table.items()
        },
    )
    members_df = segments.choose_segment_count(warehouse, output, max_k=3)["members"]
    assert_rows(
        members_df.select("k", "cluster", "silhouette"),
        [(2, n, 0.0) for n in range(count)],
    )
