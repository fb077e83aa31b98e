"""Tests comparing vector search with brute-force k-nearest-neighbour search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, size

from tests.support import LARGE_DATA_CONFIG, assert_rows, settings
from tillworks.llm import queries
from tillworks.llm.neighbours import VectorIndex
from tillworks.llm.neighbours.trees import VantagePointTree
from tillworks.session import create_local_dataframe

INVALID_VECTORS = [
    (-1, None),
    (-2, []),
    (-3, [0.0] * 4),
    (-4, [1, None, 1, 1]),
    (-5, [math.nan] * 4),
    (-6, [math.inf] * 4),
    (-7, [1.0]),
    (None, [1.0] * 4),
]


def vectors(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["shard", "key", "reach"], lit("extra"))
    ).coalesce(3)


def brute_force_knn(rows, query_rows, k=10):
    ids = np.array([vec_id for vec_id, _ in rows])
    points = np.array([point for _, point in rows], float)
    for query_id, query in query_rows:
        distances = np.sqrt(np.square(points - query).sum(axis=1))
        nearest_indices = [
            i for i in np.lexsort((ids, distances)) if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest_indices, start=1)
        )


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    points = [
        *rng.normal(size=(1_000, 4)),
        *rng.integers(1, 4, (400, 4)),
        *[np.ones(4)] * 700,
    ]
    rows = [
        (int(vec_id), point.astype(float).tolist())
        for vec_id, point in zip(rng.permutation(2_100), points, strict=True)
    ]
    return rows + rows[:30]


@pytest.fixture(scope="module")
def index(spark, rows):
    return VectorIndex.build(
        vectors(spark, rows + INVALID_VECTORS), shard_rows=150, leaf_rows=8
    )


def test_factor_one_is_exact_with_ties_duplicates_and_invalid_rows(spark, rows, index):
    query_rows = [row for row in rows if row[0] % 10 == 0]
    with settings(spark, LARGE_DATA_CONFIG):
        assert_rows(
            index.search(vectors(spark, query_rows + INVALID_VECTORS), factor=1),
            brute_force_knn(rows, query_rows),
        )


def test_duplicate_vectors_do_not_skew_shard_sizes(rows, index):
    shard_sizes = [row[0] for row in index.shards.select(size("ids")).collect()]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < 200


def test_default_factor_has_high_recall_and_bounded_distance_error(spark, rows, index):
    query_rows = rows[30:1_000:5]
    approx_hits = sorted(index.search(vectors(spark, query_rows)).collect())
    exact_hits = sorted(brute_force_knn(rows, query_rows))
    assert len(
        {(hit[0], hit[2]) for hit in approx_hits}
        & {(hit[0], hit[2]) for hit in exact_hits}
    ) > 0.9 * len(exact_hits)
    assert all(
        hit[3] <= 1.5 * exact_hit[3]
        for hit, exact_hit in zip(approx_hits, exact_hits, strict=True)
    )


def test_larger_factor_visits_fewer_leaves():
    points = np.random.default_rng(2).normal(size=(4_096, 3))
    tree = VantagePointTree.build(points, 256)[0]
    leaf_visits = [
        sum(
            len(query_indices)
            for _, query_indices in tree.leaves_within(
                points[:50], np.full(50, 0.3), factor
            )
        )
        for factor in (1, 2, 4)
    ]
    assert 50 * 256 / 5 > leaf_visits[0] > leaf_visits[1] > leaf_visits[2] >= 50


@pytest.mark.parametrize("few", [[], [(1, [1.0])], [(1, [1.0]), (2, [3.0])]])
def test_search_with_fewer_than_k_candidates(spark, few):
    vectors_df = vectors(spark, few)
    assert_rows(
        VectorIndex.build(vectors_df).search(vectors_df), brute_force_knn(few, few)
    )


def test_sample_embedding_neighbours_match_brute_force(spark, large_data_dir):
    embedding_rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{large_data_dir}/embeddings.parquet").to_pylist()
    ]
    assert_rows(
        queries.nearest_vectors(spark, large_data_dir),
        brute_force_knn(
            embedding_rows, [row for row in embedding_rows if row[0] % 100 == 0]
        ),
    )
