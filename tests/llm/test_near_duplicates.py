"""Tests comparing the similarity join with a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    apply_random_edits,
)
from tests.support import LARGE_DATA_CONFIG, assert_matches_sql, assert_rows, settings
from tillworks.llm import queries, sql
from tillworks.llm.components import connected_components
from tillworks.llm.near_duplicates import (
    JaccardTest,
    keep_one_per_class,
    near_duplicate_classes,
)
from tillworks.session import create_local_dataframe


def brute_force_duplicate_classes(rows):
    def get_shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingle_sets, degrees, clusters = (
        [get_shingles(text) for _, text in rows],
        [0] * len(rows),
        list(range(len(rows))),
    )
    for left, right in combinations(range(len(rows)), 2):
        if 5 * len(shingle_sets[left] & shingle_sets[right]) >= 4 * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            clusters = [
                clusters[left] if cluster == clusters[right] else cluster
                for cluster in clusters
            ]
    memberships = [
        (cluster, doc_id)
        for cluster, (doc_id, _) in zip(clusters, rows, strict=True)
        if doc_id is not None
    ]
    min_id_by_cluster = dict(sorted(memberships, reverse=True))
    return [
        (doc_id, min_id_by_cluster.get(clusters[i]), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 30_000)
    numbered_words = [f"w{i}" for i in range(14)]
    edit_chain = [generate_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    base_variants = [
        apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(70)
    ]
    # The first two texts share exactly eight of ten shingles (Jaccard similarity 0.8).
    threshold_texts = [" ".join(numbered_words[:size]) for size in (14, 12, 9)]
    texts = [
        *base_variants,
        base_text.upper(),
        *edit_chain,
        *threshold_texts,
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    texts += [generate_text(rng, rng.randrange(1, 60)) for _ in range(40)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base_text)]


def test_clusters_and_degrees_match_brute_force_with_tiled_buckets(spark, rows):
    with settings(
        spark,
        {**LARGE_DATA_CONFIG, "spark.sql.execution.arrow.maxRecordsPerBatch": "50"},
    ):
        assert_rows(
            near_duplicate_classes(documents(spark, rows), block_nodes=16),
            brute_force_duplicate_classes(rows),
        )


def test_deduplication_keeps_first_row_per_cluster_with_all_columns(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = keep_one_per_class(docs)
    cluster_ids = {
        cluster_id for _, cluster_id, _ in brute_force_duplicate_classes(rows)
    }
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(cluster_id,) for cluster_id in [*cluster_ids, 9006]],
    )
    assert set(deduplicated_df.collect()) <= set(docs.collect())


def test_empty_input_has_no_clusters(spark):
    assert_rows(near_duplicate_classes(documents(spark, [])), [])


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    rng = random.Random(2)
    jaccard_test = JaccardTest()
    texts = [generate_text(rng, 454) for _ in range(200)]
    pairs = np.arange(400).reshape(2, -1)

    def count_retained_pairs(edits):
        signatures = jaccard_test.signatures(
            pa.array(texts + [apply_random_edits(rng, text, edits) for text in texts])
        )
        return jaccard_test.prune(signatures, np.zeros(400, int), pairs).shape[1]

    assert (count_retained_pairs(edits=10), count_retained_pairs(edits=55)) == (200, 0)


def test_minimum_match_counts_agree_with_posterior():
    jaccard_test = JaccardTest(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(num_matches, num_hashes):
        density = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return density[grid >= jaccard_test.threshold].sum() / density.sum()

    for num_bands in (4, 16, 32):
        min_matches, num_hashes = (
            jaccard_test.least_matches[num_bands],
            num_bands * jaccard_test.band_size,
        )
        assert (
            compute_posterior(min_matches - 1, num_hashes)
            < jaccard_test.tolerance
            <= compute_posterior(min_matches, num_hashes)
        )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((9999, leaf) for leaf in range(100, 3100)),
        (7, 7),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 3100), 9999]
    ]
    assert_rows(
        connected_components(create_local_dataframe(spark, edges, "a long, b long")),
        expected,
    )


def test_sample_corpus_clusters_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, data_dir),
        sql.NEAR_DUPLICATE_CLASSES,
        data_dir,
    )
