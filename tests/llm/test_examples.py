"""Tests comparing hash-based sampling of training data with a full sort."""

from pyspark.sql.functions import col, xxhash64

from tests.llm.corpora import labels
from tests.support import assert_rows
from tillworks.llm.examples import sample_labels, prefilter_by_hash


def test_prefilter_reduces_rows_and_keeps_lowest_hashes_per_group(spark):
    input_df = spark.range(100_000).selectExpr(
        "least(id, 30000) AS id", "if(id < 20, 'rare', 'common') AS kind"
    )
    hash_col = xxhash64("id")
    candidates_df = prefilter_by_hash(input_df, hash_col, 100, per="kind").distinct()
    assert candidates_df.count() < 400
    for kind in ("rare", "common"):
        assert_rows(
            *(
                df.filter(col("kind") == kind).orderBy(hash_col).limit(100)
                for df in (candidates_df, input_df.distinct())
            )
        )


def test_sample_labels_selects_lowest_hashes(spark):
    labels_df = spark.range(50_000).selectExpr("id AS doc_id", "int(id % 2) AS label")
    assert_rows(
        sample_labels(labels_df, 50), labels_df.orderBy(xxhash64("doc_id")).limit(50)
    )


def test_sample_labels_excludes_null_and_conflicting_labels(spark):
    labels_df = labels(
        spark, [(1, 0), (1, 0), (2, 0), (2, 1), (3, None), (None, 1), (4, 1), (4, None)]
    )
    assert_rows(sample_labels(labels_df, 10), [(1, 0), (4, 1)])
    assert_rows(sample_labels(labels(spark, []), 10), [])
