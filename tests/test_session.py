"""Tests for the SparkSession helpers."""

import subprocess
import sys
from functools import partial

import pytest

from tests.support import settings
from tillworks.session import run_concurrently, with_max_partition_bytes

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = (
    "import pickle, sys; sys.modules['tillworks'] = None; pickle.load(sys.stdin.buffer)"
)


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "analytics")
    try:
        actions = [spark.range(3).count, partial(sc.getLocalProperty, "team")]
        assert run_concurrently(spark, actions) == [3, "analytics"]
    finally:
        sc.setLocalProperty("team", None)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


@pytest.mark.parametrize(
    ("own", "bounded"),
    [("1GB", 2048), ("134217728b", 2048), ("1k", 1024), ("100", 100)],
)
def test_max_partition_bytes_preserves_lower_limit_and_other_settings(
    spark, own, bounded
):
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": own, "spark.sql.caseSensitive": "true"},
    ):
        expected = spark.conf.getAll | {
            "spark.sql.files.maxPartitionBytes": str(bounded)
        }
        assert with_max_partition_bytes(spark, 2048).conf.getAll == expected


def test_max_partition_bytes_preserves_checkpoint_dir_of_reused_session(
    spark, tmp_path
):
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    try:
        reused_session = spark.builder.config(
            "spark.checkpoint.dir", str(tmp_path)
        ).getOrCreate()
        assert with_max_partition_bytes(reused_session, 2048).conf.get(
            "spark.checkpoint.dir"
        ) == str(tmp_path)
    finally:
        spark.builder.config(
            "spark.checkpoint.dir", original_checkpoint_dir
        ).getOrCreate()
