"""Tests for rerunning a job, including over its existing output."""

from tests.support import assert_rows
from tillworks.plans.segments.jobs import export_segments
from tillworks.sources.warehouse import ParquetWarehouse


def test_view_contains_only_clusters_from_latest_export(spark, small_data_dir, output):
    spark.sql("CREATE DATABASE exported")
    for k in (6, 2):
        export_segments(
            ParquetWarehouse(spark, small_data_dir), output, k
        ).create_views("exported")
        assert_rows(
            spark.sql("SELECT DISTINCT cluster FROM exported.members"),
            [(cluster,) for cluster in range(k)],
        )
