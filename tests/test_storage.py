"""Tests for releases, scratch storage and warehouses."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tests.support import assert_rows, create_business_table, settings, task_metrics
from tillworks.session import run_concurrently, create_local_dataframe
from tillworks.sources import scratch
from tillworks.sources.releases import (
    FILE_FORMATS,
    latest_release,
    new_release,
    publish,
)
from tillworks.sources.warehouse import CatalogWarehouse


def test_interrupted_release_is_not_visible(spark, output):
    with pytest.raises(FileNotFoundError):
        latest_release(spark, output)
    publish(output, {"numbers": spark.range(1)})
    with pytest.raises(InterruptedError), new_release(spark, output) as release:
        release.write("numbers", spark.range(2))
        raise InterruptedError
    assert latest_release(spark, output)["numbers"].count() == 1

    with new_release(spark, output) as release:
        release.write("numbers", spark.range(3))
        release.report["rows"] = 3
    assert (
        latest_release(spark, output)["numbers"].count(),
        latest_release(spark, output).report,
    ) == (3, {"rows": 3})


def test_job_can_read_previous_release_while_publishing(spark, output):
    first_release = publish(output, {"numbers": spark.range(2)})
    publish(output, {"numbers": first_release["numbers"].selectExpr("id + 10 AS id")})
    assert_rows(latest_release(spark, output)["numbers"], [(10,), (11,)])
    assert_rows(first_release["numbers"], [(0,), (1,)])


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_file_formats_round_trip(spark, output, file_format):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "back\\slash",
        "Đa 🎓",
    ]
    rows = [(n % 2, text, n / 3) for n, text in enumerate(texts)]
    df = create_local_dataframe(spark, rows, "part int, text string, x double")
    release = publish(
        output,
        {"full": df, "empty": df.limit(0)},
        {"full": "part", "empty": "part"},
        file_format,
    )
    assert_rows(release["full"], df)
    assert (release["empty"].dtypes, release["empty"].count()) == (df.dtypes, 0)


def test_route_uses_no_execution_memory_and_restores_session_config(spark, output):
    def route(count):
        with new_release(spark, f"{output}/{count}") as release:
            release.route(
                spark.range(count, numPartitions=1),
                expr("if(id % 2 = 0, 'even', 'odd')"),
                {"even": ["id"], "odd": ["id"]},
            )

    sizes = (10, 1_000, 200_000)
    tasks = task_metrics(
        spark,
        lambda: run_concurrently(spark, [partial(route, count) for count in sizes]),
    )
    assert [task.peakExecutionMemory() for task in tasks] == [0, 0, 0]
    assert [
        2
        * latest_release(spark, f"{output}/{count}")["odd"].filter("id % 2 = 1").count()
        for count in sizes
    ] == [*sizes]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    assert scratch.checkpoint_dataframe(spark.range(5, numPartitions=1)).count() == 5
    assert (
        scratch.stage_as_parquet(spark.range(5, numPartitions=1), "numbers").count()
        == 5
    )
    assert len(set(checkpoint_dir.rglob("part-*")) - existing_files) == 2


def test_checkpoints_use_dir_configured_at_runtime(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            checkpointed_dfs = [
                scratch.checkpoint_dataframe(spark.range(5, numPartitions=1))
                for _ in range(2)
            ]
    assert len(list(tmp_path.rglob("part-*"))) == len(checkpointed_dfs)
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_spark)


def test_catalog_warehouse_reads_saved_table(spark):
    create_business_table(spark, "inventory", [(1, 2)]).write.saveAsTable("inventory")
    assert_rows(CatalogWarehouse(spark, "default").table("inventory"), [(1, 2)])
