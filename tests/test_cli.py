"""Tests for the command-line interface."""

import json
import shutil

import pytest

from tillworks import cli
from tillworks.sources.releases import latest_release
from tillworks.streaming.outputs import StreamOutput


@pytest.mark.parametrize(
    "job", [*cli.BATCH_JOBS, *cli.STREAMING_JOBS], ids=lambda job: job.__name__
)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert "--output" in capsys.readouterr().out


def test_options_are_converted_to_parameter_types():
    options = [
        "--warehouse",
        "w",
        "--output",
        "o",
        "--model-path",
        "m",
        "--test-share",
        "0.3",
    ]
    args = cli.build_parser().parse_args(
        ["train-price-models", *options, "--feature-sets", "age", "gender,age"]
    )
    assert (args.feature_sets, args.test_share, args.seed) == (
        [["age"], ["gender", "age"]],
        0.3,
        0,
    )


def test_batch_job_prints_published_table_names(spark, small_data_dir, output, capsys):
    report_options = [
        "--names",
        "age_distribution",
        "--from-age",
        "30",
        "--to-age",
        "31",
    ]
    cli.main(
        [
            "publish-reports",
            "--warehouse",
            small_data_dir,
            "--output",
            output,
            *report_options,
        ]
    )
    assert json.loads(capsys.readouterr().out)["tables"] == ["age_distribution"]
    assert {
        row.age for row in latest_release(spark, output)["age_distribution"].collect()
    } == {30, 31}


def test_streaming_job_uses_centroids_from_batch_job(
    spark, small_data_dir, tmp_path, output
):
    segments_dir = str(tmp_path / "segments")
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    shutil.copy(f"{small_data_dir}/customer_spend_score.parquet", landing_dir)
    cli.main(
        [
            "export-segments",
            "--warehouse",
            small_data_dir,
            "--output",
            segments_dir,
            "--k",
            "3",
        ]
    )
    source_options = [
        "--arrivals",
        str(landing_dir),
        "--warehouse",
        small_data_dir,
        "--centroids",
        segments_dir,
    ]
    cli.main(["assign-segments", *source_options, "--output", output])
    members_df = StreamOutput(spark, output).read("members")
    assert members_df.count() == latest_release(spark, segments_dir)["members"].count()
    assert members_df.select("cluster").distinct().count() == 3


def test_job_reads_snapshot_from_upstream_job(spark, small_data_dir, output):
    shared_options = [
        "--warehouse",
        small_data_dir,
        "--revised-in",
        output,
        "--output",
        output,
    ]
    cli.main(["delete-students", *shared_options])
    removed_count = latest_release(spark, output).report["removed"]
    cli.main(["paginate-table", *shared_options, "--size", "10"])
    source_count = spark.read.parquet(f"{small_data_dir}/student.parquet").count()
    assert (
        latest_release(spark, output)["pages"].first().total_rows
        == source_count - removed_count
        < source_count
    )
