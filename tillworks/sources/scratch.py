"""Materialize intermediate results in the cluster's shared scratch directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/tillworks/{label}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the scratch directory, preserving its partitioning and row order."""
    spark = df.sparkSession
    scratch_dir = get_scratch_dir(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    # Spark reads the setting only at startup, but the session config may have changed since then.
    if checkpoint_dir is None or not FileSystem(spark, scratch_dir).contains(
        scratch_dir, checkpoint_dir
    ):
        spark.sparkContext.setCheckpointDir(scratch_dir)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the scratch directory and read it back.

    Unlike a checkpoint, this allows column pruning in later scans and gives the optimizer size statistics.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
