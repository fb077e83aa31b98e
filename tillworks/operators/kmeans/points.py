"""Distributed k-means training points, and the aggregation and sampling passes over them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, get

from tillworks.functions.columns import quoted
from tillworks.functions.numbers import all_finite
from tillworks.operators.kmeans import kernels
from tillworks.operators.ranking import top_rows_per_group
from tillworks.sources.scratch import checkpoint_dataframe

# Up to this many tasks, partial results are collected directly. With more, they are merged on the executors first.
MAX_UNMERGED_TASKS = 32


class WeightedPoints:
    """Distinct feature vectors with their weights. Each pass collects only a few rows per cluster."""

    def __init__(
        self, weighted_df: DataFrame, aliases: dict[str, str], seed: int
    ) -> None:
        self._weighted = weighted_df
        self._axes = aliases
        self._seed = seed
        self._samples = count()
        self._many_tasks = weighted_df.rdd.getNumPartitions() > MAX_UNMERGED_TASKS

    def cluster_totals(self, runs: Sequence[kernels.Step]) -> list[np.ndarray]:
        """Return an array for each ``(features, centers)`` run, with one row of totals per cluster."""
        runs = [(self._named(features), centers) for features, centers in runs]
        totals = [
            np.zeros((len(centers), kernels.SUMS + len(aliases)))
            for aliases, centers in runs
        ]
        partials_df = self._weighted.mapInArrow(
            partial(kernels.cluster_totals, runs), kernels.TOTALS_SCHEMA
        )
        if self._many_tasks:
            sums = (
                F.sum(get("totals", index))
                for index in range(kernels.SUMS + len(self._axes))
            )
            partials_df = partials_df.groupBy("run", "cluster").agg(array(*sums))
        for run, cluster, row in partials_df.collect():
            totals[run][cluster] += row[: totals[run].shape[1]]
        return totals

    def sample_far(
        self, runs: Sequence[tuple[Sequence[str], np.ndarray]], sample_size: int
    ) -> list[np.ndarray]:
        """Sample up to ``sample_size`` new points per run, favouring those far from its current centers."""
        hash_sql = f"xxhash64({self._seed:d}L, {next(self._samples)}, {', '.join(self._axes.values())})"
        exponential_variate = expr(
            f"-ln((shiftrightunsigned({hash_sql}, 12) + 0.5D) / {2**52})"
        )
        aliased_runs = [(self._named(features), centers) for features, centers in runs]
        sampled_df = self._weighted.withColumn("draw", exponential_variate).mapInArrow(
            partial(kernels.far_points, aliased_runs, sample_size),
            kernels.SAMPLE_SCHEMA,
        )
        if self._many_tasks:
            sampled_df = top_rows_per_group(
                sampled_df, ["run"], ["priority"], sample_size
            )
        samples: list[list] = [[] for _ in runs]
        for row in sorted(sampled_df.collect()):
            samples[row.run].append(row.place)
        return [
            np.unique(np.reshape(sample[:sample_size], (-1, len(features))), axis=0)
            for sample, (features, _) in zip(samples, runs, strict=True)
        ]

    def _named(self, features: Sequence[str]) -> list[str]:
        return [self._axes[name] for name in features]


@contextmanager
def cached_points(
    df: DataFrame, features: Sequence[str], seed: int = 0
) -> Iterator[WeightedPoints]:
    """Deduplicate feature vectors into count-weighted points and cache them for the duration of a fit.

    Rows with a missing or infinite feature are dropped. The cache is backed by a checkpoint, so losing
    an executor only requires rereading its partitions.
    """
    aliases = {name: f"x{index}" for index, name in enumerate(dict.fromkeys(features))}
    deduplicated_df = (
        df.selectExpr(
            *(f"double({quoted(name)}) AS {alias}" for name, alias in aliases.items())
        )
        .filter(all_finite(*aliases.values()))
        .groupBy(*aliases.values())
        .agg(F.count("*").cast("double").alias("weight"))
    )
    weighted_df = checkpoint_dataframe(deduplicated_df).persist()
    try:
        yield WeightedPoints(weighted_df, aliases, seed)
    finally:
        weighted_df.unpersist()
