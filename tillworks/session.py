"""SparkSession creation and related utilities."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# These settings do not affect results, so callers can use their own session instead.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep state for every order and customer, so it must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "tillworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_max_partition_bytes(spark: SparkSession, max_bytes: int) -> SparkSession:
    """Return a new session with the same settings and the input partition size capped at ``max_bytes``.

    The limit can only be set per session, and the caller's session may be running other jobs. Non-splittable files
    are still read whole.
    """
    # A reused session may have core settings, such as the checkpoint directory, that ``conf.set`` rejects.
    session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), spark.conf.getAll
    )
    config_key = "spark.sql.files.maxPartitionBytes"
    size, unit = re.search(
        r"(\d+)([kmgtp]?)", session.conf.get(config_key).lower()
    ).groups()
    session.conf.set(
        config_key, min(int(size) * 1024 ** "bkmgtp".index(unit or "b"), max_bytes)
    )
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as parameters or fitted values.

    Converting through Arrow produces a local relation, so the optimizer knows its size and scanning
    it needs no Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_with_tasks(function: Callable[..., T]) -> Callable[..., T]:
    """Register the module of an executor-side function to be pickled by value.

    Executors then do not need this package installed. The function must not depend on the package's other modules.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
