"""Streaming file sources that monitor directories for new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources.folders import FileSystemFolder
from tillworks.sources.schemas import schema_of

# By default Spark ignores files that are a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def watch_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files under a directory using a business table's declared schema."""
    return watch_parquet(spark, path, schema_of(table_name), files_per_batch)


def watch_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet files under a directory, including its subdirectories."""
    reader = spark.readStream.schema(schema).options(**_stream_options(files_per_batch))
    return reader.parquet(path, recursiveFileLookup=True)


def watch_folder(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> FileSystemFolder:
    """Return a drop folder that streams files as they arrive, processing each path once."""
    return FileSystemFolder(spark, path, _stream_options(files_per_batch))


def _stream_options(files_per_batch: int) -> dict[str, str]:
    return {**_UNLIMITED_FILE_AGE_OPTIONS, "maxFilesPerTrigger": str(files_per_batch)}
