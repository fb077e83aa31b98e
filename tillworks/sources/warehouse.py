"""Look up business tables by name, independent of the storage backend."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.columns import quoted
from tillworks.session import run_concurrently
from tillworks.sources.releases import Release, iter_releases
from tillworks.sources.schemas import TABLE_COLUMNS


@dataclass(frozen=True)
class Warehouse(ABC):
    """A collection of named tables that gives jobs one interface to files, a catalog or a database."""

    spark: SparkSession

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table as stored. Raise an error if it does not exist."""

    def revision_of(self, name: str) -> Release | None:
        """Return the release that the table is read from, if any."""
        return None

    def table(self, name: str, like: str | None = None) -> DataFrame:
        """Read a business table and validate its required columns; ``like`` is its canonical name, if different."""
        df = self.read(name)
        actual_cols = {column.lower() for column in df.columns}
        missing_cols = [
            column
            for column in TABLE_COLUMNS[like or name]
            if column not in actual_cols
        ]
        if missing_cols:
            raise ValueError(
                f"table {name} lacks the columns {', '.join(missing_cols)}"
            )
        return df

    def tables(self, *names: str) -> list[DataFrame]:
        """Read and validate several business tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.table, name) for name in names]
        )


@dataclass(frozen=True)
class ParquetWarehouse(Warehouse):
    """A warehouse that stores each table under ``folder`` as a Parquet file or directory named ``<name>.parquet``."""

    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """A warehouse backed by a namespace in the session catalog."""

    namespace: str

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{quoted(name)}")


@dataclass(frozen=True)
class OverlayWarehouse(Warehouse):
    """A warehouse that reads each table's latest published version in ``output``, falling back to ``original``.

    This lets each day's changes be applied to the previous day's snapshot.
    """

    original: Warehouse
    output: str

    def read(self, name: str) -> DataFrame:
        release = self.revision_of(name)
        return release[name] if release else self.original.read(name)

    def revision_of(self, name: str) -> Release | None:
        matching_releases = (
            release
            for release in iter_releases(self.spark, self.output)
            if name in release.tables
        )
        return next(matching_releases, None) or self.original.revision_of(name)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and validate a business table from a Parquet directory."""
    return ParquetWarehouse(spark, data_dir).table(name)
