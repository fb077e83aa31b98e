"""A Parquet table with upsert support, built on releases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillworks.operators.grouping import latest_by
from tillworks.session import create_local_dataframe
from tillworks.sources.releases import Release, new_release, iter_releases

# Upserting a row with this column set to true deletes its key.
TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table made up of the latest snapshot and subsequent deltas. Keys must not be null.

    An upsert is idempotent and writes only the changed rows, so its cost is independent of the table
    size. After ``compact_every`` upserts, the deltas are compacted into a new snapshot.
    """

    spark: SparkSession
    folder: str
    compact_every: int = 20

    def create(
        self,
        keys: Sequence[str],
        df_or_schema: DataFrame | StructType,
        closed: bool = False,
    ) -> None:
        """Create the table if it does not exist, either seeded from a DataFrame or empty with a given schema.

        A ``closed`` table never gains new keys: changes to unknown keys are ignored at read time.
        """
        if not self._current_releases():
            self._release_snapshot({"keys": list(keys), "closed": closed}, df_or_schema)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._release_snapshot(self._current_releases()[0].report, rows)

    def upsert(self, rows: DataFrame) -> None:
        """Insert, update or delete rows by key. Keys must be unique within ``rows``."""
        with new_release(self.spark, self.folder) as release:
            release.write(
                "changes",
                (
                    rows
                    if TOMBSTONE_COLUMN in rows.columns
                    else rows.withColumn(TOMBSTONE_COLUMN, lit(False))
                ),
            )
        if len(self._current_releases()) > self.compact_every:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with all subsequent deltas."""
        releases = self._current_releases()
        if not releases:
            raise FileNotFoundError(f"there is no table in {self.folder}")
        snapshot, *deltas = releases
        keys = snapshot.report["keys"]
        schema = StructType.fromJson(snapshot.report["schema"])
        snapshot_df = (
            snapshot["rows"]
            if snapshot.tables
            else create_local_dataframe(self.spark, [], schema)
        )
        if not deltas:
            return snapshot_df
        delta_dfs = (
            release["changes"].withColumn("_order", lit(order))
            for order, release in enumerate(deltas)
        )
        changes_df = latest_by(
            reduce(DataFrame.unionByName, delta_dfs), keys, ["_order"]
        )
        upserts_df = changes_df.filter(~col(TOMBSTONE_COLUMN)).select(*schema.names)
        if snapshot.report["closed"]:
            upserts_df = upserts_df.join(snapshot_df, keys, "left_semi")
        return upserts_df.unionByName(snapshot_df.join(changes_df, keys, "left_anti"))

    def _release_snapshot(
        self, settings: Mapping[str, Any], df_or_schema: DataFrame | StructType
    ) -> None:
        with new_release(self.spark, self.folder) as release:
            if isinstance(df_or_schema, DataFrame):
                release.write("rows", df_or_schema)
            schema = (
                df_or_schema.schema
                if isinstance(df_or_schema, DataFrame)
                else df_or_schema
            )
            release.report.update(settings, schema=schema.jsonValue())

    def _current_releases(self) -> list[Release]:
        """Return the latest snapshot and the delta releases after it, oldest first."""
        releases = []
        for release in iter_releases(self.spark, self.folder):
            releases.insert(0, release)
            if "changes" not in release.tables:
                break
        return releases
