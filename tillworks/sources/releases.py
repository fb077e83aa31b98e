"""Publish a job's tables atomically as immutable, versioned releases.

Each run writes its tables under ``<output>/release=<n>`` and then commits a manifest. Readers use the
latest release that has a manifest. As a result, a rerun supersedes the previous output atomically, a
partial run is never visible, and a job can read the release it is about to replace. An output
directory supports only one writer at a time.

For external tools, the one-line file ``<output>/CURRENT`` holds the current release's directory name, and
``Release.create_views`` exposes its tables under stable names in the catalog.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.functions.columns import quoted
from tillworks.session import run_concurrently
from tillworks.sources.filesystem import FileSystem

MANIFEST = "_manifest.json"
POINTER_FILE = "CURRENT"
ROUTED_TABLES_DIR = "tables"

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# For each session with active routed writes: its original writer limit, followed by the limit each write requires.
_writer_limits: dict[SparkSession, list[int]] = {}
_writer_limit_lock = threading.Lock()

# Read/write options that let each file format round-trip strings losslessly.
FILE_FORMATS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass
class Release:
    """The published output of one job run: ``release[name]`` reads a table and ``report`` holds the run's metrics.

    ``state`` is persisted for the job's next run.
    """

    spark: SparkSession
    path: str
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    report: dict[str, Any] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        file_format = table["format"]
        df = self.spark.read.load(
            f"{self.path}/{table['folder']}",
            file_format,
            schema,
            **FILE_FORMATS[file_format],
        )
        # Restore the column order, since Spark moves partition columns to the end.
        df = df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        return df.toDF(*table["names"]) if "names" in table else df

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Write a table to this release, optionally partitioned by a column."""
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {sorted(FILE_FORMATS)}, not {file_format!r}"
            )
        options = FILE_FORMATS[file_format]
        df.write.save(
            f"{self.path}/{name}", file_format, partitionBy=partition_by, **options
        )
        self.tables[name] = {
            "folder": name,
            "format": file_format,
            "schema": df.schema.jsonValue(),
        }

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Write several tables concurrently; ``partition_by`` optionally maps table names to partition columns."""
        partition_cols = partition_by or {}
        writes = [
            partial(self.write, name, df, partition_cols.get(name), file_format)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def route(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str] | Mapping[str, str]],
    ) -> None:
        """Write several tables in a single pass, routing each row to the table named by ``destination``.

        ``table_columns`` lists each table's columns, or maps them to their output names. Call this at most
        once per release. Each task keeps one file open per table, so it does not buffer or sort its rows.
        """
        selected_cols = [
            name
            for name in df.columns
            if any(name in columns for columns in table_columns.values())
        ]
        routed_path = f"{self.path}/{ROUTED_TABLES_DIR}"
        with _concurrent_output_writers(df.sparkSession, len(table_columns)):
            df.select(*selected_cols, destination.alias("table")).write.parquet(
                routed_path, partitionBy="table"
            )
        fs = FileSystem(self.spark, self.path)
        for name, columns in table_columns.items():
            fs.make_folder(f"{routed_path}/table={name}")
            schema = StructType([df.schema[column] for column in columns]).jsonValue()
            self.tables[name] = {
                "folder": f"{ROUTED_TABLES_DIR}/table={name}",
                "format": "parquet",
                "schema": schema,
            }
            if isinstance(columns, Mapping):
                self.tables[name]["names"] = list(columns.values())

    def routed_rows(self) -> DataFrame:
        """Read all tables written by ``route`` in a single scan, including the ``table`` partition column."""
        routed = (
            table
            for table in self.tables.values()
            if table["folder"].startswith(f"{ROUTED_TABLES_DIR}/")
        )
        fields = {
            column["name"]: column
            for table in routed
            for column in table["schema"]["fields"]
        }
        schema = StructType.fromJson({"fields": fields.values()}).add("table", "string")
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{ROUTED_TABLES_DIR}"
        )

    def create_views(self, namespace: str) -> None:
        """Create or replace a ``<namespace>.<name>`` view for each table, backed by a new external table."""
        for name, table in self.tables.items():
            schema, ext_table = (
                StructType.fromJson(table["schema"]),
                f"{namespace}.{name}_{uuid.uuid4().hex}",
            )
            columns = ", ".join(map(quoted, schema.names))
            opts = FILE_FORMATS[table["format"]]
            self.spark.catalog.createTable(
                ext_table,
                f"{self.path}/{table['folder']}",
                table["format"],
                schema,
                **opts,
            )
            if any(
                column.isPartition
                for column in self.spark.catalog.listColumns(ext_table)
            ):
                self.spark.catalog.recoverPartitions(ext_table)
            aliases = ", ".join(map(quoted, table.get("names", schema.names)))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{name} ({aliases}) AS SELECT {columns} FROM {ext_table}"
            )


@contextmanager
def new_release(spark: SparkSession, output: str) -> Iterator[Release]:
    """Open the next release in an output directory and commit it if the block exits without error."""
    fs = FileSystem(spark, output)
    release = Release(
        spark, _release_path(output, next(_release_numbers(fs, output), 0) + 1)
    )
    yield release
    manifest = {
        "tables": release.tables,
        "report": release.report,
        "state": release.state,
    }
    fs.write_json(f"{release.path}/{MANIFEST}", manifest)
    fs.write_text(f"{output}/{POINTER_FILE}", f"{release.path.rpartition('/')[2]}\n")


def publish(
    output: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, str] | None = None,
    file_format: str = "parquet",
) -> Release:
    """Write independent tables as the next release in an output directory."""
    with new_release(next(iter(tables.values())).sparkSession, output) as release:
        release.write_all(tables, partition_by, file_format)
    return release


def iter_releases(spark: SparkSession, output: str) -> Iterator[Release]:
    """Yield the committed releases in an output directory, newest first."""
    fs = FileSystem(spark, output)
    for number in _release_numbers(fs, output):
        path = _release_path(output, number)
        if fs.exists(f"{path}/{MANIFEST}"):
            yield Release(spark, path, **fs.read_json(f"{path}/{MANIFEST}"))


def latest_release(spark: SparkSession, output: str) -> Release:
    """Return the latest committed release in an output directory."""
    for release in iter_releases(spark, output):
        return release
    raise FileNotFoundError(f"nothing has been published in {output}")


@contextmanager
def _concurrent_output_writers(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task write to ``folders`` partition directories concurrently, avoiding a sort by partition column.

    The limit can only be set per session, so it is restored when the last overlapping write finishes.
    """
    # Spark falls back to sorting as soon as the limit is reached.
    required_limit = folders + 1
    with _writer_limit_lock:
        limits = _writer_limits.setdefault(
            spark, [int(spark.conf.get(_MAX_WRITERS_SETTING))]
        )
        limits.append(required_limit)
        spark.conf.set(_MAX_WRITERS_SETTING, max(limits))
    try:
        yield
    finally:
        with _writer_limit_lock:
            del limits[limits.index(required_limit, 1)]
            if len(limits) == 1:
                del _writer_limits[spark]
            spark.conf.set(_MAX_WRITERS_SETTING, max(limits))


def _release_path(output: str, number: int) -> str:
    return f"{output.rstrip('/')}/release={number}"


def _release_numbers(fs: FileSystem, output: str) -> Iterator[int]:
    """Yield release numbers in descending order, listing the directory only at a gap or if the pointer is missing."""
    latest = number = _read_pointer(fs, output)
    while latest and fs.exists(_release_path(output, latest + 1)):
        latest = number = latest + 1
    while number and fs.exists(_release_path(output, number)):
        yield number
        number -= 1
    matches = (re.fullmatch(r"release=([0-9]+)", name) for name in fs.names_in(output))
    listed_numbers = (int(match[1]) for match in matches if match)
    yield from sorted(
        (n for n in listed_numbers if not number < n <= latest), reverse=True
    )


def _read_pointer(fs: FileSystem, output: str) -> int:
    """Return the release number in the pointer file, or 0 if the file is missing or being rewritten."""
    try:
        match = re.fullmatch(
            r"release=([0-9]+)\n", fs.read_text(f"{output}/{POINTER_FILE}")
        )
    except Py4JJavaError:
        return 0
    return int(match[1]) if match else 0
