"""Drop folders: files delivered by upstream systems, stored in a directory or as rows of a table."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    split,
    substr,
    url_decode,
    when,
)

from tillworks.session import ship_with_tasks
from tillworks.sources.filesystem import FileSystem
from tillworks.sources.overlooked import (
    HiddenFileSearch,
    read_overlooked,
    watch_overlooked,
)


@dataclass(frozen=True)
class DropFolder(ABC):
    """A collection of source files, each identified by its root-relative ``file_path`` and its ``modified_at``."""

    spark: SparkSession
    prefix: str = field(default="", kw_only=True)

    def under(self, subfolder: str) -> Self:
        """Return a copy restricted to a subfolder. File paths remain relative to the original root."""
        return replace(self, prefix=f"{self.prefix}{subfolder}/")

    @abstractmethod
    def files(self, extensions: Sequence[str], ignore_case: bool = False) -> DataFrame:
        """Return one row per file with a matching extension, with its bytes in ``content``."""

    @abstractmethod
    def lines(self, ending: str, header: bool = True) -> DataFrame:
        """Return one row per ``line``, splitting on LF or CRLF. Skip any ``header`` and empty or space-only lines."""


@dataclass(frozen=True)
class FileSystemFolder(DropFolder):
    """A drop folder backed by a directory, read recursively. Large delimited files are split across tasks.

    Set ``stream_options`` to read it as a stream. Empty files and hidden files (names starting with ``.`` or ``_``)
    are included. Disable ``thorough`` if such names mark incomplete uploads, or if the storage is only
    accessible through Spark.
    """

    root: str
    stream_options: Mapping[str, str] | None = None
    thorough: bool = True

    def files(self, extensions: Sequence[str], ignore_case: bool = False) -> DataFrame:
        skipped_files_df = self._overlooked(extensions, ignore_case)
        if ignore_case:
            extensions = [
                "".join(f"[{char.lower()}{char.upper()}]" for char in ext)
                for ext in extensions
            ]
        schema = "path string, modificationTime timestamp, length long, content binary"
        files_df = self._load("binaryFile", schema, extensions, {}).select(
            "file_path", "modified_at", "content"
        )
        return (
            files_df if skipped_files_df is None else files_df.union(skipped_files_df)
        )

    def lines(self, ending: str, header: bool = True) -> DataFrame:
        raw_df = self._load("text", "value string", [ending], {"lineSep": "\n"})
        raw_df = raw_df.withColumn("value", make_valid_utf8("value"))
        lines_df = _clean_lines(
            raw_df.mapInArrow(_drop_headers, raw_df.schema) if header else raw_df,
            "value",
        )
        skipped_files_df = self._overlooked([ending])
        return (
            lines_df
            if skipped_files_df is None
            else lines_df.union(_explode_lines(skipped_files_df, header))
        )

    def _overlooked(
        self, extensions: Sequence[str], ignore_case: bool = False
    ) -> DataFrame | None:
        if not self.thorough:
            return None
        root_uri = FileSystem(self.spark, self.root).uri(self.root)
        search = HiddenFileSearch(
            root_uri, self.prefix, rf"{_extension_pattern(extensions, ignore_case)}\Z"
        )
        return (read_overlooked if self.stream_options is None else watch_overlooked)(
            self.spark, search
        )

    def _load(
        self,
        file_format: str,
        schema: str,
        extensions: Sequence[str],
        options: Mapping[str, str],
    ) -> DataFrame:
        is_streaming = self.stream_options is not None
        reader = (
            self.spark.readStream.options(**self.stream_options)
            if is_streaming
            else self.spark.read
        )
        df = reader.load(
            f"{self.root}/{self.prefix}",
            file_format,
            schema,
            recursiveFileLookup="true",
            pathGlobFilter=f"*.{{{','.join(extensions)}}}",
            **options,
        )
        modified_at = col("_metadata.file_modification_time").alias("modified_at")
        in_first_split = (col("_metadata.file_block_start") == 0).alias(
            "in_first_split"
        )
        return df.select(
            self._relative_path().alias("file_path"), modified_at, in_first_split, "*"
        )

    def _relative_path(self) -> Column:
        root_path = (
            FileSystem(self.spark, self.root).absolute_path(self.root).rstrip("/")
        )
        encoded_path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
        # Escape plus signs, because url_decode expects form data and would decode them as spaces.
        absolute_path = url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
        return substr(absolute_path, lit(len(root_path) + 2))


@dataclass(frozen=True)
class TableBackedFolder(DropFolder):
    """A drop folder backed by a table of ``file_path``, ``modified_at`` and ``content``.

    Millions of small files are far cheaper to list and scan in this form.
    """

    table: DataFrame

    def files(self, extensions: Sequence[str], ignore_case: bool = False) -> DataFrame:
        path = col("file_path")
        path_filter = path.startswith(self.prefix) & path.rlike(
            rf"{_extension_pattern(extensions, ignore_case)}\z"
        )
        return self.table.filter(path_filter).select(
            "file_path", "modified_at", "content"
        )

    def lines(self, ending: str, header: bool = True) -> DataFrame:
        return _explode_lines(self.files([ending]), header)


def open_folder(spark: SparkSession, location: str) -> DropFolder:
    """Open a drop folder, backed by a table if ``location`` ends in ``.parquet`` and by a directory otherwise."""
    location = location.rstrip("/")
    if location.endswith(".parquet"):
        return TableBackedFolder(spark, spark.read.parquet(location))
    return FileSystemFolder(spark, location)


def _extension_pattern(extensions: Sequence[str], ignore_case: bool) -> str:
    return rf"{'(?i)' if ignore_case else ''}\.({'|'.join(map(re.escape, extensions))})"


def _explode_lines(files_df: DataFrame, header: bool) -> DataFrame:
    lines = posexplode(
        split(make_valid_utf8(col("content").cast("string")), "\n")
    ).alias("number", "line")
    return _clean_lines(
        files_df.select("file_path", "modified_at", lines).filter(
            col("number") >= int(header)
        ),
        "line",
    )


def _clean_lines(lines_df: DataFrame, column_name: str) -> DataFrame:
    line = when(
        col(column_name).endswith("\r"), left(column_name, length(column_name) - 1)
    ).otherwise(col(column_name))
    return lines_df.select("file_path", "modified_at", line.alias("line")).filter(
        "trim(line) != ''"
    )


@ship_with_tasks
def _drop_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first split. Spark's text source does not provide line numbers."""
    last_path = pa.array([""])
    for batch in filter(len, batches):
        first_split_paths = pc.if_else(
            batch["in_first_split"], batch["file_path"], ""
        ).cast(pa.string())
        previous_paths = pa.concat_arrays([last_path, first_split_paths[:-1]])
        yield batch.filter(
            pc.or_(
                pc.equal(first_split_paths, previous_paths),
                pc.equal(first_split_paths, ""),
            )
        )
        last_path = first_split_paths[-1:]
