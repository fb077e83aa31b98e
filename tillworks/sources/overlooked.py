"""Read files that Spark's sources silently skip: empty files and hidden paths (names starting with ``.`` or ``_``).

Spark has no option to include them, so they are listed and read in tasks using PyArrow's file system API.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tillworks.session import ship_with_tasks, create_local_dataframe

# Mirrors Spark's hidden path filter. Spark does traverse directories named like Parquet summary files.
_HIDDEN_PATH_PATTERN = re.compile(
    r"/(?!_(?:common_)?metadata[^/]*/)(?:\.|_[^/=]*(?:/|\Z)|[^/]*\._COPYING_/)"
)

_FILE_SCHEMA = "file_path string, modified_at timestamp, content binary"
_ARROW_FILE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)


@dataclass(frozen=True)
class HiddenFileSearch:
    """A search for hidden or empty files that match ``pattern`` under ``prefix`` in the directory at ``root_uri``."""

    root_uri: str
    prefix: str
    pattern: str

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the file system and the root path within it."""
        filesystem, root = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", self.root_uri)
        )
        return filesystem, root.rstrip("/")

    def entries(self, path: str, recursive: bool) -> dict[str, fs.FileInfo]:
        """List matching files at or under a root-relative path. Include subdirectories if ``recursive`` is false."""
        filesystem, root = self.open()
        file_infos = [filesystem.get_file_info(f"{root}/{path}".rstrip("/"))]
        if file_infos[0].type == fs.FileType.Directory:
            file_infos = filesystem.get_file_info(
                fs.FileSelector(file_infos[0].path, recursive=recursive)
            )
        entries_by_path = {entry.path[len(root) + 1 :]: entry for entry in file_infos}
        return {
            rel_path: entry
            for rel_path, entry in entries_by_path.items()
            if self._wants(rel_path, entry, recursive)
        }

    def _wants(self, path: str, entry: fs.FileInfo, recursive: bool) -> bool:
        if not entry.is_file:
            return entry.type == fs.FileType.Directory and not recursive
        skipped_by_spark = entry.size == 0 or _HIDDEN_PATH_PATTERN.search(
            f"/{path.removeprefix(self.prefix)}"
        )
        return bool(skipped_by_spark and re.search(self.pattern, path))


def read_overlooked(spark: SparkSession, search: HiddenFileSearch) -> DataFrame:
    """Read ``file_path``, ``modified_at`` and ``content`` of matching files, searching subdirectories in parallel."""
    entries = search.entries(search.prefix, recursive=False)
    if not entries:
        return create_local_dataframe(spark, [], _FILE_SCHEMA)
    return create_local_dataframe(spark, zip(entries), "path string").mapInArrow(
        partial(_read_files, search), _FILE_SCHEMA
    )


def watch_overlooked(spark: SparkSession, search: HiddenFileSearch) -> DataFrame:
    """Stream the same rows as ``read_overlooked``, emitting each file once."""
    # Without this, an availableNow run with a Python source stops after one batch, even if that batch is only a replay.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    spark.dataSource.register(_HiddenPathStreamReader)
    paths_df = spark.readStream.load(
        format=_HiddenPathStreamReader.name(), **asdict(search)
    )
    return paths_df.mapInArrow(partial(_read_files, search), _FILE_SCHEMA)


@ship_with_tasks
def _read_files(
    search: HiddenFileSearch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = search.open()[0]
    for search_path in (
        path for batch in batches for path in batch["path"].to_pylist()
    ):
        for path, entry in search.entries(search_path, recursive=True).items():
            with filesystem.open_input_file(entry.path) as stream:
                # Truncate the modification time to milliseconds to match Spark's precision for other files.
                yield pa.record_batch(
                    [[path], [entry.mtime_ns // 10**6 * 10**3], [stream.read()]],
                    schema=_ARROW_FILE_SCHEMA,
                )


class _HiddenPathStreamReader(DataSource, DataSourceStreamReader):
    """A streaming source whose offset lists all current hidden or empty files. Assumes a drop folder has only a few."""

    def schema(self) -> str:
        return "path string"

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return self

    def initialOffset(self) -> dict:
        return {"paths": []}

    def latestOffset(self) -> dict:
        search = HiddenFileSearch(**self.options)
        return {"paths": sorted(search.entries(search.prefix, recursive=True))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        new_paths = sorted(set(end["paths"]) - set(start["paths"]))
        return [InputPartition([path]) for path in new_paths] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return zip(partition.value)
