"""Tests for reading, validating and merging source files. All corrupt files are synthetic."""

import os
import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from tests.deliveries import (
    as_delimited,
    reference_read_records,
    reference_parse_fields,
)
from tests.support import assert_rows, settings
from tillworks.plans.transactions import queries
from tillworks.plans.transactions.orders import ORDER_LINE_SCHEMA, read_csv_records
from tillworks.session import create_local_dataframe
from tillworks.sources import records
from tillworks.sources.folders import TableBackedFolder, open_folder


@pytest.fixture(params=["loose", "packed"])
def deliver(spark, tmp_path, request):
    """Return a factory that builds a landing folder from paths and contents, with increasing modification times."""

    def create_folder(files):
        if request.param == "packed":
            rows = [
                (path, datetime.fromtimestamp(mtime, UTC), content)
                for mtime, (path, content) in enumerate(files.items())
            ]
            files_df = create_local_dataframe(
                spark, rows, "file_path string, modified_at timestamp, content binary"
            )
            return TableBackedFolder(spark, files_df)
        root = tmp_path / "drop földer"
        for mtime, (path, content) in enumerate(files.items()):
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_bytes(content)
            os.utime(root / path, (mtime, mtime))
        return open_folder(spark, str(root))

    return create_folder


@pytest.fixture(scope="module")
def stored_files(data_dir):
    return {
        row["file_path"]: row["content"]
        for row in pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
    }


def documents(files, ending):
    records_by_path = {
        path: reference_read_records(ending, content)
        for path, content in files.items()
        if path.endswith(f".{ending}")
    }
    return {path: rows for path, rows in records_by_path.items() if rows is not None}


def expected_valid_lines(files):
    for extension in records.READERS:
        for path, rows in documents(files, extension).items():
            parsed_lines = (list(reference_parse_fields(fields)) for _, fields in rows)
            yield from (
                (path, extension, *line)
                for line in parsed_lines
                if not any(value is False for value in line)
            )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(
        as_delimited([(order_id, 1, 1, 1, 0) for order_id in range(5000)])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        lines_df = records.accepted(
            read_csv_records(open_folder(spark, str(tmp_path)))
        ).select("order_id")
        assert lines_df.rdd.getNumPartitions() > 5
        assert_rows(lines_df, [(order_id,) for order_id in range(5000)])


def test_malformed_lines_are_rejected_regardless_of_column_pruning(deliver):
    raw_df = records.read_delimited(
        deliver({"a.csv": b"h\n1,2,3,4,5\n1,2,3,4,5,6\n"}), ORDER_LINE_SCHEMA
    )
    assert (records.accepted(raw_df).count(), records.rejected(raw_df).count()) == (
        1,
        1,
    )
    assert_rows(records.accepted(raw_df).select("order_id"), [("1",)])


def test_quality_report_matches_reference_for_each_source_file(
    spark, data_dir, stored_files
):
    quality_df = queries.delivery_quality(spark, data_dir)
    accepted_counts = Counter(line[0] for line in expected_valid_lines(stored_files))
    assert_rows(
        quality_df.filter("accepted > 0").select("file_path", "accepted"),
        accepted_counts.items(),
    )
    for extension in ("json", "xml", "xlsx"):
        readable_files = documents(stored_files, extension)
        expected = [(path, len(rows), True) for path, rows in readable_files.items()]
        expected += [
            (path, 0, False)
            for path in stored_files.keys() - readable_files
            if path.endswith(f".{extension}")
        ]
        files_df = quality_df.filter(quality_df.file_path.endswith(f".{extension}"))
        assert_rows(
            files_df.selectExpr("file_path", "accepted + rejected", "readable"),
            expected,
        )
