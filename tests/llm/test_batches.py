"""Tests for Python worker memory usage during and after batch processing."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from tillworks.llm import batches
from tillworks.llm.batches import map_texts

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def resident_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_non_matching_texts_do_not_count_toward_slice_size():
    matching_text = "a" * (batches.SLICE_BYTES // 2)
    other_text = "b" * batches.SLICE_BYTES
    slices = batches.iter_text_slices(
        pa.array(
            [
                matching_text,
                other_text,
                None,
                other_text,
                matching_text,
                "",
                matching_text,
            ]
        ),
        matching="a",
    )
    assert [text_slice.to_pylist() for text_slice in slices] == [
        [matching_text, "", "", "", matching_text],
        ["", matching_text],
    ]


def test_task_releases_freed_memory_to_os(monkeypatch):
    # Run the UDF in-process so that its memory usage can be measured.
    monkeypatch.setattr(batches.F, "arrow_udf", lambda func, result_type: func)
    retained_blocks = []

    def allocate_memory(texts):
        # Fragment the heap by retaining a few blocks, so the allocator cannot shrink it automatically.
        retained_blocks.extend([b"x" * 50_000 for _ in range(2000)][99::100])
        return texts

    texts = [pa.array(["text"])]
    list(map_texts(lambda text_slice: text_slice, texts, "string"))
    baseline_mb = resident_megabytes()
    assert list(map_texts(allocate_memory, texts, "string")) == texts
    assert resident_megabytes() - baseline_mb < 30


@pytest.mark.parametrize(("own_size", "most"), [(None, 4_500_000), ("1m", 1_200_000)])
def test_pipeline_limits_arrow_batch_size_for_long_texts(
    spark, data_dir, own_size, most
):
    session = spark.newSession()
    if own_size:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, own_size)
    docs = session.range(1200, numPartitions=1).selectExpr(
        "id AS doc_id", "'en' AS lang", "'web' AS source", "repeat('x', 10000) AS text"
    )
    corpus_pipeline.tokenize(session, docs, data_dir)
    sizes_df = docs.mapInArrow(
        lambda batch_iter: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batch_iter
        ),
        "size long",
    )
    assert max(row.size for row in sizes_df.collect()) < most
