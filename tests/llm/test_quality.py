"""Tests for co-trained quality scores, evaluated against held-out labels."""

import random

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import assert_rows
from tillworks.llm import queries
from tillworks.llm.quality import QualityModel, measure_documents


def test_co_training_adds_pseudo_labels_and_scores_every_row(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_text(rng, rng.randrange(60, 200))
            if i % 3
            else f"{generate_text(rng, 3).upper()}!!\n" * 20
        )
        for i in range(400)
    ]
    rows = [*enumerate(texts), (400, generate_text(rng, 100_000)), *EDGE_CASE_ROWS]
    features_df = measure_documents(documents(spark, rows), metadata=["key", "label"])
    label_rows = [(i, int(i % 3 > 0)) for i in range(90)] * 2 + [
        (None, 1),
        (100, None),
        (101, 0),
        (101, 1),
    ]
    model = QualityModel.fit(
        features_df,
        labels(spark, label_rows),
        exchanges=2,
        confidence=0.85,
        per_exchange=25,
    )
    scored_rows = model.score(features_df).collect()
    assert model.pseudo_labels == (50, 50)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for row in scored_rows for score in row[1:]
    )
    for doc_id, *scores in (row for row in scored_rows if row.doc_id in range(400)):
        assert [score > 0.5 for score in scores] == [doc_id % 3 > 0] * 3


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_default_to_one_half_without_labels(spark, rows):
    features_df = measure_documents(documents(spark, rows), metadata=[])
    assert_rows(
        QualityModel.fit(features_df, labels(spark, [])).score(features_df),
        [(row[0], 0.5, 0.5, 0.5) for row in rows],
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, large_data_dir):
    labels_df = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    scored_pdf = (
        queries.quality_scores(spark, large_data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert scored_pdf.predicted[scored_pdf.quality == 1].mean() > 0.98
    assert scored_pdf.predicted[scored_pdf.quality == 0].mean() < 0.15
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.quality.mean(), abs=0.02)
