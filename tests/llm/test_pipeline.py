"""Tests for each stage of the corpus pipeline. The injected insults and email addresses are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_text,
    apply_random_edits,
)
from tests.support import assert_rows
from tillworks.llm.personal_data.rules import find_rule_spans
from tillworks.llm.presets import LANGUAGE_TARGETS, load_default_codec
from tillworks.llm.tables import materialize_to_storage
from tillworks.session import create_local_dataframe

TOXIC = 5001
ORIGINAL = 5002
NEAR_COPY = 5003
PRIVATE = 5004


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = " ".join(
        f"the {first}{second} of" for first in "abcdefghij" for second in "klmnopqrst"
    )
    injected_rows = [
        (TOXIC, "you stupid worthless clown"),
        (ORIGINAL, text),
        (NEAR_COPY, apply_random_edits(random.Random(1), text, 2)),
        (PRIVATE, "write to ann@example.com"),
    ]
    injected_df = create_local_dataframe(
        spark,
        [(*row, None, None, None) for row in injected_rows + EDGE_CASE_ROWS],
        source_df.schema,
    )
    stage_dfs = {
        "input": source_df.union(injected_df).selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = materialize_to_storage(
            stage(spark, list(stage_dfs.values())[-1], data_dir), name
        )
    return stage_dfs


def ids(df):
    return [row.doc_id for row in df.select("doc_id").collect()]


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages["input"].dtypes for df in list(stages.values())[:-1])


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(spark, data_dir, stages):
    clean_ids = ids(
        spark.read.parquet(f"{data_dir}/labels.parquet").filter("toxic = 0")
    )
    retained_ids = set(ids(stages["toxicity"]))
    assert TOXIC not in retained_ids and retained_ids >= {
        *clean_ids,
        *dict(EDGE_CASE_ROWS),
    }


def test_deduplication_keeps_one_document_per_cluster(stages):
    retained_ids = ids(stages["near_duplicates"])
    assert [
        retained_ids.count(doc_id)
        for doc_id in (ORIGINAL, NEAR_COPY, 9001, 9002, 9006, 9007)
    ] == [1, 0, 1, 0, 2, 1]
    assert stages["near_duplicates"].select("text").distinct().count() == len(
        retained_ids
    )


def test_personal_data_is_masked_in_place(stages):
    rows = stages["personal_data"].collect()
    assert_rows(
        stages["personal_data"].select("doc_id"),
        stages["near_duplicates"].select("doc_id"),
    )
    assert [row.text for row in rows if row.doc_id == PRIVATE] == ["write to <EMAIL>"]
    assert all(
        row.text is None
        or (row.n_chars == len(row.text) and not find_rule_spans(row.text))
        for row in rows
    )


def test_mixing_approximates_language_targets_without_upsampling(stages):
    assert stages["mixing"].exceptAll(stages["personal_data"]).isEmpty()
    word_counts = dict(
        stages["mixing"]
        .filter("lang IS NOT NULL")
        .selectExpr("lang", "size(split(text, ' ')) AS words")
        .groupBy("lang")
        .sum()
        .collect()
    )
    assert {
        lang: count / sum(word_counts.values()) for lang, count in word_counts.items()
    } == pytest.approx(LANGUAGE_TARGETS, abs=0.06)


@pytest.mark.parametrize("english", [80, 240])
def test_mixing_downsamples_only_overrepresented_languages(spark, data_dir, english):
    rng = random.Random(1)
    syllables = {"en": "th wh", "de": "zu pf", "es": "ll rr", "fr": "oi eu"}
    langs = ["en"] * english + ["de", "es", "fr"] * 40
    rows = [
        (doc_id, generate_text(rng, 50, syllables[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]
    mixed_df = corpus_pipeline.mix_languages(
        spark,
        create_local_dataframe(spark, rows, "doc_id long, text string, lang string"),
        data_dir,
    )
    doc_counts = dict(mixed_df.groupBy("lang").count().collect())
    assert doc_counts == {
        "en": pytest.approx(80, abs=(english - 80) / 8),
        "de": 40,
        "es": 40,
        "fr": 40,
    }


def test_token_ids_decode_to_mixed_documents(stages):
    decoded_df = stages["byte_pair_encoding"].select(
        "doc_id", load_default_codec().decode("token_ids").cast("string")
    )
    assert_rows(decoded_df, stages["mixing"].selectExpr("doc_id", "coalesce(text, '')"))


def test_empty_corpus_produces_empty_output(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
