"""Predefined queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    sha2,
    size,
    to_json,
    zeroifnull,
)

from tillworks.llm import (
    credentials,
    near_duplicates,
    personal_data,
    presets,
    quality,
    repeats,
)
from tillworks.llm.neighbours import VectorIndex
from tillworks.llm.presets import read_corpus_table
from tillworks.llm.spans import span_summary


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it directly matches."""
    return near_duplicates.near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the supporting labelled examples as JSON."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    prediction = presets.train_toxicity_model(docs_df, data_dir).verdict("text")
    scored_df = docs_df.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    return scored_df.select(
        *_prediction_columns(), to_json("evidence").alias("evidence")
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence secrets, plus weak candidates confirmed by a nearby credential part."""
    findings_df = credentials.find_credentials(
        read_corpus_table(spark, data_dir, "documents")
    )
    return findings_df.select(
        "doc_id", *span_summary(col("findings"), credentials.BASE_KINDS)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card number and phone number spans, detected by rules or the tagger."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    tagger = presets.train_personal_data_tagger(docs_df)
    return personal_data.with_personal_data(docs_df, tagger).select(
        "doc_id", *span_summary(col("spans"), tagger.kinds)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter(col("vec_id") % 100 == 0)
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, and its sampling rate and copy count for the target language mix."""
    plan_df = presets.fit_language_mixture(
        read_corpus_table(spark, data_dir, "documents"), max_rate=4
    ).plan()
    posterior_cols = (
        zeroifnull(col("posteriors")[lang]).alias(f"p_{lang}")
        for lang in presets.LANGUAGE_TARGETS
    )
    return plan_df.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality: overall, content-only and metadata-only."""
    features_df = quality.measure_documents(
        read_corpus_table(spark, data_dir, "documents")
    )
    model = quality.QualityModel.fit(
        features_df, presets.read_training_labels(spark, data_dir, "quality")
    )
    return model.score(features_df).select(
        *_prediction_columns(), "content_score", "metadata_score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded bytes."""
    tokens = presets.load_default_codec().round_trip("text").alias("tokens")
    encoded_df = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", tokens)
        .select("doc_id", "tokens.*")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _prediction_columns() -> list[Column]:
    predicted = (col("score") >= 0.5).cast("int")
    return [
        col("doc_id"),
        presets.is_held_out().alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
