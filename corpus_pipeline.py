"""Preprocessing pipeline that turns raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the directory of input tables. Its result is
materialized to shared storage, so losing an executor never recomputes more than part of one stage. Stages that run
Python UDFs leave the reduced Arrow batch size set on the session, because their results are evaluated lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillworks.llm import presets
from tillworks.llm.batches import configure_arrow_batch_size
from tillworks.llm.near_duplicates import keep_one_per_class
from tillworks.llm.personal_data import mask_personal_data
from tillworks.llm.tables import materialize_to_storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Other rows, including duplicates, are unchanged."""
    configure_arrow_batch_size(spark)
    return docs.filter(
        presets.train_toxicity_model(docs, sf_dir).verdict("text")["score"] < 0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts with no words form a single cluster."""
    configure_arrow_batch_size(spark)
    return keep_one_per_class(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    configure_arrow_batch_size(spark)
    return mask_personal_data(
        docs, presets.train_personal_data_tagger(docs)
    ).withColumn("n_chars", length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages, without replacement, just enough to reach their target token proportions.

    A missing language is inferred from the text. If no document has a language label, all documents are kept.
    """
    return presets.fit_language_mixture(docs, max_rate=1, headroom=1).draw()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens`` per row. Null text yields no tokens."""
    configure_arrow_batch_size(spark)
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        presets.load_default_codec().encode("text").alias("token_ids"),
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal),
    ("mixing", mix_languages),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the token IDs of the retained documents."""
    docs = presets.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir), name)
    return docs
