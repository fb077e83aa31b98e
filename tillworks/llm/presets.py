"""Table readers and default settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tillworks.llm.byte_pairs import BytePairCodec
from tillworks.llm.examples import sample_labelled_texts
from tillworks.llm.mixing import DomainClassifier, Mixture
from tillworks.llm.mixing.mixture import HEADROOM
from tillworks.llm.personal_data import Tagger, rule_labelled, train_tagger
from tillworks.llm.toxicity import ToxicityModel
from tillworks.sources.warehouse import ParquetWarehouse

RANK_FILE = "byte_bpe_50k.tiktoken"

# Target token share per language, and the maximum number of documents used to train the language classifier.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
LANGUAGE_EXAMPLES = 10_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return ParquetWarehouse(spark, data_dir).read(table_name)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for evaluation. A null ``doc_id`` is never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from ``labels``, excluding held-out documents."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding held-out labels."""
    return ToxicityModel.fit(
        docs, read_training_labels(docs.sparkSession, data_dir, "toxic")
    )


def train_personal_data_tagger(docs: DataFrame) -> Tagger:
    """Train a PII tagger on ``docs``, using rule matches as labels."""
    return train_tagger(rule_labelled(docs.select("text")))


def fit_language_mixture(
    docs: DataFrame, max_rate: float, headroom: float = HEADROOM
) -> Mixture:
    """Fit sampling rates that rebalance ``docs`` to ``LANGUAGE_TARGETS``.

    The declared ``lang`` is used only to label the classifier's training sample.
    """
    examples = sample_labelled_texts(
        docs, docs.select("doc_id", col("lang").alias("label")), LANGUAGE_EXAMPLES
    )
    classifier = DomainClassifier.fit(
        examples.withColumnRenamed("label", "domain"), LANGUAGE_TARGETS
    )
    return Mixture.fit(
        docs, classifier, LANGUAGE_TARGETS, max_rate=max_rate, headroom=headroom
    )


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the BPE vocabulary of about 50,000 tokens from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )
