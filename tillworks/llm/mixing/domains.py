"""A multinomial naive Bayes classifier over hashed words, implemented with joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from tillworks.llm.tables import (
    with_evaluation_dependency,
    row_key,
    materialize_to_storage,
    text_or_empty,
)

# Number of feature hashing buckets, which bounds the size of the broadcast model.
NUM_BUCKETS = 1 << 16

# Fixed-point scale. Log-likelihoods are summed as integer multiples of it, so the sum is independent of row order.
UNIT = 2.0**-16

# Cap on the effective word count of a text, since words are far from independent. Without it, a text that mixes two
# domains would be assigned entirely to one.
EVIDENCE_WORDS = 8


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted classifier. ``weights`` maps each ``bucket`` to ``logs``, its log-likelihood in each of the ``domains``."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, domains: Iterable[str]) -> DomainClassifier:
        """Fit the classifier from the word counts of a DataFrame with ``text`` and ``domain`` columns.

        Rows with a null or unlisted domain are ignored. Domains with no words are excluded from the classifier.
        """
        words = labelled.filter(col("domain").isin(*domains)).select(
            "domain", posexplode(_split_words()).alias("place", "word")
        )
        count_exprs = [
            count("*").alias("words"),
            count_if(col("place") == 0).alias("texts"),
        ]
        counts = materialize_to_storage(
            words.groupBy("domain", _word_bucket().alias("bucket")).agg(*count_exprs),
            "domain-words",
        )
        totals = sorted(counts.groupBy("domain").sum("words", "texts").collect())

        # Smooth relative frequencies instead of counts, so rare words do not bias predictions towards small domains.
        log_likelihoods = [
            F.round(
                log(
                    F.sum(when(col("domain") == domain, col("words")).otherwise(0))
                    / num_words
                    + 0.1 / NUM_BUCKETS
                )
                / UNIT
            )
            for domain, num_words, _ in totals
        ]
        weights = counts.groupBy("bucket").agg(
            array(*log_likelihoods).cast("array<long>").alias("logs")
        )
        return cls(
            tuple(row[0] for row in totals),
            tuple(math.log(row[2]) for row in totals),
            weights,
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return the row count (``rows``), ``n_tokens`` and domain ``posteriors`` per distinct ``key`` of id and text.

        Tokens are delimited by whitespace. A text with no tokens, or only unknown ones, falls back to the priors.
        """
        words = docs.select(row_key().alias("key"), _split_words().alias("words"))
        words = words.select(
            "key",
            size("words").alias("n_tokens"),
            explode_outer(with_evaluation_dependency("key", "words")).alias("word"),
        )
        weighted_words = words.withColumn("bucket", _word_bucket()).join(
            broadcast(self.weights), "bucket", "left"
        )
        sum_exprs = [
            F.sum(col("logs")[i]).alias(f"log_{i}") for i in range(len(self.domains))
        ]
        doc_scores = weighted_words.groupBy("key", "n_tokens").agg(
            count("*").alias("seen"), *sum_exprs
        )
        doc_scores = doc_scores.withColumn(
            "rows", expr("seen DIV greatest(n_tokens, 1)")
        )

        scale = UNIT / greatest(col("n_tokens") / EVIDENCE_WORDS, lit(1))
        logits = (
            zeroifnull(f"log_{i}") / col("rows") * scale + log_prior
            for i, log_prior in enumerate(self.log_priors)
        )
        return (
            doc_scores.withColumn("logits", array(*logits).cast("array<double>"))
            .withColumn(
                "odds",
                transform("logits", lambda logit: exp(logit - array_max("logits"))),
            )
            .withColumn(
                "all_odds",
                aggregate("odds", lit(0.0), lambda total, odds: total + odds),
            )
            .select(
                "key",
                "rows",
                "n_tokens",
                transform("odds", lambda odds: odds / col("all_odds")).alias(
                    "posteriors"
                ),
            )
        )


def _split_words() -> Column:
    return array_remove(split(text_or_empty(), r"\s+"), "")


def _word_bucket() -> Column:
    return when(col("word").isNotNull(), pmod(F.hash("word"), lit(NUM_BUCKETS)))
