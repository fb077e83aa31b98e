"""Co-training (Blum and Mitchell, 1998) of a content classifier and a metadata classifier.

In each round both classifiers score the whole unlabelled corpus, and each adds high-confidence pseudo-labels to the
other's training set. A held-out set of true labels is used to calibrate the classifiers and fit their ensemble weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, xxhash64

from tillworks.llm.examples import sample_labels, prefilter_by_hash
from tillworks.llm.logistic import LogisticModel, sigmoid
from tillworks.llm.quality.views import decode_views, encode_views
from tillworks.llm.tables import materialize_to_storage

VIEWS = ("content", "metadata")

# About one in this many labelled texts is held out for calibration.
CALIBRATION_INTERVAL = 3

L2_PENALTY = 0.01


class Sample(NamedTuple):
    """One feature matrix per view and a label vector, decoded from ``measures``, ``tags`` and ``label`` columns."""

    views: tuple[np.ndarray, np.ndarray]
    labels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Sample:
        """Decode collected rows, sorting them so that the order does not depend on partitioning."""
        table = table.sort_by([("doc_id", "ascending"), ("measures", "ascending")])
        measures, tags, labels = (
            table[name].combine_chunks() for name in ("measures", "tags", "label")
        )
        return cls(decode_views(measures, tags), labels.to_numpy().astype(np.float64))


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, their ensemble, and the number of pseudo-labels each was trained on."""

    classifiers: tuple[LogisticModel, ...]
    combination: LogisticModel
    pseudo_labels: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels_df: DataFrame,
        exchanges: int = 3,
        confidence: float = 0.95,
        max_labelled: int = 20_000,
        per_exchange: int = 2_000,
    ) -> QualityModel:
        """Train on the output of ``measure_documents`` and a table of ``doc_id`` and ``label`` (1 for high quality).

        At most ``max_labelled`` labelled rows are collected to the driver. In each of the ``exchanges`` rounds, each
        view pseudo-labels documents whose predicted class has a probability of at least ``confidence``. These are
        sampled by hash from the whole corpus, capped at both ``per_exchange`` and the number of true training labels.
        Without labels, every score is 0.5.
        """
        sampled_labels_df = sample_labels(
            labels_df.filter(col("label").isin(0, 1)), max_labelled
        )
        joined_df = features_df.join(
            broadcast(materialize_to_storage(sampled_labels_df, "labels")),
            "doc_id",
            "left",
        )
        labelled_df = joined_df.filter(col("label").isNotNull()).groupBy(
            "doc_id", "label"
        )
        labelled_df = labelled_df.agg(
            F.max(struct("measures", "tags")).alias("row")
        ).select("doc_id", "label", "row.*")
        # Split by content hash so that duplicate texts cannot leak between the training and calibration sets.
        table = labelled_df.withColumn(
            "kept_back", F.hash("measures") % CALIBRATION_INTERVAL == 0
        ).toArrow()
        seed_set = Sample.of(table.filter(~pc.field("kept_back")))
        calibration_set = Sample.of(table.filter(pc.field("kept_back")))

        training_sets = [[seed_set] for _ in VIEWS]
        classifiers = _fit_calibrated_classifiers(training_sets, calibration_set)
        unlabelled_df = joined_df.filter(col("label").isNull())
        quota = min(per_exchange, len(seed_set.labels))
        for round_index in range(exchanges if quota else 0):
            sampling_hash = xxhash64("doc_id", "measures", lit(round_index))
            for view_index, classifier in enumerate(classifiers):
                confident_df = _pseudo_label_confident_rows(
                    unlabelled_df, view_index, classifier, confidence
                )
                sampled_df = (
                    prefilter_by_hash(confident_df, sampling_hash, quota)
                    .orderBy(sampling_hash)
                    .limit(quota)
                )
                training_sets[1 - view_index].append(Sample.of(sampled_df.toArrow()))
            classifiers = _fit_calibrated_classifiers(training_sets, calibration_set)

        ensemble = LogisticModel.calibrate(
            _logits_by_view(classifiers, calibration_set.views),
            calibration_set.labels,
            ridge=1.0,
        )
        return cls(
            classifiers,
            ensemble,
            tuple(
                sum(len(sample.labels) for sample in samples[1:])
                for samples in training_sets
            ),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and its probability of being high quality, overall and per view."""
        names = ["score", *(f"{view}_score" for view in VIEWS)]

        @arrow_udf(f"struct<{', '.join(f'{name}: double' for name in names)}>")
        def predict_scores(measures: pa.Array, tags: pa.Array) -> pa.Array:
            logits = _logits_by_view(self.classifiers, decode_views(measures, tags))
            return pa.StructArray.from_arrays(
                [self.combination.probabilities(logits), *sigmoid(logits.T)], names
            )

        return features_df.select(
            "doc_id", predict_scores("measures", "tags").alias("scores")
        ).select("doc_id", "scores.*")


def measure_documents(
    docs_df: DataFrame, metadata: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Extract both feature views in one pass over the full texts and materialize them to shared storage.

    The features take a few hundred bytes per row. Null text is treated as empty, and null in a ``metadata`` column
    is treated as its own category.
    """
    return materialize_to_storage(
        docs_df.select("doc_id", *encode_views(metadata)), "views"
    )


def _logits_by_view(
    classifiers: Sequence[LogisticModel], views: Sequence[np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [
            classifier.logits(view)
            for classifier, view in zip(classifiers, views, strict=True)
        ]
    )


def _fit_calibrated_classifiers(
    training_sets: list[list[Sample]], calibration_set: Sample
) -> tuple[LogisticModel, ...]:
    classifiers = []
    for view_index, samples in enumerate(training_sets):
        features = np.vstack([s.views[view_index] for s in samples])
        labels = np.hstack([s.labels for s in samples])
        model = LogisticModel.fit(features, labels, L2_PENALTY)
        scaling = LogisticModel.calibrate(
            model.logits(calibration_set.views[view_index])[:, None],
            calibration_set.labels,
        )
        classifiers.append(
            LogisticModel(
                model.weights * scaling.weights[0],
                model.intercept * scaling.weights[0] + scaling.intercept,
            )
        )
    return tuple(classifiers)


def _pseudo_label_confident_rows(
    unlabelled_df: DataFrame,
    view_index: int,
    classifier: LogisticModel,
    confidence: float,
) -> DataFrame:
    """Return the rows where one view's classifier meets the confidence threshold, with the predicted ``label``."""

    @arrow_udf("int")
    def predict_label(measures: pa.Array, tags: pa.Array) -> pa.Array:
        probabilities = classifier.probabilities(
            decode_views(measures, tags)[view_index]
        )
        return pa.array(
            (probabilities >= 0.5).astype(np.int32),
            mask=np.maximum(probabilities, 1 - probabilities) < confidence,
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it once for the filter and again for the projection.
    return unlabelled_df.withColumn(
        "label", predict_label.asNondeterministic()("measures", "tags")
    ).dropna(subset="label")
