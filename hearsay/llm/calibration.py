"""Bounded sampling of labelled texts and probability calibration, shared by the compression classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    octet_length,
    xxhash64,
)

from hearsay.llm.documents import sanitize_utf8, text_or_empty
from hearsay.llm.tasks import MEGABYTE, runs
from hearsay.llm.words import Words
from hearsay.plans.scratch import materialize_with_metrics

_PENALTY = 0.05
_NEWTON_STEPS = 100
_MAX_STEP_SIZE = 4.0
_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class Sample:
    """Untruncated texts with 0/1 labels. Each weight is the number of labelled documents a text represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_label: int,
        bytes_per_label: int,
    ) -> "Sample":
        """Draw a hash-based stratified sample using ``(doc_id, label)``, capped in rows and bytes per label.

        Ignores labels other than 0 and 1, documents with conflicting labels, and texts without words. Exact and most
        near duplicates are removed to avoid overfitting to repeated wording and leakage between training and testing.
        """
        valid_labels = (
            labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
            .groupBy("doc_id")
            .agg(
                F.min("label").cast("int").alias("label"),
                F.max("label").alias("highest"),
            )
            .filter("label = highest")
        )
        valid_labels, metrics = materialize_with_metrics(
            valid_labels, zeros=count_if(col("label") == 0), all=count("*")
        )
        negatives, positives = (
            valid_labels.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(rows_per_label)
            for label in (0, 1)
        )
        sampled_ids = broadcast(negatives.union(positives))
        texts = (
            docs.select("doc_id", text_or_empty())
            .join(sampled_ids, "doc_id")
            .select("label", "text")
            .distinct()
        )
        cumulative_bytes = F.sum(octet_length("text")).over(
            Window.partitionBy("label").orderBy(xxhash64("text"))
        )
        eligible_texts = texts.filter(
            octet_length("text") <= bytes_per_label
        ).withColumn("so_far", cumulative_bytes)
        sampled_texts = eligible_texts.filter(
            col("so_far") <= bytes_per_label
        ).withColumn("text", sanitize_utf8("text"))
        table = _deduplicate_by_minhash(
            sampled_texts.toArrow().sort_by(
                [("label", "ascending"), ("so_far", "ascending")]
            )
        )

        sampled_labels = table["label"].to_numpy()
        label_totals = np.array([metrics["zeros"], metrics["all"] - metrics["zeros"]])
        return cls(
            table["text"].combine_chunks(),
            sampled_labels,
            label_totals[sampled_labels]
            / np.bincount(sampled_labels, minlength=2)[sampled_labels],
        )

    def has_of_each(self, min_count: int) -> bool:
        """Return whether both labels have at least ``min_count`` texts."""
        return np.bincount(self.labels, minlength=2).min() >= min_count

    def folds(self, num_folds: int) -> np.ndarray:
        """Assign each text to a fold, stratified by label."""
        return np.arange(len(self.labels)) % num_folds


@dataclass(frozen=True)
class Logistic:
    """Logistic model that maps a few features per text to the probability of label 1 (Platt scaling)."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Logistic":
        """Fit a weighted logistic regression, with a small L2 penalty so that it also converges on separable data."""
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-9)
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        weights = weights / weights.mean()
        coefficients = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ coefficients)
            gradient = design.T @ (weights * (probs - labels)) + _PENALTY * coefficients
            hessian = (
                design.T * weights * probs * (1 - probs)
            ) @ design + _PENALTY * np.eye(len(coefficients))
            step = np.linalg.solve(hessian, gradient)
            coefficients -= step / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
        slopes = coefficients[:-1] / scale
        return cls(slopes, float(coefficients[-1] - mean @ slopes))

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        return _sigmoid((features * self.slopes).sum(axis=1) + self.intercept)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _deduplicate_by_minhash(table: pa.Table) -> pa.Table:
    """Keep the first text for each MinHash value, dropping texts without words."""
    empty_sentinel = np.iinfo(np.uint64).max
    minhashes = [np.empty(0, np.uint64)]
    for batch in runs(table.to_batches(), MEGABYTE):
        minhashes.append(np.full(batch.num_rows, empty_sentinel))
        np.minimum.at(minhashes[-1], *Words(batch["text"]).shingles(_SHINGLE_WORDS))
    unique_hashes, first_indices = np.unique(
        np.concatenate(minhashes), return_index=True
    )
    return table.take(np.sort(first_indices[unique_hashes != empty_sentinel]))
