"""Shared training utilities: fold assignment, size-limited sampling of labelled documents and an optimizer."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.cluster import Materializer
from gridtide.llm.runtime import to_utf8_bytes

Weights = dict[str, np.ndarray]


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


@dataclass(frozen=True)
class SampleLimits:
    """The maximum row count and total text size, in bytes, of a classifier's training sample."""

    max_rows: int = 10_000
    max_bytes: int = 32 << 20


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    seed: int,
    materializer: Materializer,
) -> DataFrame:
    """Return a materialized sample of untruncated ``text`` and ``label``, in ``draw`` order up to ``limits``.

    ``draw`` is a hash of ``seed`` and ``doc_id``, so the sample is independent of row order.
    Null ids, null labels and texts larger than an eighth of the byte limit are excluded. Conflicting
    labels for an id are averaged. If several texts share an id, the one that sorts first is used.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(limits.max_rows)
    )
    texts = documents.select("doc_id", to_utf8_bytes().alias("text")).filter(
        F.length("text") <= limits.max_bytes // 8
    )
    labelled_texts = texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = materializer(
        labelled_texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
    )
    sizes = (
        sample.select("draw", F.length("text").alias("size")).toArrow().sort_by("draw")
    )
    cutoff_idx = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), limits.max_bytes, "right"
    )
    return (
        sample.filter(F.col("draw") < sizes["draw"][cutoff_idx].as_py())
        if cutoff_idx < len(sizes)
        else sample
    )


def collect_examples(
    sample: DataFrame, features: Column, dtype: np.dtype
) -> tuple[list[np.ndarray], np.ndarray]:
    """Compute the binary ``features`` column on the executors and collect it with the labels, sorted by ``draw``."""
    table = sample.select("draw", "label", features.alias("features")).toArrow()
    examples = [np.frombuffer(value.as_buffer(), dtype) for value in table["features"]]
    order = np.argsort(table["draw"].to_numpy())
    return [examples[i] for i in order], table["label"].to_numpy()[order].astype(
        np.float32
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed so that empty input gives slightly less than even odds."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))


class Adam:
    """Adam with decoupled weight decay, updating named arrays in place."""

    def __init__(self, weights: Weights, weight_decay: float = 0.0):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step to the weights."""
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            values, (first_moment, second_moment) = (
                self._weights[name],
                self._moments[name],
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            if self._decay:
                values *= 1 - learning_rate * self._decay
            values -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
