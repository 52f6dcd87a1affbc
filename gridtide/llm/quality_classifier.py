"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages with a single bag-level label. A dense layer encodes each passage
as h, gated attention weights it by softmax(w . (tanh(V h) * sigmoid(U h))), and a logistic unit scores
the weighted sum. All three are trained jointly, so the model learns which passages predict the label.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.cluster import scratch_tables
from gridtide.llm.arrays import (
    binary_array,
    offsets_from_lengths,
    list_array,
    parent_indices,
    struct_array,
    sums,
)
from gridtide.llm.learning import (
    Adam,
    SampleLimits,
    Weights,
    collect_examples,
    sample_labelled_documents,
    prior_logit,
    sigmoid,
)
from gridtide.llm.passages import N_FEATURES, extract_passage_features
from gridtide.llm.runtime import apply_text_udf, alias_passthrough_columns
from gridtide.llm.texts import Texts


@dataclass(frozen=True)
class QualitySettings:
    """Network dimensions and training hyperparameters."""

    sample: SampleLimits = SampleLimits()
    passage_words: int = 64
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1200
    batch_rows: int = 32
    rate: float = 0.01
    decay: float = 0.05
    seed: int = 0


@dataclass
class AttentionModel:
    """A trained attention network. ``centre`` is the training mean, subtracted from the passage features."""

    passage_words: int
    centre: np.ndarray
    weights: Weights

    def assess(self, texts: Texts) -> pa.StructArray:
        """Return each text's ``score`` and per-passage ``attention`` weights."""
        features, offsets = extract_passage_features(texts, self.passage_words)
        forward = BagForwardPass(self.weights, features - self.centre, offsets)
        return struct_array(
            score=forward.scores.astype(np.float64),
            attention=list_array(forward.attention, offsets),
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> AttentionModel:
    """Fit the model on a sample of the documents that appear in ``labels`` (``doc_id`` and ``label``).

    ``settings.sample`` limits the sample size; see ``sample_labelled_documents`` for edge cases. Features
    come from the text only. If there is no labelled text, every score is 1/3.
    """
    spark = documents.sparkSession

    def featurize(texts: Texts) -> pa.BinaryArray:
        features, offsets = extract_passage_features(texts, settings.passage_words)
        return binary_array(features, offsets * N_FEATURES)

    with scratch_tables(spark) as store:
        sample_df = sample_labelled_documents(
            documents, labels, label, settings.sample, settings.seed, store
        )
        passage_dtype = np.dtype((np.float32, N_FEATURES))
        return _train(
            *collect_examples(
                sample_df, apply_text_udf(spark, featurize, "binary"), passage_dtype
            ),
            settings
        )


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Add each document's ``score`` (0 to 1) and per-passage ``attention`` weights, which sum to 1.

    All passages are used, with no truncation. A null or empty text is treated as a single empty
    passage. Rows are scored independently, without a shuffle.
    """
    spark = documents.sparkSession
    df, restore_columns = alias_passthrough_columns(documents, "text")
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        spark,
        lambda texts: broadcast_model.value.assess(texts),
        "struct<score:double,attention:array<float>>",
    )
    return restore_columns(
        df.withColumn("found", prediction).select("*", "found.*"), "score", "attention"
    )


def drop_low_quality(
    documents: DataFrame, model: AttentionModel, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    df, restore_columns = alias_passthrough_columns(documents, "text")
    return restore_columns(score_quality(df, model).filter(F.col("score") >= threshold))


def _train(
    examples: list[np.ndarray], labels: np.ndarray, settings: QualitySettings
) -> AttentionModel:
    """Minimize document-level log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    weights = init_weights(settings, rng) | {"bias": np.float32([prior_logit(labels)])}
    if not len(labels):
        return AttentionModel(
            settings.passage_words, np.zeros(N_FEATURES, np.float32), weights
        )

    bag_sizes = np.array([len(passages) for passages in examples])
    optimizer = Adam(weights, settings.decay)
    mean = sum(passages.sum(axis=0) for passages in examples) / int(bag_sizes.sum())
    for step, batch in enumerate(
        rng.integers(len(labels), size=(settings.steps, settings.batch_rows))
    ):
        forward = BagForwardPass(
            weights,
            np.concatenate([examples[i] for i in batch]) - mean,
            offsets_from_lengths(bag_sizes[batch]),
        )
        optimizer.step(
            forward.gradients(labels[batch]),
            settings.rate * (1 - step / settings.steps),
        )
    return AttentionModel(settings.passage_words, mean, weights)


def init_weights(settings: QualitySettings, rng: np.random.Generator) -> Weights:
    """Initialize the hidden layers randomly, and the attention vector, output weights and biases to zero."""
    encoding_size = settings.encoding_size
    attention_size = settings.attention_size
    shapes = {
        "encoder": (N_FEATURES, encoding_size),
        "content": (encoding_size, attention_size),
        "gate": (encoding_size, attention_size),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    zero_init_sizes = {
        "encoder_bias": encoding_size,
        "focus": attention_size,
        "output": encoding_size,
        "bias": 1,
    }
    return weights | {
        name: np.zeros(size, np.float32) for name, size in zero_init_sizes.items()
    }


class BagForwardPass:
    """A forward pass over bags of passages that caches its activations for backpropagation."""

    def __init__(self, weights: Weights, features: np.ndarray, offsets: np.ndarray):
        self._weights = weights
        self._features = features
        self._bag = parent_indices(offsets)
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        logits = (self._content * self._gate) @ weights["focus"]
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, offsets[:-1])[self._bag]
        )
        self.attention = exp_logits / sums(exp_logits, offsets)[self._bag]
        self._pooled = sums(self.attention[:, None] * self._encoded, offsets)
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean log loss with respect to the weights."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        errors = (self.scores - labels) / len(labels)
        weighted_errors = errors[self._bag] * self.attention
        grad_logits = weighted_errors * (
            (encoded - self._pooled[self._bag]) @ weights["output"]
        )
        grad_product = np.outer(grad_logits, weights["focus"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoder = (
            np.outer(weighted_errors, weights["output"]) + grad_via_attention
        ) * (1 - encoded**2)
        return {
            "encoder": self._features.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "focus": grad_logits @ (content * gate),
            "output": errors @ self._pooled,
            "bias": errors.sum(keepdims=True),
        }
