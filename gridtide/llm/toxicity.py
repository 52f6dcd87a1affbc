"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its words and their stems. Term i has the feature value x_i, its log-scaled count
with square-root normalization for text length. The text's logit is

    bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j / |x|^2

The linear weights w capture terms that are toxic on their own. The latent factors v capture pairwise
interactions, such as an insult combined with a group's name, that a linear model cannot represent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.cluster import scratch_tables, ship_package
from gridtide.llm.arrays import (
    binary_array,
    value_counts,
    parent_indices,
    splitmix64,
    sums,
)
from gridtide.llm.learning import (
    SampleLimits,
    collect_examples,
    sample_labelled_documents,
    prior_logit,
    sigmoid,
)
from gridtide.llm.runtime import apply_text_udf, alias_passthrough_columns
from gridtide.llm.texts import ALPHANUMERIC, Texts, TokenizedTexts, iter_batch_chunks

# Wide enough that hash collisions between benign and toxic words are negligible.
_TERM_BITS = 40
_STEM_BYTES = (4, 5, 6, 7)
# Length normalization has little effect on texts up to about this many words.
_SHORT_TEXT_WORDS = 100

_FEATURE_DTYPE = np.dtype([("term", np.int32), ("value", np.float16)])


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters. Terms in at least ``min_pairing_texts`` texts get latent factors."""

    sample: SampleLimits = SampleLimits()
    max_terms: int = 1 << 18
    min_pairing_texts: int = 10
    n_factors: int = 8
    additive_steps: int = 600
    joint_steps: int = 400
    batch_rows: int = 24
    weight_rate: float = 1.5
    factor_rate: float = 0.05
    factor_penalty: float = 0.05
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Model with hashed ``terms``, most frequent first. All have weights; only the leading ones have factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features, offsets = _features(texts, self.terms)
        terms = features["term"].copy()
        values = features["value"].astype(np.float32)
        pair_idx = np.flatnonzero(terms < len(self.factors))
        scaled = self.factors[terms[pair_idx]] * values[pair_idx, None]
        pair_offsets = np.searchsorted(pair_idx, offsets)
        interactions = _squared_row_norms(sums(scaled, pair_offsets)) - sums(
            _squared_row_norms(scaled), pair_offsets
        )
        interactions /= 2 * np.maximum(sums(values**2, offsets), 1)
        return sigmoid(
            self.bias
            + sums(self.weights[terms] * values, offsets).astype(np.float64)
            + interactions
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> FactorizationMachine:
    """Fit the model on a sample of the documents that appear in ``labels`` (``doc_id`` and ``label``).

    ``settings.sample`` limits the sample size; see ``sample_labelled_documents`` for edge cases.
    Features come from the text only. If there are no labelled texts, every score is 1/3.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with scratch_tables(spark) as materialize:
        sample_df = sample_labelled_documents(
            documents, labels, label, settings.sample, settings.seed, materialize
        )
        term_counts = (
            sample_df.mapInArrow(
                _count_terms, "term long, n_texts long, n_toxic double"
            )
            .groupBy("term")
            .agg(F.sum("n_texts").alias("n_texts"), F.sum("n_toxic").alias("n_toxic"))
            .filter("n_texts > 1")
            .orderBy(F.desc("n_texts"), "term")
            .limit(settings.max_terms)
            .toArrow()
        )
        broadcast_vocab = spark.sparkContext.broadcast(term_counts["term"].to_numpy())
        features = apply_text_udf(
            spark,
            lambda texts: binary_array(*_features(texts, broadcast_vocab.value)),
            "binary",
        )
        return _train(
            *collect_examples(sample_df, features, _FEATURE_DTYPE),
            term_counts,
            settings
        )


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed on the full text without a shuffle.

    Null or empty texts score the same as texts with no in-vocabulary terms. Rows are scored independently.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score = apply_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )
    return documents.withColumn("score", score)


def drop_toxic(
    documents: DataFrame, model: FactorizationMachine, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    aliased_df, restore_columns = alias_passthrough_columns(documents, "text")
    return restore_columns(
        score_toxicity(aliased_df, model).filter(F.col("score") < threshold)
    )


def _train(
    examples: list[np.ndarray],
    labels: np.ndarray,
    term_counts: pa.Table,
    settings: ToxicitySettings,
) -> FactorizationMachine:
    """Minimize log loss with AdaGrad, keeping the bias fixed at the labels' log-odds.

    The linear weights are trained first, so the factors learn only what the linear model cannot explain.
    Weights are non-negative, so padding a text with benign words cannot offset a toxic one.
    """
    vocabulary, n_texts, n_toxic = (column.to_numpy() for column in term_counts.columns)
    rng = np.random.default_rng(settings.seed)
    factors = rng.normal(
        0, 0.05, (np.sum(n_texts >= settings.min_pairing_texts), settings.n_factors)
    )
    weights = np.zeros(len(vocabulary), np.float32)
    factors = factors.astype(np.float32)
    model = FactorizationMachine(vocabulary, prior_logit(labels), weights, factors)
    if not len(vocabulary):
        return model

    # Scale each term's learning rate by the significance of its log odds ratio to avoid overfitting on few labels.
    weight_rates = settings.weight_rate * _log_odds_significance(
        n_toxic, n_texts, labels
    )
    weight_accum = np.ones(len(weights))
    factor_accum = np.full(len(factors), 1e-2)

    batches = rng.integers(
        len(labels),
        size=(settings.additive_steps + settings.joint_steps, settings.batch_rows),
    )
    for step, batch in enumerate(batches):
        features = np.concatenate([examples[row] for row in batch])
        terms, columns = np.unique(features["term"], return_inverse=True)
        inputs = np.zeros((len(batch), len(terms)), np.float32)
        inputs[
            np.repeat(range(len(batch)), [len(examples[row]) for row in batch]), columns
        ] = features["value"]
        pair_scale = 1 / np.maximum(_squared_row_norms(inputs), 1)
        pair_terms = (
            terms[terms < len(factors)]
            if step >= settings.additive_steps
            else terms[:0]
        )
        x = inputs[:, : len(pair_terms)]
        v = factors[pair_terms]

        factor_sums = x @ v
        interactions = (
            (_squared_row_norms(factor_sums) - x**2 @ _squared_row_norms(v))
            / 2
            * pair_scale
        )
        errors = (
            sigmoid(model.bias + inputs @ weights[terms] + interactions) - labels[batch]
        )

        gradient = errors @ inputs
        weight_accum[terms] += gradient**2
        weights[terms] = np.maximum(
            weights[terms]
            - weight_rates[terms] * gradient / np.sqrt(weight_accum[terms]),
            0,
        )

        pair_grad = errors * pair_scale
        gradient = (
            x.T @ (pair_grad[:, None] * factor_sums)
            + (settings.factor_penalty - pair_grad @ x**2)[:, None] * v
        )
        factor_accum[pair_terms] += _squared_row_norms(gradient) / settings.n_factors
        factors[pair_terms] -= (
            settings.factor_rate * gradient / np.sqrt(factor_accum[pair_terms, None])
        )
    return model


def _extract_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, value and text index of each text's distinct terms. Stems count once per distinct word."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    text_keys = parent_indices(words.bounds).astype(np.uint64) << _TERM_BITS
    keys = [text_keys | words.hashes() >> 64 - _TERM_BITS]
    encoded_keys = pa.array(keys[0]).dictionary_encode()
    unique_idx = np.empty(len(encoded_keys.dictionary), np.int64)
    unique_idx[encoded_keys.indices.to_numpy()] = np.arange(len(words))
    prefixes = words.leading_bytes()[unique_idx]
    lengths = words.lengths[unique_idx]
    text_keys = text_keys[unique_idx]
    for size in _STEM_BYTES:
        keys.append(
            (text_keys | splitmix64(prefixes & (1 << 8 * size) - 1) >> 64 - _TERM_BITS)[
                lengths >= size
            ]
        )
    keys, counts = value_counts(np.concatenate(keys).view(np.int64))
    text_idx = keys >> _TERM_BITS
    length_norms = np.sqrt(
        1 + np.diff(words.bounds) / _SHORT_TEXT_WORDS, dtype=np.float32
    )
    return (
        keys & (1 << _TERM_BITS) - 1,
        np.log2(1 + counts, dtype=np.float32) / length_norms[text_idx],
        text_idx,
    )


def _features(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse (vocabulary index, value) features and per-text offsets, dropping out-of-vocabulary terms."""
    hashes, values, text_idx = _extract_terms(texts)
    indices = (
        pc.index_in(pa.array(hashes), value_set=pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    matched_idx = np.flatnonzero(indices >= 0)
    features = np.empty(len(matched_idx), _FEATURE_DTYPE)
    features["term"], features["value"] = indices[matched_idx], values[matched_idx]
    return features, np.searchsorted(text_idx[matched_idx], np.arange(len(texts) + 1))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, over all labelled texts and over the toxic ones."""
    for batch in batches:
        for rows, texts in iter_batch_chunks(batch):
            hashes, _, text_idx = _extract_terms(texts)
            terms, term_idx, n_texts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            n_toxic = np.bincount(term_idx, rows["label"].to_numpy()[text_idx]).astype(
                np.float64
            )
            yield pa.record_batch(
                {"term": terms, "n_texts": n_texts, "n_toxic": n_toxic}
            )


def _log_odds_significance(
    n_toxic: np.ndarray, n_texts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Score each term from 0 to 1 by how far its log odds ratio exceeds two standard errors."""
    n_benign = n_texts - n_toxic
    cells = (
        np.array(
            [
                n_toxic,
                len(labels) - labels.sum() - n_benign,
                n_benign,
                labels.sum() - n_toxic,
            ]
        )
        + 0.5
    )
    lower_bounds = np.log(cells[0] * cells[1] / (cells[2] * cells[3])) - 2 * np.sqrt(
        (1 / cells).sum(axis=0)
    )
    return (np.maximum(lower_bounds, 0) / max(lower_bounds.max(), 1)) ** 2


def _squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
