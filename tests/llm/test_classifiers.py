"""Gradient checks and held-out accuracy tests for the toxicity and quality classifiers. All insults are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gridtide.cluster import materialize
from gridtide.llm.learning import SampleLimits, sample_labelled_documents
from gridtide.llm.passages import N_FEATURES, extract_passage_features
from gridtide.llm.quality_classifier import (
    BagForwardPass,
    QualitySettings,
    drop_low_quality,
    fit_quality,
    init_weights,
    score_quality,
)
from gridtide.llm.texts import Texts, iter_text_chunks
from gridtide.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    to_sorted_tuples,
    prose,
    with_placeholder_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def batch(texts: list[str]) -> Texts:
    return next(iter_text_chunks(pa.array(texts), 1 << 30))


def create_labeled_documents(spark, texts: list[str], labels) -> tuple:
    """Return document and label DataFrames, using `labels` for both the `quality` and `toxic` columns."""
    label_rows = [
        (doc_id, int(label), int(label)) for doc_id, label in enumerate(labels)
    ]
    return create_df(spark, list(enumerate(texts))), create_df(
        spark, label_rows, LABELS_SCHEMA
    )


def shouted(count: int, seed: int) -> str:
    return " ".join(f"{word.upper()}!!" for word in words(count, seed))


def test_latent_factors_learn_interactions_that_linear_weights_cannot(spark):
    # Each insult is toxic with one group and harmless with the other, so no single term predicts the label.
    rng = random.Random(0)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(1000)]
    insults = ["gnarf", "plonk"]
    groups = ["wibs", "zogs"]
    texts = [
        f"{prose(15, i)} {insults[insult]} {groups[group]}"
        for i, (insult, group) in enumerate(cases)
    ]
    labels = np.float32([insult == group for insult, group in cases])

    def evaluate_accuracy(settings: ToxicitySettings) -> float:
        model = fit_toxicity(
            *create_labeled_documents(spark, texts, labels[:800]), settings=settings
        )
        return np.mean((model.scores(batch(texts[800:])) >= 0.5) == labels[800:])

    assert evaluate_accuracy(ToxicitySettings()) > 0.95
    assert evaluate_accuracy(ToxicitySettings(joint_steps=0)) < 0.65


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(
        QualitySettings(encoding_size=4, attention_size=3), rng
    )
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    features = rng.normal(0, 0.2, (9, N_FEATURES))
    bounds = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(overrides: dict) -> float:
        return -np.log(
            np.abs(
                1
                - labels
                - BagForwardPass(weights | overrides, features, bounds).scores
            )
        ).mean()

    for name, gradient in (
        BagForwardPass(weights, features, bounds).gradients(labels).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        central_diff = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    def make_document(
        seed: int, bad_passage_idx: int | None, n_passages: int = 6
    ) -> str:
        return " ".join(
            (shouted if i == bad_passage_idx else prose)(64, 100 * seed + i)
            for i in range(n_passages)
        )

    texts = [
        make_document(seed, seed % 6 if seed % 5 < 2 else None) for seed in range(200)
    ]
    labels = np.float32([seed % 5 >= 2 for seed in range(200)])
    model = fit_quality(*create_labeled_documents(spark, texts, labels))
    clean, corrupted = model.assess(
        batch([make_document(500, None, 40), make_document(501, 39, 40)])
    ).to_pylist()
    assert clean["score"] > 0.9 and corrupted["score"] < 0.1
    assert corrupted["attention"][39] > 0.5 and sum(
        corrupted["attention"]
    ) == pytest.approx(1, abs=1e-5)


def test_passage_features_are_independent_of_batching():
    texts = ["", "a b c " * 30, " ", "a b c " * 30, "c", prose(129, 0)]
    features, bounds = extract_passage_features(batch(texts), 64)
    assert np.diff(bounds).tolist() == [1, 2, 1, 2, 1, 3]
    assert (
        features
        == np.concatenate(
            [extract_passage_features(batch([text]), 64)[0] for text in texts]
        )
    ).all()


@pytest.mark.parametrize(
    ("fit", "score", "drop", "spoil"),
    [
        (
            fit_toxicity,
            score_toxicity,
            drop_toxic,
            lambda seed: f"{prose(80, seed)} gnarf{seed} plonk",
        ),
        (fit_quality, score_quality, drop_low_quality, lambda seed: shouted(80, seed)),
    ],
)
def test_classifies_unlabeled_documents_and_scores_edge_cases(
    spark, fit, score, drop, spoil
):
    rows = [
        (doc_id, prose(80, doc_id) if doc_id % 4 else spoil(doc_id))
        for doc_id in range(300)
    ]
    train_labels = [
        (doc_id, int(doc_id % 4 > 0), int(doc_id % 4 == 0)) for doc_id in range(200)
    ]
    edge_case_labels = [
        train_labels[0],
        (1, None, None),
        (None, 0, 1),
        (5000, 0, 1),
        (900, 1, 0),
        (907, 1, 0),
        (908, 1, 0),
    ]
    model = fit(
        create_df(spark, rows + EDGE_CASE_ROWS),
        with_placeholder_columns(
            create_df(spark, train_labels + edge_case_labels, LABELS_SCHEMA), "text"
        ),
    )

    unlabeled_df = with_placeholder_columns(
        create_df(spark, rows[200:]), "score", "found"
    )
    assert to_sorted_tuples(drop(unlabeled_df, model)) == to_sorted_tuples(
        [(*row, "mine", "mine") for row in rows[200:] if row[0] % 4]
    )
    scored_rows = score(create_df(spark, EDGE_CASE_ROWS), model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert np.ptp([row.score for row in scored_rows if not row.text]) < 1e-6
    assert score(create_df(spark, []), model).count() == 0

    untrained_model = fit(create_df(spark, rows), create_df(spark, [], LABELS_SCHEMA))
    assert [
        row.score
        for row in score(create_df(spark, EDGE_CASE_ROWS), untrained_model).collect()
    ] == pytest.approx([1 / 3] * 14)


def test_sampling_respects_row_and_byte_limits_and_is_order_independent(spark):
    rows = [(doc_id, f"{doc_id:010d}") for doc_id in range(100)]
    labels_df = create_df(
        spark, [(doc_id, 1, doc_id % 2) for doc_id in range(300)], LABELS_SCHEMA
    )

    def collect_sample(documents: list[tuple], limits: SampleLimits) -> list[tuple]:
        sample_df = sample_labelled_documents(
            create_df(spark, documents), labels_df, "toxic", limits, 0, materialize
        )
        return [
            (int(row.text), row.label) for row in sample_df.orderBy("draw").collect()
        ]

    row_limited_sample = collect_sample(rows, SampleLimits(max_rows=30))
    assert len(row_limited_sample) == 30 and all(
        label == doc_id % 2 for doc_id, label in row_limited_sample
    )
    assert (
        collect_sample(rows[::-1], SampleLimits(max_bytes=125))
        == row_limited_sample[:12]
    )
