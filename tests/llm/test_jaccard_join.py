"""Tests for the Jaccard similarity join against an all-pairs reference, and for candidate pair pruning."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from gridtide.llm import jaccard_join
from gridtide.llm.arrays import from_binary
from gridtide.llm.jaccard_join import drop_near_duplicates, compute_similarity_classes
from gridtide.llm.minhash import (
    JaccardSettings,
    jaccard_distances_to,
    majority_shingles,
    similarity_posteriors,
    prune_candidate_pairs,
    sketch,
)
from gridtide.llm.texts import iter_text_chunks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    to_sorted_tuples,
    prose,
    spaced_words,
    with_placeholder_columns,
    words,
)


def reference_classes(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {}
    for doc_id, tokens in (
        (doc_id, spaced_words(text)) for doc_id, text in rows if doc_id is not None
    ):
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    classes, link_counts = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for a, b in itertools.combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 5 * n_shared >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted([classes[a], classes[b]])
            classes = {
                doc_id: min_id if class_id == max_id else class_id
                for doc_id, class_id in classes.items()
            }
    return to_sorted_tuples(
        [(doc_id, classes[doc_id], link_counts[doc_id]) for doc_id in shingle_sets]
    )


def replace_random_words(original: list[str], n_edits: int, rng: random.Random) -> str:
    edit_positions = rng.sample(range(len(original)), n_edits)
    return " ".join(
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(original)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return duplicates, a large near-threshold cluster, a chain, a shared passage, short texts and edge cases."""
    rng, chain_words = random.Random(0), words(400, 1)
    texts = [prose(50, 2)] * 60 + [prose(50, 2).replace(" ", "\n ").replace("k", "K")]
    texts += [
        replace_random_words(words(120, 3), rng.randint(0, 3), rng) for _ in range(90)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 9)]
    texts += [f"{prose(60, 4)} {prose(12, seed)}" for seed in range(10, 40)]
    texts += [
        "a b",
        "A  b",
        "a b c",
        "a b c d e f",
        "x y " * 9,
        "y x " * 20,
        prose(30_000, 905) + " more",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.fixture
def texts_sent(monkeypatch) -> list[int]:
    """Spy on `_verified_links` to record how many comparison tasks each text is replicated to."""
    replication_counts = []
    original_verify = jaccard_join._verified_links

    def verify_spy(candidates_df, settings):
        replication_counts.extend(
            row.n_blocks for row in candidates_df.select("n_blocks").collect()
        )
        return original_verify(candidates_df, settings)

    monkeypatch.setattr(jaccard_join, "_verified_links", verify_spy)
    return replication_counts


def test_classes_and_link_counts_match_all_pairs_reference(spark, rows):
    assert to_sorted_tuples(
        compute_similarity_classes(create_df(spark, rows))
    ) == reference_classes(rows)


def test_splitting_groups_into_blocks_preserves_results(frugal_spark, rows):
    classes_df = compute_similarity_classes(
        create_df(frugal_spark, rows), JaccardSettings(block_shingles=1500)
    )
    assert to_sorted_tuples(classes_df) == reference_classes(rows)


def test_skips_block_comparisons_for_texts_sharing_only_boilerplate(spark, texts_sent):
    rows = [
        (doc_id, f"{prose(80, -1)} {prose(80, 10 + doc_id)}") for doc_id in range(900)
    ]
    rows += [(1000 + doc_id, f"{text} Edited.") for doc_id, text in rows[:30]]
    classes_df = compute_similarity_classes(
        create_df(spark, rows), JaccardSettings(block_shingles=1500)
    )
    assert to_sorted_tuples(classes_df) == to_sorted_tuples(
        [(doc_id, doc_id % 1000, int(doc_id % 1000 < 30)) for doc_id, _ in rows]
    )
    assert sum(texts_sent) < len(rows) / 3


def test_counts_near_duplicate_links_without_pairwise_comparison(spark, texts_sent):
    rng, original = random.Random(1), words(150, 5)
    texts = [replace_random_words(original, 1, rng) for _ in range(300)] + [
        replace_random_words(original, n, rng) for n in (2, 2, 3, 3, 4, 5)
    ]
    rows = list(enumerate([*texts, *texts[:20], *texts[-3:]]))
    classes_df = compute_similarity_classes(
        create_df(spark, rows), JaccardSettings(block_shingles=1500)
    )
    assert to_sorted_tuples(classes_df) == reference_classes(rows)
    # Comparing all 30 blocks pairwise would replicate each text 30 times.
    assert sum(texts_sent) < 2 * len(texts)


def test_drops_duplicates_linked_only_via_original_without_pairwise_comparison(
    spark, texts_sent
):
    rng, original = random.Random(2), words(150, 6)
    texts = [replace_random_words(original, n, rng) for n in [3] * 70 + [4, 5, 6, 7]]
    rows = list(enumerate([*texts, " ".join(original)]))
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows), JaccardSettings(block_shingles=1500)
    )
    representative_ids = {(class_id,) for _, class_id, _ in reference_classes(rows)}
    assert (
        to_sorted_tuples(deduplicated_df, "doc_id")
        == to_sorted_tuples(representative_ids)
        and 1 < len(representative_ids) <= 5
    )
    assert sum(texts_sent) < 2 * len(rows)


def test_computes_jaccard_distances_to_majority_shingles():
    texts = next(
        iter_text_chunks(pa.array(["a b c d", "A  b c\nx", "a b c d a b", "a"]))
    )
    centroid = majority_shingles(texts, 2)
    assert centroid.to_pylist() == [b"a b", b"b c"]
    assert jaccard_distances_to(centroid, texts, 2) == pytest.approx(
        [1 / 3, 1 / 3, 1 / 2, 1]
    )
    assert jaccard_distances_to(centroid[:0], texts, 2).tolist() == [1, 1, 1, 1]


def test_keeps_one_row_per_class_with_inclusive_threshold(spark):
    first_words = words(104, 1)
    second_words = words(104, 2)
    # The two prefixes contain 80 and 79 of 100 shingles: at and just below the threshold.
    retained_rows = [
        (1, " ".join(first_words[:84])),
        (3, " ".join(second_words[:83])),
        (4, " ".join(second_words)),
        (5, None),
        (6, ""),
    ]
    null_id_rows = [(None, "same")] * 2
    documents_df = create_df(
        spark,
        [*retained_rows, retained_rows[0], (2, " ".join(first_words)), *null_id_rows],
    )
    deduplicated_df = drop_near_duplicates(
        with_placeholder_columns(documents_df, "class_id", "place", "text_hash")
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        [(*row, "mine", "mine", "mine") for row in retained_rows + null_id_rows]
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, [])).count() == 0


def test_posterior_matches_numerical_integration():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 20, 26, 32):
        density = similarity**matches * (1 - similarity) ** (32 - matches)
        assert similarity_posteriors(32, 0.8)[matches] == pytest.approx(
            density[similarity > 0.8].sum() / density.sum(), rel=1e-4
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def count_retained_pairs(shared_shingles: int) -> int:
        texts = [
            " ".join(words(104, seed)[:size])
            for seed in range(400)
            for size in (104, shared_shingles + 4)
        ]
        sketches = sketch(JaccardSettings(), next(iter_text_chunks(pa.array(texts))))
        signatures = from_binary(sketches.field("signature"), np.uint16)[0].reshape(
            800, -1
        )
        match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
        assert (
            match_rates.mean() == pytest.approx(shared_shingles / 100, abs=0.01)
            and match_rates.std() < 0.045
        )
        return prune_candidate_pairs(
            np.arange(800).reshape(-1, 2).T, signatures, JaccardSettings()
        ).shape[1]

    assert (count_retained_pairs(40), count_retained_pairs(80)) == (0, 400)
