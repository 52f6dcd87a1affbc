"""Tests for source mixing: budget allocation by capped water-filling, and seeded resampling."""

from collections import Counter

import pytest

from gridtide.llm.mixing import (
    mix_documents,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    to_sorted_tuples,
    spaced_words,
    with_placeholder_columns,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def corpus(**doc_counts_by_source: int) -> list[tuple]:
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)]


def targets(plan_df) -> dict:
    return {row.source: row.target for row in plan_df.collect()}


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 1000 words, "a" is allocated 625 but capped at 60. The excess raises "b" from 250 to 627, above its cap of 300.
    plan_df = plan_mix(
        create_df(spark, corpus(a=2, b=10, c=88), SOURCED_DOCUMENTS_SCHEMA),
        round_robin_weights([5, 2, 1]),
    )
    assert targets(plan_df) == {"a": 60, "b": 300, "c": 640}
    assert Counter(to_sorted_tuples(plan_df, "source", "repeats")) == {
        ("a", 3): 2,
        ("b", 3): 10,
        ("c", 1): 64,
        ("c", 0): 24,
    }


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["a", None, "é", "Z", "", "a "]
    rows = [(doc_id, "w " * 16, source) for doc_id, source in enumerate(sources)]
    plan_df = plan_mix(
        create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA), round_robin_weights([5, 2, 1])
    )
    assert targets(plan_df) == {"": 30, "Z": 12, "a": 6, "a ": 30, "é": 12, None: 6}


def test_oversized_budget_respects_caps_and_skips_unweighted_sources(spark):
    documents_df = create_df(spark, corpus(a=3, b=4, c=5), SOURCED_DOCUMENTS_SCHEMA)
    plan_df = plan_mix(
        documents_df, weights_by_name({"a": 1, "b": 9}), budget_share=10, max_epochs=2
    )
    assert targets(plan_df) == {"a": 60, "b": 80, "c": 0}
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents_df, weights_by_name({"a": -1}))


def test_each_source_is_within_half_a_document_of_target(spark, frugal_spark):
    rows = [
        (doc_id, "w " * (doc_id * 7 % 41), f"s{max(doc_id % 12, 3)}")
        for doc_id in range(600)
    ]
    plan_df = plan_mix(
        create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA), round_robin_weights([5, 2, 1])
    )
    sampled_word_counts = Counter()
    for row in plan_df.collect():
        assert (
            row.taken == row.size * row.repeats
            and 0 <= row.repeats - row.target // row.source_size <= 1
        )
        sampled_word_counts[row.source] += row.taken
    assert all(
        abs(sampled_word_counts[source] - target) <= 20
        for source, target in targets(plan_df).items()
    )

    reversed_df = create_df(frugal_spark, rows[::-1], SOURCED_DOCUMENTS_SCHEMA)
    assert to_sorted_tuples(
        plan_mix(reversed_df, round_robin_weights([5, 2, 1]))
    ) == to_sorted_tuples(plan_df)
    assert to_sorted_tuples(
        plan_mix(reversed_df, round_robin_weights([5, 2, 1]), seed=1)
    ) != to_sorted_tuples(plan_df)


def test_mix_repeats_edge_case_rows_unchanged_according_to_plan(spark):
    rows = [(*row, [None, "a"][i % 2]) for i, row in enumerate(EDGE_CASE_ROWS)] + [
        (1, None, "wordless")
    ]
    documents_df = with_placeholder_columns(
        create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA),
        "size",
        "repeats",
        "draw",
        "copy",
    )
    plan_rows = plan_mix(documents_df, round_robin_weights([1])).collect()
    assert len(plan_rows) == len(rows) and all(
        row.size == len(spaced_words(row.text)) for row in plan_rows
    )
    assert [
        (row.target, row.repeats) for row in plan_rows if row.source == "wordless"
    ] == [(0, 0)]
    expected = [
        (row.doc_id, row.text, row.source, *["mine"] * 4)
        for row in plan_rows
        for _ in range(row.repeats)
    ]
    assert to_sorted_tuples(
        mix_documents(documents_df, round_robin_weights([1]))
    ) == to_sorted_tuples(expected)


def test_empty_input_produces_empty_mix(spark):
    assert (
        mix_documents(
            create_df(spark, [], SOURCED_DOCUMENTS_SCHEMA),
            round_robin_weights([5, 2, 1]),
        ).count()
        == 0
    )
