"""Tests for word-level suffix arrays and benchmark contamination detection against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from gridtide.llm.word_suffixes import build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    to_sorted_tuples,
    plain_words,
    prose,
    with_placeholder_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_overlap(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    doc_words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, plain_words(item_text)) for item_id, item_text in items
    ):
        size = min(ngram_size, len(item_words))
        item_ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(doc_words) - size + 1):
            if tuple(doc_words[i : i + size]) in item_ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
        bool(matched_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, -2]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_flags_ten_word_overlap_but_not_nine(spark):
    item_words = words(30, 1)
    benchmark_df = with_placeholder_columns(
        create_df(
            spark, [(4, " ".join(item_words)), (12, "What is 6*7?")], ITEMS_SCHEMA
        ),
        "doc_id",
    )
    rows = [
        (
            1,
            f"{prose(20, 2)} {', '.join(item_words[5:15]).title()}! {prose(20, 3)}".replace(
                "Ö", "ö"
            ),
        ),
        (2, f"{prose(20, 2)} {' '.join(item_words[5:14])}"),
        (3, " ".join(item_words[14:23])),
        (4, f"what is 6 7 {' '.join(item_words)}"),
    ]
    documents_df = with_placeholder_columns(
        create_df(spark, rows).coalesce(1), "contaminated", "findings"
    )
    actual = to_sorted_tuples(
        find_contamination(documents_df, benchmark_df),
        "doc_id",
        "n_hit",
        "item_ids",
        "hits",
    )
    assert [(*row[:3], to_sorted_tuples(row[3])) for row in actual] == [
        (1, 10, ["4"], [(20, 30, "4")]),
        (2, 0, [], []),
        (3, 0, [], []),
        (4, 34, ["12", "4"], [(0, 4, "12"), (4, 34, "4")]),
    ]
    assert to_sorted_tuples(decontaminate(documents_df, benchmark_df)) == [
        (*row, "mine", "mine") for row in rows[1:3]
    ]
    assert to_sorted_tuples(
        find_longest_matches(create_df(spark, rows[:3]), benchmark_df)
    ) == [("4", 10, 5, 1, 20)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_contamination_matches_brute_force_across_block_sizes(
    frugal_spark, block_bytes
):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("abC") + rng.choice([" ", "-", ".\n"]) for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(4, 14))) for item_id in range(8, 20)]
    items += [
        (8, generate_text(9)),
        items[1],
        (None, generate_text(7)),
        (30, None),
        (31, "?!"),
        (32, "a " * 40),
        (33, prose(30, 905)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (800, "a " * 3000),
        *((doc_id, generate_text(doc_id)) for doc_id in range(100)),
    ]
    contamination_df = find_contamination(
        create_df(frugal_spark, rows),
        create_df(frugal_spark, items, ITEMS_SCHEMA),
        6,
        block_bytes,
    )
    expected = [
        (doc_id, *reference_overlap(doc_text, items, 6)) for doc_id, doc_text in rows
    ]
    assert to_sorted_tuples(
        contamination_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == to_sorted_tuples(expected)


def test_empty_inputs_produce_no_matches(spark):
    assert to_sorted_tuples(
        decontaminate(
            create_df(spark, EDGE_CASE_ROWS), create_df(spark, [], ITEMS_SCHEMA)
        )
    ) == to_sorted_tuples(EDGE_CASE_ROWS)
    assert (
        decontaminate(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_longest_matches(
            create_df(spark, [(1, None)]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 0
    )
