"""Tests for line removal rules, document filtering after cleaning, and metrics on the original text."""

import random
import re
from collections import Counter

import pytest

from gridtide.llm.line_cleaning import (
    LINE_COUNT_COLUMNS,
    METRIC_COLUMNS,
    LineRules,
    apply_line_rules,
    clean_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    to_sorted_tuples,
    prose,
    with_placeholder_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MENU = "Home | News | About us | Contact."


def reference_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_each_rule_removes_matching_lines(spark):
    valid_lines = [
        "A plain sentence.",
        "",
        'She asked: "Is it 3 | 4?"\r',
        "Wait... what?!",
        prose(30, 1) + " Click here.",
    ]
    boilerplate = ["© 2024 Example. All Rights Reserved.", "This site uses cookies."]
    navigation = [MENU, "Home » Shop » Shoes"]
    punctuation = ["a heading", "BUY!! NOW!! CHEAP!!", "so### many*** marks."]
    text = "\n".join(
        [*boilerplate, *valid_lines[:2], *navigation, *valid_lines[2:], *punctuation]
    )
    row = apply_line_rules(create_df(spark, [(1, text)])).first()
    assert [row[name] for name in LINE_COUNT_COLUMNS] == [2, 2, 3]
    assert row.clean_text == "\n".join(valid_lines)
    assert row.lost_share == pytest.approx(
        1 - len("".join(valid_lines)) / len(text.replace("\n", ""))
    )


def test_drops_documents_exceeding_removal_limit_or_failing_base_metrics(spark):
    valid_text = prose(60, 1).replace("\n", " ")
    rows = [
        (1, f"{MENU}\n{valid_text}"),
        (2, f"{valid_text}\n{'x' * len(valid_text)}"),
        (3, f"{valid_text}\n{'x' * (len(valid_text) + 1)}"),
        (4, prose(49, 4)),
        (5, prose(50, 5)),
        (6, f"{prose(30, 6)}\n{prose(30, 6)}\n{prose(60, 7)}"),
        (7, f"{prose(30, 6)}\n{prose(30, 6)}\n{prose(59, 7)}"),
    ]
    documents_df = with_placeholder_columns(
        create_df(spark, rows), "kept", "words", "clean_text"
    )
    expected = [(1, valid_text), (2, valid_text), rows[4], rows[5]]
    assert to_sorted_tuples(clean_documents(documents_df)) == [
        (*row, "mine", "mine", "mine") for row in expected
    ]
    assert to_sorted_tuples(
        clean_documents(documents_df, LineRules(max_lost_share=0, min_words=0)),
        "doc_id",
    ) == [(4,), (5,), (6,)]


def test_metrics_match_reference_on_edge_cases_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "é# ",
        "🙂",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\x0c",
        " ",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)),
    ]
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    result_df = apply_line_rules(create_df(spark, rows))
    assert to_sorted_tuples(
        result_df, "doc_id", *METRIC_COLUMNS, "base_failed"
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        result_df.where("doc_id = 900"), "kept", "clean_text", "lost_share"
    ) == [(False, "", 0.0)]
    assert clean_documents(create_df(spark, [])).count() == 0


def test_physical_plan_has_no_python_udf_or_shuffle_and_tokenizes_once(spark, tmp_path):
    create_df(spark, [(1, "a")]).write.parquet(str(tmp_path / "documents"))
    cleaned_df = clean_documents(spark.read.parquet(str(tmp_path / "documents")))
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert (
        len(re.findall(r"regexp_extract_all\(coalesce\(text#\d+, \), \[\^", plan)) == 1
    )
