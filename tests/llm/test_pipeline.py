"""End-to-end corpus pipeline tests on synthetic data with known cases and edge cases. The toxic words are made up."""

from collections import Counter

import pytest

import corpus_pipeline
from gridtide.llm.queries import TOKEN_DIR_CONF
from gridtide.llm.token_output import TokenStream
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    to_sorted_tuples,
    prose,
    with_placeholder_columns,
)

CONFLICTING_COLUMNS = (
    "score",
    "class_id",
    "hits",
    "contaminated",
    "size",
    "repeats",
    "start",
    "ids",
)

CLEAN_ROWS = [(doc_id, prose(80, doc_id)) for doc_id in range(150)]
TOXIC_ROWS = [
    (doc_id, f"{prose(80, doc_id)} gnarf plonk") for doc_id in range(200, 250)
]
DUPLICATE_ROWS = [(300, prose(80, 0)), (301, prose(80, 1) + " More.")]
CONTAMINATED_ROWS = [(400, f"{prose(50, 400)} {prose(12, 999)}")]


def write_input_corpus(spark, input_dir, rows: list[tuple]) -> str:
    rows_with_source = [
        (*row, ["web", "books", None][i % 3]) for i, row in enumerate(rows)
    ]
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in rows[::2]]
    tables = {
        "documents": with_placeholder_columns(
            create_df(
                spark, rows_with_source, "doc_id long, text string, source string"
            ),
            *CONFLICTING_COLUMNS,
        ),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(
            spark,
            [(1, prose(30, 999)), (2, None)][: len(rows)],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


@pytest.fixture
def stage_inputs(monkeypatch) -> dict:
    """Capture each stage's input DataFrame, keyed by stage name, as the pipeline runs."""
    captured_inputs = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs_df, input_dir: stage(
            spark, captured_inputs.setdefault(name, docs_df), input_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    return captured_inputs


def test_each_stage_removes_only_its_target_rows(spark, tmp_path, stage_inputs):
    session = spark.newSession()
    session.conf.set(TOKEN_DIR_CONF, str(tmp_path / "tokens"))
    output_df = corpus_pipeline.run(
        session,
        write_input_corpus(
            session,
            tmp_path,
            CLEAN_ROWS
            + TOXIC_ROWS
            + DUPLICATE_ROWS
            + CONTAMINATED_ROWS
            + EDGE_CASE_ROWS,
        ),
    )
    assert (
        len({docs_df.schema.simpleString() for docs_df in stage_inputs.values()}) == 1
    )
    assert set(
        to_sorted_tuples(stage_inputs["token_output"], *CONFLICTING_COLUMNS)
    ) == {("mine",) * len(CONFLICTING_COLUMNS)}

    raw, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(to_sorted_tuples(docs_df, "doc_id", "text"))
        for docs_df in stage_inputs.values()
    )
    assert raw - non_toxic == Counter(TOXIC_ROWS)
    assert sorted(doc_id for doc_id, _ in (non_toxic - deduplicated).elements()) == [
        300,
        301,
        907,
        908,
    ]
    assert deduplicated - decontaminated == Counter(CONTAMINATED_ROWS)
    assert set(mixed) < set(decontaminated) and 1 < max(mixed.values()) <= 3
    assert to_sorted_tuples(output_df, "doc_id") == to_sorted_tuples(
        stage_inputs["token_output"], "doc_id"
    )
    assert len(TokenStream(str(tmp_path / "tokens"))) == sum(
        row.n_tokens for row in output_df.collect()
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_corpus(spark, tmp_path, [])).count() == 0
    )
