"""Test the production queries on the sample tables against SQL and Python reference implementations and the labels."""

import base64
import hashlib
import zlib
from collections import Counter

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

from gridtide.llm import queries, sql
from tests.llm.corpus import to_sorted_tuples
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def labelled(sample_dir) -> pd.DataFrame:
    """Return the documents left-joined with their labels, sorted by ``doc_id``."""
    documents, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return documents.merge(labels, how="left").sort_values("doc_id")


def in_fold(doc_ids: pd.Series, fold: int, n_folds: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in doc_ids]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.line_quality, sql.TEXT_MEASURES),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(query(spark, sample_dir).select(*expected.column_names), expected)


def test_token_output_matches_reference_tokenizer(
    spark, sample_dir, tokenizer_dir, labelled
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    expected = []
    start = 0
    for doc_id, encoding in zip(
        labelled.doc_id,
        tokenizer.encode_batch(list(labelled.text), add_special_tokens=False),
    ):
        ids = [*encoding.ids, 2]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids)),
            )
        )
        start += len(ids)
    assert to_sorted_tuples(
        queries.token_output(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_warc_round_trip_preserves_payloads(spark, sample_dir, tmp_path):
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet")
    pages = pd.concat(
        [pages, pages[:20].assign(page_id=-1 - pages.page_id[:20])]
    ).sort_values("page_id")
    pages.to_parquet(tmp_path / "pages.parquet", index=False)
    expected, first_id_by_payload = [], {}
    for page_id, payload in zip(pages.page_id, pages.html.str.encode("utf-8")):
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    assert to_sorted_tuples(
        queries.warc_round_trip(spark, str(tmp_path))
    ) == to_sorted_tuples(expected)


def test_source_mix_matches_corpus_size_and_approximates_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).toPandas()
    sources = plan.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert (
        sources.target.sum() == pytest.approx(plan["size"].sum())
        and plan.repeats.max() <= 3
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_line_quality_keeps_high_quality_and_rejects_low_quality_documents(
    spark, sample_dir, labelled
):
    results = (
        queries.line_quality(spark, sample_dir)
        .toPandas()
        .merge(labelled)
        .query("n_words >= 50")
    )
    pass_rate = results.groupby("quality").kept.mean()
    assert pass_rate[1] > 0.98 and pass_rate[0] < 0.05


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_is_accurate_on_held_out_rows_without_label_leakage(
    spark, labelled, tmp_path, query, label
):
    held_out = pd.Series(in_fold(labelled.doc_id, 0, 5), labelled.index)
    labelled[["doc_id", "text"]].to_parquet(tmp_path / "documents.parquet")
    flipped_labels = labelled.assign(
        **{label: labelled[label].mask(held_out, 1 - labelled[label])}
    )
    flipped_labels[["doc_id", label]].to_parquet(tmp_path / "labels.parquet")

    scored = labelled.merge(query(spark, str(tmp_path)).toPandas())
    assert list(scored.held_out) == list(held_out) and scored.score.between(0, 1).all()
    test = scored[scored.held_out].dropna()
    assert (test.predicted == test[label]).groupby(test[label]).mean().min() > 0.7
    assert (test.predicted == test[label]).mean() > 0.95


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, labelled
):
    scored = labelled.merge(queries.language_model_scores(spark, sample_dir).toPandas())
    assert list(scored.held_out) == in_fold(scored.doc_id, 2, 7)
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert (scored.score > scored.base_score)[scored.held_out].mean() > 0.9


def test_exact_duplicates_share_class_id_and_have_all_bytes_removed(
    spark, sample_dir, labelled
):
    results = labelled.merge(
        queries.near_duplicate_classes(spark, sample_dir).toPandas()
    )
    results = results.merge(queries.repeated_passages(spark, sample_dir).toPandas())
    text_counts = results.text.map(Counter(results.text))
    assert len(results) == len(labelled) and text_counts.max() > 1
    assert (results.groupby("text").class_id.nunique() == 1).all() and (
        results.n_links >= text_counts - 1
    ).all()
    assert (results.n_removed == results.n_bytes)[
        (text_counts > 1) & (results.n_bytes >= 400)
    ].all()
    unchanged = results[results.n_spans == 0]
    assert list(unchanged.kept_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in unchanged.text
    ]
