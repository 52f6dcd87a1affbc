"""Tests for the tokenization, span and Spark utilities shared by the operators."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtide.cluster import scratch_tables
from gridtide.llm.components import connected_components
from gridtide.llm.runtime import skew_safe_left_join, alias_passthrough_columns
from gridtide.llm.spans import SPANS_SCHEMA, covered_length, merge_spans
from gridtide.llm.storage import locate
from gridtide.llm.texts import ALPHANUMERIC, NON_SPACE, TokenizedTexts, iter_text_chunks
from tests.llm.corpus import (
    create_df,
    to_sorted_tuples,
    plain_words,
    spaced_words,
    with_placeholder_columns,
)

TEXTS = st.lists(
    st.text("aB é\n\t.\x00-" + "w" * 20, max_size=90), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 200))
def test_tokens_match_regex_reference_and_hash_by_value(texts, chunk_bytes):
    for word_bytes, tokenize in (
        (NON_SPACE, spaced_words),
        (ALPHANUMERIC, plain_words),
    ):
        actual, token_hashes = [], set()
        for chunk in iter_text_chunks(pa.array(["skipped", *texts])[1:], chunk_bytes):
            tokenized = TokenizedTexts(chunk, word_bytes)
            tokens = [token.decode() for token in tokenized.values().to_pylist()]
            actual += [
                tokens[start:end]
                for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
            ]
            token_hashes |= set(zip(tokens, tokenized.hashes().tolist()))
        assert actual == [tokenize(text) for text in texts]
        assert (
            len(token_hashes)
            == len({token for token, _ in token_hashes})
            == len({value for _, value in token_hashes})
        )


def test_hash_includes_last_byte_of_long_tokens():
    (texts,) = iter_text_chunks(
        pa.array(
            [
                " ".join(
                    "w" * size + suffix
                    for size in (7, 8, 47, 48, 900)
                    for suffix in "ab"
                )
            ]
        )
    )
    assert len(set(TokenizedTexts(texts).hashes())) == 10


def test_merges_overlapping_and_adjacent_spans_per_group():
    groups, starts, ends = np.array(
        [(1, 5, 7), (0, 0, 9), (0, 2, 3), (0, 9, 10), (1, 0, 4), (0, 11, 12)]
    ).T
    assert list(zip(*merge_spans(groups, starts, ends))) == [
        (0, 0, 10),
        (0, 11, 12),
        (1, 0, 4),
        (1, 5, 7),
    ]


def test_overlapping_spans_count_each_position_once(spark):
    spans_df = create_df(
        spark, [([(8, 9), (0, 5), (1, 2), (4, 6)],), ([],)], f"spans {SPANS_SCHEMA}"
    )
    assert to_sorted_tuples(spans_df.select(covered_length(F.col("spans")))) == [
        (0,),
        (7,),
    ]


def test_restores_passthrough_columns_unless_replaced_by_output(spark):
    aliased_df, restore = alias_passthrough_columns(
        with_placeholder_columns(
            create_df(spark, [(1, "a")]), "work", "a.b", "Score", "_shelved_0"
        ),
        "text",
    )
    result_df = restore(
        aliased_df.withColumns({"work": F.lit(1), "score": F.lit(2)}), "score"
    )
    assert result_df.columns == ["doc_id", "text", "work", "a.b", "_shelved_0", "score"]
    assert to_sorted_tuples(result_df) == [(1, "a", "mine", "mine", "mine", 2)]


def test_join_distributes_hot_key_across_partitions(frugal_spark):
    skewed_df = frugal_spark.range(900).withColumn(
        "key", F.when(F.col("id") < 600, 0).otherwise(F.col("id") % 100)
    )
    counts_df = skewed_df.filter("key < 90").groupBy("key").count()
    joined_df = skew_safe_left_join(
        skewed_df, counts_df, "key", "count", spread_by="id"
    ).withColumn("task", F.spark_partition_id())
    assert to_sorted_tuples(joined_df, "id", "count") == to_sorted_tuples(
        skewed_df.join(counts_df, "key", "left"), "id", "count"
    )
    assert len({row.task for row in joined_df.collect() if row.key == 0}) == 3


def test_scratch_tables_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        _, path = locate(materialize(spark.range(3)).inputFiles()[0])
        assert os.path.exists(path)
    assert not os.path.exists(path)


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    pairs = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 120)),
        (300, 300),
    ]
    with scratch_tables(spark) as materialize:
        edges_df = materialize(
            create_df(
                spark,
                [(max(pair), min(pair)) for pair in pairs],
                "node long, root long",
            )
        )
        roots = dict(connected_components(edges_df, materialize).collect())
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 120), 199], 100
    )
