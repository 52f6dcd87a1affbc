"""Tests for bit packing, the caching encoder and token output, using the tokenizers library as the reference."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtide.llm.texts import iter_text_chunks
from gridtide.llm.token_encoder import TokenEncoder
from gridtide.llm.token_format import (
    TokenFile,
    TokenFileWriter,
    bits_per_token,
    pack,
    unpack,
)
from gridtide.llm.token_output import TokenStream, read_tokens, write_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    to_sorted_tuples,
    prose,
    with_placeholder_columns,
)

FRAGMENTS = [
    *"ab1.'é日🙂",
    *" \n\t\r\x1c\x85\xa0 　",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def byte_bpe(tokenizer_dir) -> str:
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_bit_width_is_minimal_and_overflow_raises():
    assert [
        bits_per_token(vocab_size)
        for vocab_size in (1, 2, 3, 32_000, 32_768, 32_769, 50_257)
    ] == [1, 1, 2, 15, 15, 16, 16]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_matches_little_endian_integer_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(1 << bits, size=20), (1 << bits) - 1
    ).astype(np.uint32)
    packed = pack(ids, bits).tobytes()
    assert packed == sum(
        int(value) << i * bits for i, value in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack(packed, bits)[:21].tolist() == ids.tolist()


def test_token_file_supports_arbitrary_range_reads():
    stream = pa.BufferOutputStream()
    ids = np.arange(100, 137, dtype=np.uint32)
    writer = TokenFileWriter(stream, bits=11, block_ids=16)
    writer.add(pa.array([7, None]), ids[:5], np.array([0, 2, 5]))
    writer.add(pa.array([-9]), ids[5:], np.array([0, 32]))
    writer.finish()
    content = stream.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    assert token_file.doc_ids.to_pylist() == [7, None, -9]
    assert token_file.document(1).tolist() == [102, 103, 104]
    assert all(
        token_file.ids(start, end).tolist() == ids[start:end].tolist()
        for start in range(38)
        for end in range(start, 38)
    )
    with pytest.raises(IndexError):
        token_file.ids(30, 38)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_when_cache_overflows(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    encoder = TokenEncoder(tokenizer.to_str(), cache_bytes=300)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(next(iter_text_chunks(pa.array(texts))))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


def test_edge_case_documents_round_trip_in_id_order_across_shards(
    frugal_spark, byte_bpe, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, prose(40, doc_id)) for doc_id in range(120, 0, -1)),
    ]
    token_dir = str(tmp_path / "token files")
    docs_df = with_placeholder_columns(
        create_df(frugal_spark, rows), "ids", "start", "text_hash"
    )
    write_tokens(docs_df, token_dir, byte_bpe, end_id=2, block_ids=64, shard_ids=2000)
    actual = read_tokens(frugal_spark, token_dir).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(byte_bpe)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        [(row.doc_id, row.ids) for row in actual]
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual)]
    )[:-1].tolist()

    stream = TokenStream(token_dir)
    all_tokens = [token for row in actual for token in row.ids]
    assert len(list((tmp_path / "token files").glob("*.ids"))) > 3
    assert stream.ids(0, len(stream)).tolist() == all_tokens
    assert stream.ids(1234, 9876).tolist() == all_tokens[1234:9876]


def test_out_of_vocabulary_end_id_increases_bit_width(spark, byte_bpe, tmp_path):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS STRING) AS text")
    write_tokens(invalid_utf8_df, str(tmp_path), byte_bpe, end_id=70_000)
    expected = Tokenizer.from_file(byte_bpe).encode("a�").ids + [70_000]
    assert (
        read_tokens(spark, str(tmp_path), as_bytes=True).first().ids
        == np.array(expected, "<u4").tobytes()
    )
    assert TokenFile(pa.OSFile(str(next(tmp_path.glob("*.ids"))))).bits == 17


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(
    spark, byte_bpe, tmp_path
):
    (tmp_path / ".of-a-lost-task.draft").write_bytes(b"half")
    write_tokens(create_df(spark, []), str(tmp_path), byte_bpe, end_id=2)
    assert (
        read_tokens(spark, str(tmp_path)).count()
        == len(TokenStream(str(tmp_path)))
        == 0
    )
    with pytest.raises(FileExistsError):
        write_tokens(create_df(spark, [(1, "a")]), str(tmp_path), byte_bpe, end_id=2)
