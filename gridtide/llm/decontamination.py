"""Detect benchmark contamination in a training corpus with suffix arrays, and drop contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard and
binary-searches it for every suffix of every benchmark item. The benchmark is broadcast to avoid
shuffling the corpus. A benchmark over the size limit is split into blocks, each requiring one pass
over the corpus; only then are results joined back. Words are compared exactly, never by hash.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.cluster import materialize, scratch_tables, ship_package
from gridtide.llm.arrays import (
    offsets_from_lengths,
    from_binary,
    list_array,
    parent_indices,
    ranges,
    run_start_mask,
    iter_batch_ranges,
    struct_array,
)
from gridtide.llm.runtime import (
    apply_text_udf,
    row_key,
    alias_passthrough_columns,
    to_utf8_bytes,
)
from gridtide.llm.spans import covered_length, merge_spans
from gridtide.llm.texts import ALPHANUMERIC, Texts, TokenizedTexts, iter_batch_chunks
from gridtide.llm.word_suffixes import search_suffix_array, build_suffix_array

BENCHMARK_BLOCK_BYTES = 8 << 20

_SHARD_BYTES = 2 << 20
_OCCURRENCES_PER_BATCH = 1 << 20
_CONTAMINATION_SCHEMA = (
    "struct<n_words:long,hits:array<struct<start:int,end:int,item_id:string>>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with matches of ``window`` consecutive words from a benchmark item (``item_id``, ``text``).

    Shorter items must match in full. Adds the columns ``hits`` (maximal matching word spans per
    item), ``item_ids`` (matched item ids as sorted strings), ``n_words``, ``n_hit`` (number of words
    covered by any span) and ``contaminated``.

    Null or empty documents and items have no words. Matches never cross document boundaries, long
    texts are not truncated, and each document row is evaluated independently. Items that share an id
    count as one. Items with a null id produce hits but are omitted from ``item_ids``. Other benchmark
    columns are ignored, and an empty benchmark produces no hits.
    """
    spark = documents.sparkSession
    df, restore_columns = alias_passthrough_columns(documents, "doc_id", "text")

    def match_block(items: DataFrame) -> Column:
        return apply_text_udf(
            spark,
            partial(_find_contamination_hits, _broadcast_block(items, window)),
            _CONTAMINATION_SCHEMA,
            _SHARD_BYTES,
        )

    *earlier_blocks, last_block = _partition_benchmark(benchmark, block_bytes)
    hits = F.col("findings.hits")
    if earlier_blocks:
        df = df.withColumn("row_key", row_key())
        with scratch_tables(spark) as store:
            block_hits = (
                store(df.select("row_key", F.explode(match_block(items).hits)))
                for items in earlier_blocks
            )
            earlier_hits = (
                reduce(DataFrame.union, block_hits)
                .groupBy("row_key")
                .agg(F.collect_set("col").alias("earlier"))
            )
            df = df.join(materialize(earlier_hits), "row_key", "left")
        hits = F.concat(hits, F.coalesce("earlier", F.array()))
    df = (
        df.withColumn("findings", match_block(last_block))
        .withColumns({"n_words": F.col("findings.n_words"), "hits": F.sort_array(hits)})
        .withColumn("n_hit", covered_length(F.col("hits")))
        .withColumn(
            "item_ids", F.sort_array(F.array_distinct(F.array_compact("hits.item_id")))
        )
        .withColumn("contaminated", F.size("hits") > 0)
    )
    return restore_columns(df, "n_words", "n_hit", "item_ids", "contaminated", "hits")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and return the rest unchanged."""
    df, restore_columns = alias_passthrough_columns(documents, "doc_id", "text")
    return restore_columns(
        find_contamination(df, benchmark, window, block_bytes).filter(
            ~F.col("contaminated")
        )
    )


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES
) -> DataFrame:
    """Return each item's longest word sequence that occurs verbatim in the corpus, with no minimum length.

    Columns: ``item_id`` (as a string), ``n_words``, ``item_start``, and the ``doc_id`` and
    ``doc_start`` of one occurrence. Starts are zero-based word offsets. Ties are broken by the
    earliest position in the item. Items that share no word with the corpus are omitted.
    """
    ship_package(documents.sparkSession)
    df = documents.select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    schema = (
        "item_id string, n_words long, item_start long, doc_id long, doc_start long"
    )
    longest_match = F.min(
        F.struct(
            (-F.col("n_words")).alias("rank"),
            "n_words",
            "item_start",
            "doc_id",
            "doc_start",
        )
    )

    def select_longest(matches: DataFrame) -> DataFrame:
        return (
            matches.groupBy("item_id")
            .agg(longest_match.alias("best"))
            .select("item_id", "best.*")
            .drop("rank")
        )

    def match_block(items: DataFrame) -> DataFrame:
        return materialize(
            select_longest(
                df.mapInArrow(
                    partial(
                        _find_longest_matches_per_shard, _broadcast_block(items, 1)
                    ),
                    schema,
                )
            )
        )

    return select_longest(
        reduce(
            DataFrame.union,
            map(match_block, _partition_benchmark(benchmark, block_bytes)),
        )
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items: their ids and concatenated words, encoded as indices into ``vocabulary``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    window: int


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into blocks of roughly ``block_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text") + 16)).first()[0] or 1) / block_bytes
    )
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id)
        for block_id in range(n_blocks)
    ]


def _broadcast_block(items: DataFrame, window: int) -> Broadcast:
    table = items.toArrow()
    words = TokenizedTexts(Texts(*from_binary(table["text"])), ALPHANUMERIC)
    encoded = words.values().dictionary_encode()
    block = _BenchmarkBlock(
        table["item_id"].combine_chunks(),
        encoded.dictionary,
        encoded.indices.to_numpy(),
        words.bounds,
        window,
    )
    return items.sparkSession.sparkContext.broadcast(block)


class _ShardMatches:
    """A document shard's suffix array and its matches for every item suffix in a benchmark block."""

    def __init__(self, texts: Texts, block: _BenchmarkBlock):
        words = TokenizedTexts(texts, ALPHANUMERIC)
        encoded = words.values().dictionary_encode()
        self.n_words = np.diff(words.bounds)
        # End each document with a unique sentinel that sorts below all word ids, including -1 (word not in the shard).
        symbols = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], -2 - np.arange(len(texts))
        )
        self._starts = words.bounds + np.arange(len(texts) + 1)
        self._order = build_suffix_array(symbols)

        patterns = (
            pc.index_in(block.vocabulary, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()[block.words]
        )
        self.items = parent_indices(block.bounds)
        self.windows = np.minimum(np.diff(block.bounds), block.window)[self.items]
        lengths = block.bounds[self.items + 1] - np.arange(len(patterns))
        self.longest, self.of_longest, self.of_window = search_suffix_array(
            symbols, self._order, patterns, lengths, self.windows
        )

    def locate(self, suffix_ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and word offset of each given suffix array entry."""
        positions = self._order[suffix_ranks]
        doc_indices = np.searchsorted(self._starts, positions, "right") - 1
        return doc_indices, positions - self._starts[doc_indices]


def _find_contamination_hits(shared_block: Broadcast, texts: Texts) -> pa.StructArray:
    block = shared_block.value
    shard = _ShardMatches(texts, block)
    n_items = max(len(block.item_ids), 1)
    low, high = shard.of_window
    matched = np.flatnonzero(low < high)
    # Deduplicate repeated windows within an item so that each is looked up once.
    matched = matched[np.lexsort((low[matched], shard.items[matched]))]
    matched = matched[run_start_mask(low[matched], shard.items[matched])]

    spans = (np.empty(0, np.int64),) * 3
    for start, stop in iter_batch_ranges(
        offsets_from_lengths((high - low)[matched]), _OCCURRENCES_PER_BATCH
    ):
        batch = matched[start:stop]
        doc_indices, starts = shard.locate(ranges(low[batch], high[batch] - low[batch]))
        suffixes = np.repeat(batch, high[batch] - low[batch])
        batch_spans = (
            doc_indices * n_items + shard.items[suffixes],
            starts,
            starts + shard.windows[suffixes],
        )
        spans = merge_spans(*map(np.append, spans, batch_spans))

    doc_item_keys, starts, ends = spans
    doc_indices, item_indices = np.divmod(doc_item_keys, n_items)
    hits = struct_array(
        start=starts.astype(np.int32),
        end=ends.astype(np.int32),
        item_id=block.item_ids.take(item_indices),
    )
    return struct_array(
        n_words=shard.n_words,
        hits=list_array(hits, np.searchsorted(doc_indices, range(len(texts) + 1))),
    )


def _find_longest_matches_per_shard(
    shared_block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = shared_block.value
    for batch in batches:
        for rows, texts in iter_batch_chunks(batch, _SHARD_BYTES):
            shard = _ShardMatches(texts, block)
            best_suffixes = np.lexsort((-shard.longest, shard.items))
            best_suffixes = best_suffixes[
                run_start_mask(shard.items[best_suffixes])
                & (shard.longest[best_suffixes] > 0)
            ]
            doc_indices, starts = shard.locate(shard.of_longest[0, best_suffixes])
            yield pa.record_batch(
                {
                    "item_id": block.item_ids.take(shard.items[best_suffixes]),
                    "n_words": shard.longest[best_suffixes],
                    "item_start": best_suffixes
                    - block.bounds[shard.items[best_suffixes]],
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "doc_start": starts,
                }
            )
