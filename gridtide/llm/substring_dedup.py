"""Exact substring deduplication across a corpus, using sparse suffix arrays.

Equal windows have equal anchors (see ``anchors``), so only suffixes that start at a repeated anchor
need sorting. These are partitioned by anchor, each carrying only its surrounding bytes. Each task
sorts them forwards and backwards by hash comparison (see ``suffix_sort``). A window is a duplicate
if the two sort orders show that another suffix matches far enough in both directions.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.cluster import Materializer, materialize, scratch_tables
from gridtide.llm.anchors import SEGMENTS_SCHEMA, find_segments
from gridtide.llm.arrays import from_binary, run_start_mask, iter_batch_ranges
from gridtide.llm.runtime import (
    skew_safe_left_join,
    apply_text_udf,
    row_key,
    alias_passthrough_columns,
    to_utf8_bytes,
)
from gridtide.llm.spans import SPANS_SCHEMA, covered_length
from gridtide.llm.suffix_sort import sort_suffixes

_SEGMENT_COLUMNS = ("key", "row_key", "start", "lead", "bytes")
_SUFFIXES_PER_BATCH = 4096


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 400, max_group_suffixes: int = 8192
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches are
    found on the original input and never cross documents. Adds ``removed`` (maximal UTF-8 byte spans),
    ``n_bytes``, ``n_removed``, ``kept_bytes`` and ``kept_text``, in which partially removed characters
    are replaced with U+FFFD. No task sorts more than ``max_group_suffixes`` suffixes per anchor;
    larger groups are split without affecting the result.

    Nothing is removed from null, empty or short texts. Each row is a separate document regardless of
    ``doc_id``, so repeated rows count as duplicates. Empty input produces an empty result.
    """
    df, restore_columns = alias_passthrough_columns(documents, "doc_id", "text")
    df = df.withColumn("row_key", row_key())
    df = (
        df.join(
            _find_duplicate_spans(
                df.select("row_key", "text"), window, max_group_suffixes
            ),
            "row_key",
            "left",
        )
        .withColumn("removed", F.coalesce("removed", F.array().cast(SPANS_SCHEMA)))
        .withColumn("bytes", to_utf8_bytes())
        .withColumns(
            {
                "n_bytes": F.length("bytes").cast("long"),
                "n_removed": covered_length(F.col("removed")),
                "kept_bytes": _remove_spans(F.col("bytes"), F.col("removed")),
            }
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    )
    return restore_columns(
        df, "n_bytes", "n_removed", "removed", "kept_bytes", "kept_text"
    )


def _find_duplicate_spans(
    texts_df: DataFrame, window: int, max_group_suffixes: int
) -> DataFrame:
    """Return the ``removed`` spans for each ``row_key`` that contains duplicate substrings."""
    spark = texts_df.sparkSession
    with scratch_tables(spark) as store:
        anchored_df = store(
            texts_df.select(
                "row_key",
                F.inline(
                    apply_text_udf(
                        spark, partial(find_segments, window), SEGMENTS_SCHEMA
                    )
                ),
            )
        )
        anchored_df = anchored_df.withColumn(
            "end", F.col("start") + F.col("n_windows") + window - 1
        )
        periodic_df, anchored_df = anchored_df.filter(
            "key IS NULL"
        ), anchored_df.filter("key IS NOT NULL")
        candidates_df = (
            skew_safe_left_join(
                anchored_df,
                store(_find_oversized_groups(anchored_df, 1)),
                "key",
                "count",
                F.struct("row_key", "start"),
            )
            .filter("count > 1")
            .groupBy("row_key")
            .agg(
                F.sort_array(
                    F.collect_set(F.struct("start", "end", "lead", "key"))
                ).alias("wanted")
            )
        )
        segments_df = store(
            texts_df.select("row_key", to_utf8_bytes().alias("text"))
            .join(candidates_df, "row_key")
            .withColumn(
                "bytes",
                _extract_byte_ranges(
                    F.col("text"), F.col("wanted.start"), F.col("wanted.end")
                ),
            )
            .select("row_key", F.inline(F.arrays_zip("wanted", "bytes")))
            .select("wanted.key", "row_key", "wanted.start", "wanted.lead", "bytes")
        )
        segments_df, exact_match_dfs = _split_large_groups(
            segments_df, window, max_group_suffixes, store
        )
        suffix_matches_df = (
            segments_df.repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(
                partial(_find_duplicates_in_groups, window),
                "row_key binary, start int, end int",
            )
        )
        span_dfs = [
            df.select("row_key", "start", "end")
            for df in (suffix_matches_df, periodic_df, *exact_match_dfs)
        ]
        return materialize(_merge_row_spans(reduce(DataFrame.union, span_dfs)))


def _find_oversized_groups(segments_df: DataFrame, max_group_size: int) -> DataFrame:
    return segments_df.groupBy("key").count().filter(F.col("count") > max_group_size)


def _split_large_groups(
    segments_df: DataFrame, window: int, max_group_size: int, store: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Re-key segments until no group exceeds ``max_group_size``; also return the duplicate spans found while splitting.

    Identical segments in an oversized group are recorded as duplicates and reduced to one representative.
    Groups that are still too large are split into progressively narrower segments, keyed by longer shared
    substrings. In the last pass the key covers the whole window, so all segments in a group are identical.
    """
    small_group_dfs, exact_match_dfs = [], []
    for bucket_width in (window, max(window // 8, 1), max(window // 64, 1), 1):
        hot_keys_df = store(_find_oversized_groups(segments_df, max_group_size))
        if hot_keys_df.isEmpty():
            break
        joined_df = skew_safe_left_join(
            segments_df, hot_keys_df, "key", "count", F.struct("row_key", "start")
        )
        small_group_dfs.append(
            joined_df.filter("count IS NULL").select(*_SEGMENT_COLUMNS)
        )
        subdivided_df = _subdivide_segments(
            joined_df.filter("count IS NOT NULL"), window, bucket_width
        )
        subdivided_df = subdivided_df.withColumn(
            "digest", F.unhex(F.sha2("bytes", 256))
        )
        representative = F.min(F.struct(*_SEGMENT_COLUMNS))
        distinct_df = store(
            subdivided_df.groupBy("digest").agg(
                F.count("*").alias("count"), representative.alias("one")
            )
        )
        spans_df = subdivided_df.select(
            "digest",
            "row_key",
            "start",
            (F.col("start") + F.length("bytes")).alias("end"),
        )
        duplicates_df = distinct_df.filter("count > 1").select("digest", "count")
        exact_match_dfs.append(
            skew_safe_left_join(
                spans_df, duplicates_df, "digest", "count", F.struct("row_key", "start")
            ).filter("count > 1")
        )
        segments_df = distinct_df.select("one.*")
    return reduce(DataFrame.union, small_group_dfs, segments_df), exact_match_dfs


def _subdivide_segments(
    segments_df: DataFrame, window: int, bucket_width: int
) -> DataFrame:
    """Split segments by bucketing their windows on ``lead`` (anchor offset), keyed by the bytes each bucket shares."""
    lead, data = F.col("lead"), F.col("bytes")
    last_lead = lead - (F.length(data) - window)
    buckets_df = segments_df.withColumn(
        "floor",
        F.explode(
            F.sequence(last_lead - last_lead % bucket_width, lead, F.lit(bucket_width))
        ),
    )
    bucket_start = F.col("floor")
    max_lead = F.least(lead, bucket_start + bucket_width - 1)
    min_lead = F.greatest(last_lead, bucket_start)
    return buckets_df.select(
        F.xxhash64(
            "key",
            bucket_start,
            data.substr(lead - bucket_start + 1, F.lit(window - bucket_width + 1)),
        ).alias("key"),
        "row_key",
        (F.col("start") + lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        data.substr(lead - max_lead + 1, max_lead - min_lead + window).alias("bytes"),
    )


def _find_duplicates_in_groups(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate span of each segment that has one. Batches must be sorted by key."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        group_starts = np.flatnonzero(run_start_mask(batch["key"].to_numpy()))
        for start, stop in iter_batch_ranges(group_starts, _SUFFIXES_PER_BATCH):
            yield _find_segment_duplicates(
                batch[group_starts[start] : group_starts[stop]], window
            )
        carryover = [batch[group_starts[-1] :]]
    for batch in carryover:
        yield _find_segment_duplicates(batch, window)


def _find_segment_duplicates(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the duplicate spans: at most one per segment, since all its windows overlap at the anchor."""
    data, offsets = from_binary(segments["bytes"])
    leads = segments["lead"].to_numpy().astype(np.int64)
    last_leads = leads - (np.diff(offsets) - window)
    group_offsets = np.append(
        np.flatnonzero(run_start_mask(segments["key"].to_numpy())), len(leads)
    )
    suffix_starts = offsets[:-1] + leads
    forward_order, forward_lcp = sort_suffixes(
        data, suffix_starts, offsets[1:] - suffix_starts, group_offsets
    )
    backward_order, backward_lcp = sort_suffixes(
        data[::-1].copy(), len(data) - suffix_starts, leads, group_offsets
    )
    forward_ranks = np.argsort(forward_order)
    backward_ranks = np.argsort(backward_order)

    min_leads = np.full(len(leads), window)
    max_leads = np.full(len(leads), -1)
    for lead in range(last_leads.min(), leads.max() + 1):
        # Suffixes with a long enough common prefix are adjacent in sort order, so the cumulative sum gives them one id.
        rows = np.flatnonzero((last_leads <= lead) & (lead <= leads))
        forward_ids = np.cumsum(forward_lcp < window - lead)[forward_ranks[rows]]
        window_ids = (
            forward_ids << 32 | np.cumsum(backward_lcp < lead)[backward_ranks[rows]]
        )
        order = np.argsort(window_ids)
        is_run_start = run_start_mask(window_ids[order])
        duplicates = rows[order[~(is_run_start & np.roll(is_run_start, -1))]]
        min_leads[duplicates], max_leads[duplicates] = (
            np.minimum(min_leads[duplicates], lead),
            lead,
        )

    anchor_positions = segments["start"].to_numpy() + leads
    spans = {
        "row_key": segments["row_key"],
        "start": (anchor_positions - max_leads).astype(np.int32),
        "end": (anchor_positions - min_leads + window).astype(np.int32),
    }
    return pa.record_batch(spans).filter(max_leads >= 0)


def _merge_row_spans(spans_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans per ``row_key`` and collect them into a sorted array."""
    window_spec = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("row_key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the given spans removed. Spans must be sorted."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(data))
    return F.array_join(
        _extract_byte_ranges(data, starts, ends).cast("array<string>"), ""
    ).cast("binary")


def _extract_byte_ranges(data: Column, starts: Column, ends: Column) -> Column:
    """Return an array of ``data[start:end]`` slices, one per start and end pair."""

    def slice_ranges(value: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: value.substr(start + 1, end - start)
        )

    # Spark copies a binary column on every read. Binding it to a lambda argument reads it once for all slices.
    return F.flatten(F.transform(F.array(data), slice_ranges))
