"""Shared Spark utilities for the corpus operators: partition compaction, skew-safe joins and Arrow UDFs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import ship_package
from gridtide.llm.texts import CHUNK_BYTES, Texts, iter_text_chunks
from gridtide.operators.groups import get_max_group_rows


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a result that is usually far smaller than its input before writing; large partitions are split."""
    return df.hint("rebalance", df.sparkSession.sparkContext.defaultParallelism)


def skew_safe_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    count_col: str,
    spread_by: Column | str,
) -> DataFrame:
    """Left-join ``df`` to a materialized lookup table with one narrow row per ``join_key``, handling key skew.

    ``count_col`` is the column of ``lookup_df`` with each key's row count. A lookup table within the row
    limit is broadcast in full. Otherwise only hot keys (over 1 / limit of all rows, so at most limit keys)
    are broadcast. The rest use a sort-merge join, in which hot-key rows are salted by ``spread_by``.
    """
    limit = get_max_group_rows(df.sparkSession)
    n_keys, n_rows = lookup_df.agg(F.count("*"), F.sum(count_col)).first()
    if n_keys <= limit:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    value_cols = [name for name in lookup_df.columns if name != join_key]
    hot_keys_df = lookup_df.filter(F.col(count_col) > n_rows / limit).select(
        join_key, F.struct(*value_cols).alias("_large")
    )
    all_keys_df = lookup_df.select(
        F.col(join_key).alias("_key"), F.struct(*value_cols).alias("_other")
    )
    salted_key = (
        F.xxhash64(spread_by).cast("string").cast(lookup_df.schema[join_key].dataType)
    )
    return (
        df.join(F.broadcast(hot_keys_df), join_key, "left")
        .withColumn(
            "_key",
            F.when(F.col("_large").isNull(), F.col(join_key)).otherwise(salted_key),
        )
        .join(all_keys_df.hint("merge"), "_key", "left")
        .select(
            *df.columns,
            *(F.coalesce("_large", "_other")[name].alias(name) for name in value_cols),
        )
    )


def alias_passthrough_columns(
    df: DataFrame, *input_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Give all columns except ``input_cols`` temporary aliases to avoid collisions with intermediate columns.

    Also returns ``restore_columns(result_df, *result_cols)``, which selects the original columns followed
    by the result columns. A result column replaces an original column with the same name.
    """
    names = df.columns
    aliases = [
        name if name in input_cols else f"_shelved_{i}" for i, name in enumerate(names)
    ]

    def restore_columns(result_df: DataFrame, *result_cols: str) -> DataFrame:
        original_cols = (
            F.col(alias).alias(name)
            for alias, name in zip(aliases, names)
            if name.lower() not in result_cols
        )
        return result_df.select(*original_cols, *result_cols)

    return df.toDF(*aliases), restore_columns


def to_utf8_bytes(column: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def row_key() -> Column:
    """Return a 16-byte hash key for a document row. Rows with the same ``doc_id`` and ``text`` share a key."""
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64("text"))))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[Texts], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, passing whole texts in chunks of about ``chunk_bytes``."""
    ship_package(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when it is both filtered on and selected.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(to_utf8_bytes())
