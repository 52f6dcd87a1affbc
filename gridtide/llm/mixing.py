"""Mix corpus sources to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight, capped at
``max_epochs`` passes. Any allocation above the cap is redistributed to the other sources by weight.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.cluster import Materializer, materialize, scratch_tables
from gridtide.llm.runtime import skew_safe_left_join, alias_passthrough_columns
from gridtide.llm.texts import WORD_PATTERN
from gridtide.operators.ordered import with_global_row_numbers

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Number of hash bits resolved per iteration when searching for a source's sampling cutoff.
_BITS_PER_STEP = 8


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*weight_exprs, F.lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = with_global_row_numbers(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "rank",
        )
        weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.get(F.lit([float(w) for w in weights]), weight_idx).alias("weight")
        )

    return add_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add a ``repeats`` column with the number of times each document appears in the mix.

    Also adds the document's ``size`` in words, its source's ``source_size`` and ``target``, and
    ``taken``, the number of words it contributes. The targets sum to ``budget_share`` of the total
    word count, unless every source with a positive weight reaches its cap first.

    Every document is repeated once per full epoch of its source. For the remaining fractional epoch,
    documents are ordered by a hash of ``seed`` and ``doc_id`` and sampled while that brings the total
    closer to the target. Each source is therefore within half a document of its target, and the plan
    is independent of row order and partitioning.

    Null is treated as a separate source. A null or empty text has size 0, and sources with no words or
    zero weight are not sampled. Rows that share a ``doc_id`` are sampled together; rows with a null id
    are hashed by text. Texts are never truncated. Empty input produces an empty plan.
    """
    df, restore_columns = alias_passthrough_columns(
        documents, "doc_id", "text", "source"
    )
    df = df.withColumns(
        {
            "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "size": F.coalesce(
                F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
            ).cast("long"),
            "draw": F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text"))),
        }
    )
    with scratch_tables(documents.sparkSession) as materializer:
        doc_sizes = materializer(df.select("source_key", "source", "size", "draw"))
        source_totals = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
        )
        sources = materializer(weighting(source_totals).drop("source"))
        sources = sources.withColumn(
            "target", _allocate_word_budget(sources, budget_share, max_epochs)
        )
        sources = sources.withColumn(
            "epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
        )
        sources = materialize(
            sources.join(
                _find_sampling_cutoffs(doc_sizes, sources, materializer),
                "source_key",
                "left",
            )
        )

    in_partial_epoch = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    plan_df = (
        skew_safe_left_join(df, sources, "source_key", "n_documents", spread_by="draw")
        .withColumn(
            "repeats", (F.col("epochs") + in_partial_epoch.cast("int")).cast("int")
        )
        .withColumn("taken", F.col("size") * F.col("repeats"))
    )
    return restore_columns(plan_df, "size", "source_size", "target", "taken", "repeats")


def mix_documents(
    documents: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged as many times as ``plan_mix`` specifies."""
    df, restore_columns = alias_passthrough_columns(
        documents, "doc_id", "text", "source"
    )
    plan_df = plan_mix(df, weighting, budget_share, max_epochs, seed)
    return restore_columns(
        plan_df.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "repeats")))
    )


def _allocate_word_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Compute per-source word targets, raising the words per unit of weight until no further source hits its cap."""
    weight = F.col("weight")
    cap = max_epochs * F.col("source_size")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        stats = sources.agg(
            F.count_if(is_capped).alias("n_capped"),
            (
                budget_share * F.sum("source_size")
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("free_words"),
            F.sum(F.when(~is_capped, weight)).alias("free_weight"),
            F.count_if(weight.isNull() | ~weight.between(0, 1e300)).alias("n_invalid"),
        ).first()
        if stats.n_invalid:
            raise ValueError("every source needs a finite weight of 0 or more")
        if stats.n_capped == n_capped or not stats.free_weight:
            return F.least(weight * words_per_weight, cap.cast("double"))
        words_per_weight = max(words_per_weight, stats.free_words / stats.free_weight)
        n_capped = stats.n_capped


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, materializer: Materializer
) -> DataFrame:
    """Find the highest ``draw`` hash included in each source's fractional epoch.

    Uses radix selection to avoid sorting a source. Word counts are summed by hash prefix, and only the
    bucket where the running total reaches ``wanted`` is subdivided, until it holds a single hash value.
    """
    size, quota = F.col("size"), F.col("wanted")
    cutoffs = sources.select(
        "source_key",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("wanted"),
    )
    join_keys = ["source_key"]
    for shift in range(64 - _BITS_PER_STEP, -1, -_BITS_PER_STEP):
        hash_prefix = F.shiftright("draw", shift)
        buckets = doc_sizes.groupBy(*join_keys, hash_prefix.alias("stratum"))
        buckets = buckets.agg(
            F.sum(size).alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        preceding_size = (
            F.sum(size).over(Window.partitionBy("source_key").orderBy("stratum")) - size
        )
        buckets = buckets.join(cutoffs.select(*join_keys, quota), join_keys).withColumn(
            "wanted", quota - preceding_size
        )
        cutoffs = materializer(
            buckets.filter((quota > 0) & (quota <= size)).withColumn(
                "prefix", F.col("stratum")
            )
        )
        if cutoffs.filter("lowest < highest").isEmpty():
            break
        join_keys = ["source_key", "prefix"]
        doc_sizes = doc_sizes.withColumn("prefix", hash_prefix).join(
            cutoffs.select(*join_keys), join_keys, "left_semi"
        )
    cutoff_hash = F.when(size <= 2 * quota, F.col("lowest")).otherwise(
        F.try_subtract("lowest", F.lit(1))
    )
    return cutoffs.select("source_key", cutoff_hash.alias("last_draw"))
