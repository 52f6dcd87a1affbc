"""Exact quantiles and tail risk for groups of any size, plus cheaper approximations.

An exact quantile only needs a group's values sorted near the target rank. A group too large for
one task is therefore *compressed*: its values are binned, and consecutive bins that contain no
target rank are merged into a single weighted row. This repeats with finer bins until the group
is small enough. Compression preserves the ranks and cumulative sums at the target values.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint, reusable
from gridtide.functions import ColumnOrName
from gridtide.functions.aggregates import sum_where
from gridtide.operators.groups import groups_within_row_limit, get_max_group_rows
from gridtide.operators.joins import join_group_aggregates

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Maximum rank error of an approximate quantile, as a fraction of the number of values.
RANK_ERROR = 0.001

# Bins per power of two in each pass; the last is close to the precision of a double.
_BIN_RESOLUTIONS = [2.0**5, 2.0**15, 2.0**25, 2.0**35, 2.0**45]


def describe_groups(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    probabilities: Mapping[str, float],
    agg_exprs: list[Column],
) -> DataFrame:
    """Compute ``agg_exprs`` and the exact, linearly interpolated quantiles named in ``probabilities`` per group."""
    df = reusable(df.select(*keys, value_col))
    levels = list(probabilities.values())
    if groups_within_row_limit(df, keys):
        summary = df.groupBy(*keys).agg(
            *agg_exprs, F.percentile(value_col, levels).alias("_quantiles")
        )
    else:
        compressed = _compress_groups(
            _to_weighted_rows(df, keys, value_col), keys, levels
        )
        quantiles = compressed.groupBy(*keys).agg(
            F.percentile("value", levels, F.col("weight")).alias("_quantiles")
        )
        summary = df.groupBy(*keys).agg(*agg_exprs).join(quantiles, keys, "left")
    quantile_cols = {
        name: F.get("_quantiles", index) for index, name in enumerate(probabilities)
    }
    return summary.withColumns(quantile_cols).drop("_quantiles")


def approx_quantiles(
    value_col: ColumnOrName,
    probabilities: Mapping[str, float],
    rank_error: float = RANK_ERROR,
) -> list[Column]:
    """Return aggregate expressions that approximate the named quantiles from one mergeable, bounded-size sketch."""
    sketch = F.percentile_approx(
        value_col, list(probabilities.values()), round(2 / rank_error)
    )
    return [
        F.get(sketch, index).alias(name) for index, name in enumerate(probabilities)
    ]


def value_at_risk(
    df: DataFrame, keys: list[str], value_col: str, confidence: float = 0.95
) -> DataFrame:
    """Compute historical value at risk (VaR) per group: ``n_returns`` and, at 95%, ``var_95`` and ``cvar_95``.

    The tail is the k lowest of n values, where k = floor((1 - confidence) * n). VaR is the next lowest
    value and conditional VaR is the mean of the tail. Nulls are ignored. If ``keys`` is empty, the
    result has exactly one row.
    """
    var_col, cvar_col = _risk_column_names(confidence)
    if not keys:
        pooled = value_at_risk(
            df.withColumn("_pool", F.lit(0)), ["_pool"], value_col, confidence
        )
        count = F.coalesce(F.max("n_returns"), F.lit(0))
        return pooled.agg(
            count.alias("n_returns"),
            F.max(var_col).alias(var_col),
            F.max(cvar_col).alias(cvar_col),
        )

    tail_prob = _tail_probability(confidence)
    df = reusable(df.select(*keys, value_col))
    weighted = _to_weighted_rows(df, keys, value_col)
    if not groups_within_row_limit(df, keys):
        weighted = _compress_groups(weighted, keys, [float(tail_prob)])

    ranked = _with_ranks(weighted, keys, "value")
    ranked = ranked.withColumn(
        "k", F.expr(f"n * {tail_prob.numerator} div {tail_prob.denominator}")
    )
    k = F.col("k")
    rank_start = F.col("before")
    rank_end = F.col("through")
    is_var_row = (rank_start <= k) & (k < rank_end)
    tail_contribution = F.when(rank_end <= k, F.col("total")).when(
        is_var_row, (k - rank_start) * F.col("value")
    )
    return ranked.groupBy(*keys).agg(
        F.sum("weight").alias("n_returns"),
        F.max(F.when(is_var_row, F.col("value"))).alias(var_col),
        F.try_divide(F.sum(tail_contribution), F.max(k)).alias(cvar_col),
    )


def approx_value_at_risk(
    df: DataFrame,
    value_col: str,
    confidence: float = 0.95,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Approximate ``value_at_risk`` over all rows using a quantile sketch and a sum, avoiding a sort."""
    values = reusable(df.select(F.col(value_col).alias("value")))
    tail_prob = float(_tail_probability(confidence))
    var = F.lit(
        values.agg(*approx_quantiles("value", {"var": tail_prob}, rank_error)).first()[
            "var"
        ]
    ).cast("double")

    # Include values tied with the VaR estimate only up to the tail size.
    num_below = F.count_if(F.col("value") < var)
    max_ties = (
        F.greatest(F.floor(F.count("value") * tail_prob), F.lit(1), num_below)
        - num_below
    )
    num_ties = F.least(max_ties, F.count_if(F.col("value") == var))
    cvar = F.try_divide(
        sum_where(F.col("value") < var, "value") + num_ties * var, num_below + num_ties
    )
    return values.agg(F.count("value"), var, cvar).toDF(
        "n_returns", *_risk_column_names(confidence)
    )


def _risk_column_names(confidence: float) -> tuple[str, str]:
    level = f"{100 * confidence:g}".replace(".", "_")
    return f"var_{level}", f"cvar_{level}"


def _tail_probability(confidence: float) -> Fraction:
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    return 1 - Fraction(confidence).limit_denominator(100_000)


def _to_weighted_rows(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Convert to weighted rows, each representing ``weight`` values that sum to ``total``. Nulls get weight 0."""
    value_col = F.col(value_col)
    weight = value_col.isNotNull().cast("long")
    return df.select(
        *keys,
        value_col.alias("value"),
        weight.alias("weight"),
        value_col.alias("total"),
    )


def _with_ranks(weighted: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Add the group's total weight ``n`` and the cumulative weight ``before`` and ``through`` each row."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    cum_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return weighted.withColumns({"through": cum_weight, "n": total_weight}).withColumn(
        "before", F.expr("through - weight")
    )


def _compress_groups(
    weighted: DataFrame, keys: list[str], probabilities: list[float]
) -> DataFrame:
    """Compress each group to fit in one task, preserving the values near rank ``p * n`` for each probability p.

    Counts and sums are computed per bin, which allows map-side aggregation. Only the few bins that
    contain a target rank and more than one distinct value are refined further.
    """
    target_ranks = F.transform(F.lit(probabilities), lambda p: p * F.col("n"))
    # Every quantile definition in use reads zero-based ranks within two of p * n.
    near_target = F.exists(
        target_ranks,
        lambda rank: rank.between(F.col("before") - 2, F.col("through") + 2),
    )
    segment_id = F.size(F.filter(target_ranks, lambda rank: rank < F.col("before")))
    agg_exprs = [
        F.min("value").alias("value"),
        F.sum("weight").alias("weight"),
        F.sum("total").alias("total"),
    ]
    columns = weighted.columns
    for resolution in _BIN_RESOLUTIONS:
        binned = weighted.withColumn("bin", _log_bin(F.col("value"), resolution))
        bins = binned.groupBy(*keys, "bin").agg(
            *agg_exprs, F.max("value").alias("highest"), F.count("*").alias("rows")
        )
        needs_refinement = near_target & (F.col("value") < F.col("highest")).eqNullSafe(
            True
        )
        bins = checkpoint(
            _with_ranks(bins, keys, "bin").withColumn("opened", needs_refinement)
        )

        merged = (
            bins.filter("NOT opened")
            .groupBy(*keys, segment_id, F.when(near_target, F.col("bin")))
            .agg(*agg_exprs)
        )
        candidates = join_group_aggregates(
            binned, bins.filter("opened").select(*keys, "bin"), [*keys, "bin"], "value"
        )
        candidates = candidates.groupBy(*keys, F.col("value").alias("own_value")).agg(
            *agg_exprs
        )
        weighted = merged.select(*columns).union(candidates.select(*columns))
        candidate_counts = (
            bins.filter("opened").groupBy(*keys).agg(F.sum("rows").alias("rows"))
        )
        if candidate_counts.filter(
            F.col("rows") > get_max_group_rows(bins.sparkSession)
        ).isEmpty():
            break
        weighted = checkpoint(weighted)
    return weighted


def _log_bin(value: Column, resolution: float) -> Column:
    """Return a logarithmic bin index that is monotonically non-decreasing in ``value`` at any scale."""
    # log2 of a nonzero double is above -1075, so the magnitude is positive. Zero and null both map to bin 0.
    magnitude = F.rint((F.log2(F.abs(value)) + 1076) * resolution)
    return F.coalesce(F.signum(value) * magnitude, F.lit(0.0)).cast("long")
