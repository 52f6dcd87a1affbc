"""Row-wise statistics over arrays of finite numbers, matching the results of Spark's aggregate functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_stddev(values: str) -> Column:
    """Compute the sample standard deviation with Welford's numerically stable method; null for fewer than 2 values."""

    def make_state(count: Column, mean: Column, m2: Column) -> Column:
        return F.struct(count.alias("count"), mean.alias("mean"), m2.alias("squares"))

    def update(acc: Column, value: Column) -> Column:
        count = acc["count"] + 1
        delta = value - acc["mean"]
        return make_state(
            count,
            acc["mean"] + delta / count,
            acc["squares"] + delta * (delta - delta / count),
        )

    def finish(acc: Column) -> Column:
        return F.when(acc["count"] > 1, F.sqrt(acc["squares"] / (acc["count"] - 1)))

    return F.aggregate(
        values, make_state(F.lit(0.0), F.lit(0.0), F.lit(0.0)), update, finish
    )


def array_quantile(sorted_values: str, quantile: float) -> Column:
    """Compute the exact, linearly interpolated quantile of an array sorted ascending; null if it is empty."""
    position = (F.size(sorted_values) - 1) * quantile
    low_idx = F.floor(position).cast("int")
    high_idx = F.ceil(position).cast("int")
    low = F.get(sorted_values, low_idx)
    high = F.get(sorted_values, high_idx)
    return F.when(low == high, low).otherwise(
        (high_idx - position) * low + (position - low_idx) * high
    )
