"""Sets of text positions, represented as arrays of half-open ``(start, end)`` spans."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.llm.arrays import run_start_mask

SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans within each group. Return group ids, starts and ends in sorted order."""
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    # Offset each group past the previous ones so the running maximum resets at group boundaries.
    shift = np.cumsum(run_start_mask(group_ids)) << 32
    max_end = np.maximum.accumulate(ends + shift)
    is_new_span = starts + shift > np.append(0, max_end)[:-1]
    return (
        group_ids[is_new_span],
        starts[is_new_span],
        (max_end - shift)[np.roll(is_new_span, -1)],
    )


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        return F.struct(
            (
                acc.total
                + max_end
                - F.least(F.greatest(acc.reach, span.start), max_end)
            ).alias("total"),
            max_end.alias("reach"),
        )

    initial_value = F.struct(
        F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach")
    )
    return F.aggregate(F.sort_array(spans), initial_value, add_span).total
