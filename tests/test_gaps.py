"""Tests for gap detection in hourly feeds."""

import random
from itertools import pairwise

from pyspark.sql import functions as F

from gridtide.plans.audit.gaps import find_gaps
from tests.support import HOUR, at, create_df, to_sorted_tuples, measure_shuffle

COVERAGE_SCHEMA = "feed string, area_code string, ts timestamp"
MIDNIGHT = at("2025-04-02")


def test_hourly_coverage_is_aggregated_before_shuffle(spark):
    num_hours, gaps = 12_000, []
    ts = F.timestamp_seconds(F.col("id") * 3600).alias("ts")
    coverage_df = (
        spark.range(0, num_hours, 1, 2)
        .filter("id != 30")
        .select(F.lit("f"), F.lit("A"), ts)
    )
    shuffle_metrics = measure_shuffle(
        spark,
        lambda: gaps.extend(
            to_sorted_tuples(find_gaps(coverage_df.toDF("feed", "area_code", "ts")))
        ),
    )
    assert gaps == [
        ("f", "A", at("1970-01-02 06:00"), at("1970-01-02 07:00"), 1, False)
    ]
    assert 0 < shuffle_metrics.rows < num_hours / 10


def test_finds_gaps_of_any_length_within_and_across_days(either_spark):
    rng, start = random.Random(3), at("1969-12-10")
    coverage_rates = {"A": 0.02, "B": 0.5, "C": 0.97, "D": 1}
    hours_by_area = {
        area: [n for n in range(1200) if rng.random() < rate]
        for area, rate in coverage_rates.items()
    }
    rows = [
        ("f", area, start + (n + offset) * HOUR)
        for area in hours_by_area
        for n in hours_by_area[area]
        for offset in (0.75, 0.75, 0)
    ]
    rng.shuffle(rows)
    assert to_sorted_tuples(
        find_gaps(create_df(either_spark, COVERAGE_SCHEMA, rows))
    ) == [
        (
            "f",
            area,
            start + (prev_hour + 1) * HOUR,
            start + next_hour * HOUR,
            next_hour - prev_hour - 1,
            next_hour == 1200,
        )
        for area in hours_by_area
        for prev_hour, next_hour in pairwise([*hours_by_area[area], 1200])
        if next_hour > prev_hour + 1
    ]


def test_ignores_null_timestamps_and_treats_null_area_as_group(spark):
    rows = [
        ("f", "A", None),
        ("f", "A", MIDNIGHT - HOUR),
        ("f", "B", None),
        ("g", "A", None),
    ]
    rows += [("f", None, MIDNIGHT - 2 * HOUR), ("f", None, MIDNIGHT + HOUR)]
    assert to_sorted_tuples(find_gaps(create_df(spark, COVERAGE_SCHEMA, rows))) == [
        ("f", None, MIDNIGHT - HOUR, MIDNIGHT + HOUR, 2, False),
        ("f", "A", MIDNIGHT, MIDNIGHT + 2 * HOUR, 2, True),
    ]
    assert to_sorted_tuples(find_gaps(create_df(spark, COVERAGE_SCHEMA, []))) == []
