"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

import re
from functools import cache

import pytest

from gridtide.catalog import JOBS
from gridtide.operators.groups import MAX_GROUP_ROWS_CONF


@pytest.fixture(scope="module")
def plan_of(spark, sample_dir):
    """Return a helper that builds a job's physical plan as if its input were large.

    Automatic broadcast joins are disabled, and the sample exceeds the group size limit
    unless ``max_group_rows`` is raised.
    """

    @cache
    def get_physical_plan(name: str, max_group_rows: int = 5) -> str:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set(MAX_GROUP_ROWS_CONF, max_group_rows)
        physical_plan = (
            JOBS[name](session, sample_dir)._jdf.queryExecution().executedPlan()
        )
        return physical_plan.treeString(True, False, 10_000, False, False)

    return get_physical_plan


@pytest.mark.parametrize(
    "name, parser, uses",
    [
        ("intraday_spread_hours", "gettimestamp", 1),
        # The second from_json call is a syntax check that runs only on payloads that do not match the schema.
        ("fundamentals_hourly", "from_json", 2),
        ("weather_next_day", "from_json", 2),
    ],
)
def test_text_is_parsed_once(plan_of, name, parser, uses):
    assert plan_of(name).count(f"{parser}(") == uses


@pytest.mark.parametrize(
    "name",
    [
        "rolling_features_by_time",
        "cross_border_net_ledger",
        "chronological_split",
        "zone_correlation_matrix",
        "naive_bid_report",
    ],
)
def test_execution_stays_distributed_and_in_jvm(plan_of, name):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|Python|Pandas", plan_of(name)
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("rolling_features_by_time", 2),
        ("lag_features_by_time", 2),
        ("intraday_spread_hours", 2),
    ],
)
def test_partitionings_are_reused(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "name, reduction",
    [
        ("day_ahead_summary", r"partial_min\(struct"),
        ("lowest_price_hours", r"WindowGroupLimit .* 10, Partial"),
    ],
)
def test_hot_keys_are_reduced_before_shuffle(plan_of, name, reduction):
    assert re.search(reduction, plan_of(name))


@pytest.mark.parametrize("name", ["intraday_spread_hours"])
def test_time_series_use_sort_merge_join_even_for_small_files(spark, sample_dir, name):
    assert (
        "SortMergeJoin"
        in JOBS[name](spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("zone_last_24_hours")
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(ts,", plan)
    assert (
        "ReadSchema: struct<zone_code:string,ts:timestamp,price_eur_mwh:double>" in plan
    )


def test_old_chunks_are_filtered_at_scan(plan_of):
    plan = plan_of("fundamentals_hourly", max_group_rows=1000)
    assert "GreaterThanOrEqual(chunk_ms," in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)#", plan) == [
        ("zone_code", "ts")
    ]


@pytest.mark.parametrize(
    "name, shuffles", [("hub_spread_states", 2), ("zone_correlation_matrix", 6)]
)
def test_aligned_prices_are_scanned_once_and_never_partitioned_by_zone_alone(
    plan_of, name, shuffles
):
    assert (
        plan_of(name, max_group_rows=1000).count("Exchange hashpartitioning")
        == shuffles
    )
    for plan in (plan_of(name), plan_of(name, max_group_rows=1000)):
        assert plan.count("zone_prices.parquet") == 1
        assert not re.search(r"hashpartitioning\(zone_code#\d+, \d+\)", plan)
