"""Tests for date range backfills and history file imports."""

from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest

from gridtide import files
from gridtide.plans.bidding.features import bid_features
from gridtide.plans.dashboard.backfill import history_range_backfill
from gridtide.sources.landed import SCHEMAS
from gridtide.workspace import Workspace
from tests.support import (
    DAY,
    HOUR,
    at,
    document_xml,
    write_landed_file,
    period_xml,
    to_sorted_tuples,
    source_xml,
)

MIDNIGHT = at("2025-04-02")


@contextmanager
def stopped_at_commit_of(table: str):
    """Inject a failure just before a commit to a path containing ``table``, and assert that the block raises."""
    original_create_text = files.create_text

    def failing_create_text(session, path, text):
        if table in path:
            raise InterruptedError
        original_create_text(session, path, text)

    with mock.patch.object(files, "create_text", failing_create_text), pytest.raises(
        InterruptedError
    ):
        yield


def write_documents_around_midnight(input_dir, amounts) -> None:
    """Write hourly price and generation documents starting two hours before midnight."""
    for table in SCHEMAS:
        write_landed_file(input_dir, table, [])
    start = MIDNIGHT - 2 * HOUR
    write_landed_file(
        input_dir,
        "price_documents",
        [(1, "Z", start, 200, document_xml(period_xml(start, None, amounts)))],
    )
    generation_xml = document_xml(source_xml("B16", start, "PT60M", amounts))
    write_landed_file(
        input_dir, "generation_documents", [(1, "Z", start, 200, generation_xml)]
    )


def test_bid_features_use_first_week_of_range_for_lags(spark, sample_dir):
    start, end = at("2026-03-01"), at("2026-03-20")
    all_rows = to_sorted_tuples(bid_features(spark, sample_dir))
    range_rows = to_sorted_tuples(bid_features(spark, sample_dir, start, end))
    assert range_rows and set(range_rows) < set(all_rows)
    assert all(start + 7 * DAY <= ts < end for _, ts, *_ in range_rows)


def test_backfill_overwrites_range_atomically_and_preserves_other_dates(
    spark, tmp_path
):
    write_documents_around_midnight(tmp_path / "old", [1, 2, 3, 4])
    write_documents_around_midnight(tmp_path / "new", [10, 20, 30])
    history_range_backfill(
        spark, tmp_path / "old", tmp_path / "output", "2025-04-02.., ..2025-04-02"
    )
    table = Workspace(spark, tmp_path, tmp_path / "output").table(
        "history/prices_europe"
    )
    with stopped_at_commit_of("/history/"):
        history_range_backfill(
            spark, tmp_path / "new", tmp_path / "output", "2025-04-02.."
        )
    assert to_sorted_tuples(table.read(), "price_eur_mwh") == [(1,), (2,), (3,), (4,)]

    assert to_sorted_tuples(
        history_range_backfill(
            spark, tmp_path / "new", tmp_path / "output", "2025-04-02.."
        )
    ) == [
        (name, "Z", *daily_stats)
        for name in ("generation_mix", "prices_europe")
        for daily_stats in [(date(2025, 4, 1), 2, 2, 1.5), (date(2025, 4, 2), 1, 1, 30)]
    ]
