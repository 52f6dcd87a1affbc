"""A time series table whose update cost scales with the affected data rather than the table size.

A *cell* is one day of one hash bucket of series keys, so the date range bounds the number of cells.
Adjacent cells are packed into a *partition* folder up to a row limit; a partition that exceeds the limit
is split on its next write. An update reads and rewrites only the partitions that contain its cells.
"""

from bisect import bisect_right
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import reusable
from gridtide.sinks.tables import Commit, RetentionPolicy, Table

PARTITION_ROWS_SETTING = "spark.gridtide.tablePartRows"
DEFAULT_PARTITION_ROWS = 100_000

NUM_BUCKETS = 64

# Holds each row's partition name during a write.
PARTITION_COLUMN = "cells"

# A cell with more than this many partitions' worth of rows is too large to reduce in a single task.
_PARTITION_COUNT_THRESHOLD = 10

_EPOCH = date(1970, 1, 1)

Transform = Callable[[DataFrame], DataFrame]


class DatePartitionedTable(Table):
    """A Parquet table bucketed by the series ``key`` and partitioned by ``date``, which must not be null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        date: Column,
        retention: RetentionPolicy | None = None,
    ):
        super().__init__(spark, path, schema, retention)
        self.key, self.date = key, date

    def cells_of(self, rows: DataFrame, date: Column | None = None) -> list[int]:
        """Return the distinct cell IDs of ``rows``, using the table's date expression unless ``date`` is given."""
        return [cell for (cell,) in rows.select(self._cell(date)).distinct().collect()]

    def read_cells(self, cells: Collection[int]) -> DataFrame:
        """Read the current rows of the given cells without listing or opening other partitions."""
        current = self._current()
        return (
            self._with_cell(
                self._read(current, _find_partitions_for_cells(current, cells))
            )
            .filter(_cell_filter(cells))
            .drop("_cell")
        )

    def read_buckets_of(self, cells: Collection[int]) -> DataFrame:
        """Read the current rows, across all dates, of every series that shares a bucket with one of ``cells``."""
        current = self._current()
        buckets = {cell % NUM_BUCKETS for cell in cells}
        partitions = [
            partition
            for partition in current.folders
            if any(
                cell % NUM_BUCKETS in buckets
                for cell in _get_partition_cells(partition)
            )
        ]
        return self._read(current, partitions).filter(
            F.pmod(self._cell(), NUM_BUCKETS).isin(list(buckets))
        )

    def day_span(self) -> tuple[int, int] | None:
        """Return the first and last dates with data as days since the Unix epoch, or None if the table is empty."""
        boundary_days = [
            _get_partition_cells(partition)[index] // NUM_BUCKETS
            for partition in self._current().folders
            for index in (0, -1)
        ]
        return (min(boundary_days), max(boundary_days)) if boundary_days else None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        self.replace_days(rows, date.min, date.max, F.lit(True))
        return self.read()

    def replace_cells(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        reduce: Transform | None = None,
    ) -> None:
        """Overwrite only the cells present in ``rows``. Idempotent per ``batch_id``.

        If ``reduce`` is given, its output is stored instead, and it shares a single shuffle with the write.
        It must group within cells, include the added ``PARTITION_COLUMN`` in its keys, and leave no cell empty.
        """
        current = self._current()
        if not self._includes(current, batch_id):
            self._rewrite(current, rows, batch_id=batch_id, reduce=reduce)

    def replace_days(
        self, rows: DataFrame, start_date: date, end_date: date, replace_where: Column
    ) -> None:
        """Replace stored rows matching ``replace_where`` with ``rows``. All matches must be in the inclusive date range."""
        current = self._current()
        start_cell = (start_date - _EPOCH).days * NUM_BUCKETS
        end_cell = ((end_date - _EPOCH).days + 1) * NUM_BUCKETS
        partitions = [
            partition
            for partition in current.folders
            if _get_partition_cells(partition)[0] < end_cell
            and start_cell <= _get_partition_cells(partition)[-1]
        ]
        self._rewrite(current, rows, partitions, replace_where)

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[int]:
        """Merge ``changes`` into the stored rows using ``merge`` and return the affected cell IDs.

        ``merge`` must produce one row per key and be associative, because the changes are first
        reduced on their own. Idempotent per ``batch_id``.
        """
        changes = reusable(merge(changes))
        cells = self.cells_of(changes)
        self.replace_cells(
            (
                merge(self.read_cells(cells).unionByName(changes))
                if self.folders()
                else changes
            ),
            batch_id,
        )
        return cells

    def _cell(self, date: Column | None = None) -> Column:
        return F.unix_date(self.date if date is None else date) * NUM_BUCKETS + F.pmod(
            F.hash(self.key), NUM_BUCKETS
        )

    def _with_cell(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_cell", self._cell())

    def _rewrite(
        self,
        current: Commit,
        rows: DataFrame,
        partitions: Collection[str] = (),
        replace_where: Column | None = None,
        batch_id: int | None = None,
        reduce: Transform | None = None,
    ) -> None:
        """Rewrite ``partitions`` and those that ``rows`` map to. ``replace_where`` defaults to the cells in ``rows``."""
        incoming_df = self._with_cell(reusable(rows))
        row_counts = dict(incoming_df.groupBy("_cell").count().collect())
        partitions, retained_df = {
            *partitions,
            *_find_partitions_for_cells(current, row_counts),
        }, None
        if partitions:
            existing_df = self._with_cell(self._read(current, partitions))
            retained_df = existing_df.filter(
                ~(_cell_filter(row_counts) if replace_where is None else replace_where)
            )
            for cell, count in retained_df.groupBy("_cell").count().collect():
                row_counts[cell] = row_counts.get(cell, 0) + count
        elif not row_counts:
            return

        folders = {
            partition: folder
            for partition, folder in current.folders.items()
            if partition not in partitions
        }
        max_rows = int(
            self.spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
        )
        cell_groups = _pack_cells(
            row_counts,
            max_rows,
            borders=sorted(_get_partition_cells(partition)[0] for partition in folders),
        )
        partition_by_cell = {
            cell: f"{group[0]}_{group[-1]}" for group in cell_groups for cell in group
        }
        if partition_by_cell:
            skewed_cells = [
                cell
                for cell, count in row_counts.items()
                if count > _PARTITION_COUNT_THRESHOLD * max_rows
            ]
            partitioned_df = self._in_parts(
                incoming_df, retained_df, partition_by_cell, reduce, skewed_cells
            )
            folder = self._write(partitioned_df, PARTITION_COLUMN)
            rows = partitioned_df.drop(PARTITION_COLUMN)
            folders |= {
                partition: f"{folder}/{PARTITION_COLUMN}={partition}"
                for partition in partition_by_cell.values()
            }
        self._commit(current, folders, rows, batch_id)

    def _in_parts(
        self,
        incoming_df: DataFrame,
        retained_df: DataFrame | None,
        partition_by_cell: dict[int, str],
        reduce: Transform | None,
        skewed_cells: list[int],
    ) -> DataFrame:
        """Shuffle the output by ``PARTITION_COLUMN``. Rows in ``skewed_cells`` are reduced before that shuffle."""

        def with_partition_column(rows: DataFrame) -> DataFrame:
            return rows.join(
                F.broadcast(self._as_frame(partition_by_cell)), "_cell"
            ).drop("_cell")

        def union_and_rebalance(rows: DataFrame) -> DataFrame:
            # Rebalancing coalesces a small partition into one file and splits a large cell across tasks.
            return (
                rows
                if retained_df is None
                else rows.unionByName(with_partition_column(retained_df))
            ).hint("rebalance", PARTITION_COLUMN)

        if reduce is None:
            return union_and_rebalance(with_partition_column(incoming_df))
        non_skewed_df = with_partition_column(
            incoming_df.filter(~_cell_filter(skewed_cells))
        ).repartition(PARTITION_COLUMN)
        return reduce(non_skewed_df).unionByName(
            union_and_rebalance(
                reduce(
                    with_partition_column(
                        incoming_df.filter(_cell_filter(skewed_cells))
                    )
                )
            )
        )

    def _as_frame(self, partition_by_cell: dict[int, str]) -> DataFrame:
        # A single string reaches the JVM in one Py4J call, whereas a list would need one call per cell.
        entries = F.explode(
            F.str_to_map(
                F.lit(
                    ",".join(
                        f"{cell}:{partition}"
                        for cell, partition in partition_by_cell.items()
                    )
                )
            )
        )
        return (
            self.spark.range(0, 1, 1, 1)
            .select(entries)
            .selectExpr("int(key) AS _cell", "value AS cells")
        )


def _get_partition_cells(partition: str) -> range:
    first_cell, last_cell = map(int, partition.split("_"))
    return range(first_cell, last_cell + 1)


def _find_partitions_for_cells(current: Commit, cells: Collection[int]) -> set[str]:
    """Return the partitions that contain the given cells or would be extended to contain them."""
    partitions = sorted(
        current.folders, key=lambda partition: _get_partition_cells(partition)[0]
    )
    start_cells = [_get_partition_cells(partition)[0] for partition in partitions]
    return (
        {partitions[max(bisect_right(start_cells, cell) - 1, 0)] for cell in cells}
        if partitions
        else set()
    )


def _pack_cells(
    row_counts: dict[int, int], max_rows: int, borders: list[int]
) -> list[list[int]]:
    """Pack sorted cells into groups of up to ``max_rows`` rows, split at ``borders``; an oversized cell gets its own group."""
    groups, group_row_count = [], 0
    for cell, count in sorted(row_counts.items()):
        if (
            not groups
            or group_row_count + count > max_rows
            or bisect_right(borders, cell) != bisect_right(borders, groups[-1][0])
        ):
            groups.append([])
            group_row_count = 0
        groups[-1].append(cell)
        group_row_count += count
    return groups


def _cell_filter(cells: Collection[int]) -> Column:
    return F.expr(f"_cell IN ({','.join(map(str, cells))})") if cells else F.lit(False)
