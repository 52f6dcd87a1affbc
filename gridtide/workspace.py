"""Input and output directories for jobs that write tables."""

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from gridtide import files
from gridtide.cluster import get_shared_dir, run_concurrently
from gridtide.functions.clock import date_of
from gridtide.sinks.dated import DatePartitionedTable
from gridtide.sinks.exports import CsvExporter
from gridtide.sinks.tables import RetentionPolicy, Table
from gridtide.sources.landed import read_landed

log = logging.getLogger(__name__)


class Workspace:
    """Provides access to a job's inputs and outputs.

    Tables are written to ``<output_dir>/<name>``, CSV exports to ``csv/<name>`` and run reports to
    ``reports/<name>``. ``output_dir`` defaults to a new directory under the cluster's shared
    directory. If ``retention`` is set, tables clean up snapshots superseded by this run.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        retention: RetentionPolicy | None = None,
    ):
        self.spark = spark
        self.retention = retention
        self.input_dir = str(input_dir)
        self.output_dir = str(
            output_dir
            or files.join(get_shared_dir(spark), f"gridtide-{uuid.uuid4().hex}")
        )

    def read(self, table: str, missing_ok: bool = False) -> DataFrame:
        """Read a landed input table."""
        return read_landed(self.spark, self.input_dir, table, missing_ok)

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return files.join(self.output_dir, *parts)

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return an output table that is overwritten in full."""
        return Table(self.spark, self.path(name), schema, self.retention)

    def dated_table(
        self, name: str, schema: str, key: str, date: Column | None = None
    ) -> DatePartitionedTable:
        """Return an output table updated by series ``key`` and ``date``, which defaults to the UTC date of ``ts``."""
        date = date_of("ts") if date is None else date
        return DatePartitionedTable(
            self.spark, self.path(name), schema, key, date, self.retention
        )

    def export(self, name: str) -> CsvExporter:
        """Return the CSV exporter for the given name."""
        return CsvExporter(
            self.spark, self.path("csv", name), self.path("csv_staging", name)
        )

    def publish(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and overwrite independent tables concurrently, returning the written DataFrames by name."""

        def write_table(name: str) -> DataFrame:
            return self.table(name).replace(builders[name]())

        written = dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *(partial(write_table, name) for name in builders)
                ),
            )
        )
        log.info("wrote %s to %s", ", ".join(builders), self.output_dir)
        return written

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report as a table rather than logging it, because its size grows with the data."""
        written = self.table(f"reports/{name}").replace(rows)
        log.info("wrote the report %s", self.path("reports", name))
        return written

    def report_problems(self, name: str, rows: DataFrame) -> None:
        """Write a report of skipped or missing input and log a warning if it is not empty."""
        count = self.report(name, rows).count()
        if count:
            log.warning(
                "%s: %d, listed in %s",
                name.replace("_", " "),
                count,
                self.path("reports", name),
            )
