"""A Spark data source for WARC archives, either uncompressed or compressed per record.

Predicates on the record type and the other header columns are pushed down to the scan, which evaluates
them as soon as a record's headers are parsed and skips the payloads of non-matching records.
"""

import io
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gridtide import files
from gridtide.cluster import ship_package
from gridtide.llm import storage
from gridtide.llm.warc_records import CorruptArchiveError, WarcRecord, iter_records

# Maps column names to standard WARC headers.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}

_COMPARISONS: dict[type, Callable] = {
    datasource.EqualTo: lambda actual, value: actual == value,
    datasource.GreaterThan: lambda actual, value: actual > value,
    datasource.GreaterThanOrEqual: lambda actual, value: actual >= value,
    datasource.LessThan: lambda actual, value: actual < value,
    datasource.LessThanOrEqual: lambda actual, value: actual <= value,
    datasource.In: lambda actual, values: actual in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: str.__contains__,
}
_NULL_SAFE_FILTERS = (datasource.IsNull, datasource.IsNotNull, datasource.EqualNullSafe)

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 2048

log = logging.getLogger(__name__)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    headers: Sequence[str] = (),
    payloads: bool = True,
    skip_damaged: bool = False,
    partition_bytes: int = 128 << 20,
) -> DataFrame:
    """Read records matching ``where`` from one archive or all ``.warc`` and ``.warc.gz`` files under a directory.

    Columns: ``file``, ``offset``, ``content_length``, those in ``HEADER_COLUMNS``, one per extra header
    in ``headers`` (``Page-ID`` becomes ``page_id``) and a ``headers`` map containing every header.
    If ``payloads`` is true, ``http_status``, ``http_headers`` and ``payload`` are appended.

    Whole files are packed into partitions of up to ``partition_bytes``, or less if needed to use all
    cores. Missing headers are null, and a directory with no archives yields no rows. A corrupt archive
    fails the scan; with ``skip_damaged`` it is logged and read only up to the point of corruption.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    records_df = spark.read.format("warc").load(
        files.qualify_path(spark, path),
        headers=json.dumps(list(headers)),
        payloads=payloads,
        skipDamaged=skip_damaged,
        partitionBytes=partition_bytes,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    if where is not None:
        records_df = records_df.where(where)
    # Spark 4.1 reuses a Python data source's pushed filters in its next query. This single-row generator
    # blocks pushdown of any filters that callers add later, so every query pushes down the same ones.
    return records_df.select(F.inline(F.array(F.struct("*"))))


class WarcDataSource(DataSource):
    """The ``warc`` format. Use ``read_warc``, which sets the options and makes the DataFrame safe to reuse."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(WarcReader(self.options).schema)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)


@dataclass
class WarcPartition(InputPartition):
    """The files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans input partitions, handles filter pushdown on header columns and reads the records."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._payloads = options.get("payloads", "true") == "true"
        self._skip_damaged = options.get("skipDamaged") == "true"
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        extra_headers = {
            name.lower().replace("-", "_"): name
            for name in json.loads(options.get("headers", "[]"))
        }
        self._header_of = {
            column: name.lower()
            for column, name in (HEADER_COLUMNS | extra_headers).items()
        }
        self._filters: list[Filter] = []

    @property
    def schema(self) -> pa.Schema:
        """The Arrow schema of the scan output."""
        map_type = pa.map_(pa.string(), pa.string())
        columns = {"file": pa.string(), "offset": pa.int64()} | dict.fromkeys(
            self._header_of, pa.string()
        )
        columns |= {"content_length": pa.int64(), "headers": map_type}
        if self._payloads:
            columns |= {
                "http_status": pa.int32(),
                "http_headers": map_type,
                "payload": pa.binary(),
            }
        return pa.schema(columns)

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Push down supported filters on header columns and return the rest for Spark to evaluate."""
        self._filters = [
            predicate for predicate in filters if self._decided_by_headers(predicate)
        ]
        return [
            predicate
            for predicate in filters
            if not self._decided_by_headers(predicate)
        ]

    def partitions(self) -> list[WarcPartition]:
        archive_sizes = _list_archives(self._path)
        max_bytes = min(
            self._partition_bytes, sum(archive_sizes.values()) / self._min_partitions
        )
        partitions, current_bytes = [WarcPartition([])], 0
        for path, size in archive_sizes.items():
            if current_bytes and current_bytes + size > max_bytes:
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].paths.append(path)
            current_bytes += size
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in partition.paths:
            for row in self._rows(path):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        with storage.open_file(path) as source:
            try:
                for record in iter_records(
                    io.BufferedReader(source, 1 << 18), source.size()
                ):
                    row = self._header_row(path, record)
                    if all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self._filters
                    ):
                        if self._payloads:
                            row["http_status"], row["http_headers"], row["payload"] = (
                                record.content()
                            )
                        yield row
            except CorruptArchiveError as error:
                if not self._skip_damaged:
                    raise CorruptArchiveError(f"{path}: {error}") from error
                log.warning("skipped the rest of %s: %s", path, error)

    def _header_row(self, path: str, record: WarcRecord) -> dict:
        row = {
            column: record.headers.get(name) for column, name in self._header_of.items()
        }
        length = int(record.headers["content-length"])
        return row | {
            "file": path,
            "offset": record.offset,
            "content_length": length,
            "headers": record.headers,
        }

    def _decided_by_headers(self, predicate: Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._decided_by_headers(predicate.child)
        is_supported = type(predicate) in (*_COMPARISONS, *_NULL_SAFE_FILTERS)
        return is_supported and ".".join(predicate.attribute) in (
            *self._header_of,
            "file",
            "offset",
            "content_length",
        )


def _evaluate_predicate(predicate: Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    actual = row[predicate.attribute[0]]
    if isinstance(predicate, datasource.EqualNullSafe):
        return actual == predicate.value
    if isinstance(predicate, _NULL_SAFE_FILTERS):
        return (actual is None) == isinstance(predicate, datasource.IsNull)
    return (
        None
        if actual is None
        else _COMPARISONS[type(predicate)](actual, predicate.value)
    )


def _list_archives(path: str) -> dict[str, int]:
    """Map the full path of each archive at or under ``path`` to its size, skipping hidden files and directories."""
    filesystem, location = storage.locate(path)
    root_info = filesystem.get_file_info(location)
    if root_info.is_file:
        return {path: root_info.size}
    entries = filesystem.get_file_info(fs.FileSelector(location, recursive=True))
    file_sizes = {
        entry.path.removeprefix(root_info.path): entry.size
        for entry in entries
        if entry.is_file
    }
    return {
        path + name: size
        for name, size in sorted(file_sizes.items())
        if name.endswith((".warc", ".warc.gz"))
        and "/." not in name
        and "/_" not in name
    }
