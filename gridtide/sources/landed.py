"""Schemas and readers for the landed tables.

Each table is stored in the input directory in one of three formats, checked in this order:

* ``<table>.parquet``: a Parquet file or directory, recommended at scale and required for streaming;
* ``<table>.csv``: a CSV file or directory with a header;
* ``<table>/``: for document tables, one raw response per file, partitioned by request parameters,
  e.g. ``price_documents/zone_code=FR/2025-04-01.xml``.

``fetched_at`` is a row's ingestion time; together with the table's ID column it defines the arrival order.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtide import files
from gridtide.sources import csv_dialect

_RESPONSE_FIELDS = "fetched_at timestamp, http_status int, payload string"

SCHEMAS = {
    "bidding_zones": "zone_code string, zone_name string, coupling_code string, zone_rank int",
    "zone_prices": "row_id bigint, zone_code string, ts timestamp, price_eur_mwh double, fetched_at timestamp",
    "stored_price_lines": "line_id bigint, zone_code string, csv_line string",
    "day_ahead_prices": (
        "row_id bigint, market_code string, ts timestamp, price double, price_eur double, fetched_at timestamp"
    ),
    "intraday_contracts": (
        "row_id bigint, market_code string, contract_name string, weighted_avg_price double, fetched_at timestamp"
    ),
    "realtime_generation": (
        "row_id bigint, market_code string, ts timestamp, total string, wind string, sun string, river string, "
        "geothermal string, fetched_at timestamp"
    ),
    "realtime_consumption": (
        "row_id bigint, market_code string, ts timestamp, consumption_time string, consumption_mwh string, "
        "fetched_at timestamp"
    ),
    "series_chunks": f"fetch_id bigint, zone_code string, filter_code int, chunk_ms bigint, {_RESPONSE_FIELDS}",
    "price_documents": f"fetch_id bigint, zone_code string, {_RESPONSE_FIELDS}",
    "generation_documents": f"fetch_id bigint, zone_code string, {_RESPONSE_FIELDS}",
    "clearing_documents": f"fetch_id bigint, market_code string, {_RESPONSE_FIELDS}",
    "weather_documents": f"fetch_id bigint, market_code string, request_kind string, {_RESPONSE_FIELDS}",
}


def read_landed(
    spark: SparkSession,
    input_dir: str,
    table: str,
    missing_ok: bool = False,
    only_files: list[str] | None = None,
) -> DataFrame:
    """Read a landed table. With ``missing_ok``, return an empty DataFrame if it does not exist yet.

    ``only_files`` restricts a Parquet or CSV table to a subset of its ``DataFrame.inputFiles``.
    """
    schema = SCHEMAS[table]
    path = files.join(input_dir, table)
    for file_format, options in (("parquet", {}), ("csv", csv_dialect.READ_OPTIONS)):
        if files.exists(spark, f"{path}.{file_format}"):
            paths = (
                [f"{path}.{file_format}"]
                if only_files is None
                else list(map(unquote, only_files))
            )
            return (
                spark.read.load(paths, file_format, schema, **options)
                if paths
                else create_empty_df(spark, schema)
            )
    if schema.endswith(_RESPONSE_FIELDS) and files.exists(spark, path):
        return _read_response_files(spark, path, StructType.fromDDL(schema))
    if missing_ok:
        return create_empty_df(spark, schema)
    raise FileNotFoundError(f"the table {table} has not landed in {input_dir}")


def stream_landed(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landed table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files over a week older than the newest one, which would drop backfills.
    reader = reader.option("maxFileAge", "36500d")
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(files.join(input_dir, f"{{{table}.parquet}}"))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.inline(F.array().cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def _read_response_files(
    spark: SparkSession, table_dir: str, schema: StructType
) -> DataFrame:
    """Read response files as a document table, treating each as a successful fetch at its modification time."""
    derived_columns = {
        "fetch_id": F.xxhash64("_metadata.file_path"),
        "fetched_at": F.col("_metadata.file_modification_time"),
        "http_status": F.lit(200),
        "payload": F.col("value"),
    }
    request_schema = StructType(
        [field for field in schema if field.name not in derived_columns]
    )
    responses = spark.read.schema(request_schema.add("value", "string")).text(
        table_dir, wholetext=True
    )
    return responses.withColumns(derived_columns).select(*schema.names)
