"""Quarantine unreadable documents with their payloads so that they can be refetched."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.sources.clearing import parse_clearing_documents
from gridtide.sources.documents import get_rejected_documents
from gridtide.sources.market_xml import (
    parse_generation_documents,
    parse_price_documents,
)
from gridtide.sources.series import parse_chunks
from gridtide.sources.weather import parse_weather_documents
from gridtide.workspace import Workspace

log = logging.getLogger(__name__)

# Maps each document table to its parser and its zone or market code column.
FEEDS = {
    "series_chunks": (parse_chunks, "zone_code"),
    "price_documents": (parse_price_documents, "zone_code"),
    "generation_documents": (parse_generation_documents, "zone_code"),
    "clearing_documents": (parse_clearing_documents, "market_code"),
    "weather_documents": (parse_weather_documents, "market_code"),
}


def document_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected documents and their payloads to the ``quarantine`` table; return each rejection reason."""
    workspace = Workspace(spark, input_dir, output_dir)
    fetches, rejects = [], []
    for feed, (parse, area_col) in FEEDS.items():
        documents = workspace.read(feed).withColumns(
            {"source_table": F.lit(feed), "area_code": F.col(area_col)}
        )
        fetches.append(documents.select("source_table"))
        rejects.append(
            get_rejected_documents(parse(documents)).select(
                "source_table",
                "fetch_id",
                "area_code",
                "reason",
                "fetched_at",
                "http_status",
                "payload",
            )
        )
    quarantine = workspace.table("quarantine").replace(reduce(DataFrame.union, rejects))

    counts = workspace.report(
        "document_counts",
        _count_read_and_rejected(reduce(DataFrame.union, fetches), quarantine),
    )
    for feed, read_count, rejected_count in sorted(counts.take(len(FEEDS))):
        log.info("%s: %d documents read, %d rejected", feed, read_count, rejected_count)
    return quarantine.select("source_table", "fetch_id", "area_code", "reason")


def _count_read_and_rejected(fetches: DataFrame, quarantine: DataFrame) -> DataFrame:
    combined = fetches.unionByName(
        quarantine.select("source_table", "reason"), allowMissingColumns=True
    )
    return combined.groupBy("source_table").agg(
        F.count_if(F.col("reason").isNull()).alias("read"),
        F.count("reason").alias("rejected"),
    )
