"""Readers for the corpus tables in an input directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gridtide import files
from gridtide.cluster import repartition_across_cores


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) or ``benchmark``."""
    return spark.read.parquet(files.join(input_dir, f"{name}.parquet"))


def read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id`` and ``text``, repartitioning across cores if there are too few input files."""
    return repartition_across_cores(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), "doc_id"
    )
