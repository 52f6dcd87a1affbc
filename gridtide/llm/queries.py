"""Queries that run each corpus operator with production settings on a full table from an input directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide import files
from gridtide.cluster import new_shared_path
from gridtide.llm.decontamination import find_contamination
from gridtide.llm.jaccard_join import compute_similarity_classes
from gridtide.llm.language_model import fit_language_model, score_likelihood
from gridtide.llm.learning import in_fold
from gridtide.llm.line_cleaning import apply_line_rules
from gridtide.llm.mixing import plan_mix, round_robin_weights
from gridtide.llm.quality_classifier import fit_quality, score_quality
from gridtide.llm.substring_dedup import remove_duplicate_substrings
from gridtide.llm.tables import read_table, read_texts
from gridtide.llm.token_output import read_tokens, write_tokens
from gridtide.llm.toxicity import FactorizationMachine, fit_toxicity, score_toxicity
from gridtide.llm.warc_sink import PAGE_HEADERS, write_warc
from gridtide.llm.warc_source import read_warc

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)

TOKEN_DIR_CONF = "spark.gridtide.tokenFolder"

log = logging.getLogger(__name__)


def token_output(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids and return each document's position and checksum."""
    return write_and_verify_tokens(read_table(spark, input_dir, "documents"))


def write_and_verify_tokens(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    Files are written to ``spark.gridtide.tokenFolder`` if set, otherwise to a new shared directory. The
    path is logged. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    output_dir = spark.conf.get(TOKEN_DIR_CONF, None) or new_shared_path(
        spark, "tokens"
    )
    write_tokens(
        documents,
        output_dir,
        files.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    log.info("wrote the token files to %s", output_dir)
    tokens_df = read_tokens(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix with round-robin source weights of 5, 2 and 1, capped at three epochs."""
    plan_df = plan_mix(
        read_table(spark, input_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def line_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the line cleaning rules and return each document's keep/drop decision and supporting metrics."""
    return apply_line_rules(read_texts(spark, input_dir)).drop("text", "clean_text")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of five label folds from training."""
    return _select_predictions(
        score_toxicity(read_texts(spark, input_dir), toxicity_model(spark, input_dir)),
        threshold=0.5,
    )


def toxicity_model(spark: SparkSession, input_dir: str) -> FactorizationMachine:
    """Fit the toxicity model on the training split of an input directory."""
    return fit_toxicity(
        read_table(spark, input_dir, "documents"),
        _read_training_labels(spark, input_dir),
    )


def warc_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and read back each record's metadata."""
    output_dir = new_shared_path(spark, "warc")
    write_warc(read_table(spark, input_dir, "pages"), output_dir)
    records_df = read_warc(
        spark,
        output_dir,
        F.col("record_type").isin("response", "revisit"),
        PAGE_HEADERS,
    )
    is_response = F.col("record_type") == "response"
    header_digest = F.substring_index("payload_digest", ":", -1)
    return records_df.select(
        F.col("page_id").cast("long"),
        F.when(is_response, F.length("payload"))
        .otherwise(F.col("payload_length").cast("long"))
        .alias("payload_bytes"),
        F.when(is_response, _base32_sha1("payload"))
        .otherwise(header_digest)
        .alias("payload_digest"),
        "record_type",
        F.col("refers_to_page_id").cast("long").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items match."""
    contamination_df = find_contamination(
        read_texts(spark, input_dir), read_table(spark, input_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return compute_similarity_classes(read_texts(spark, input_dir))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a recurrent language model, holding out one of seven folds from training."""
    documents = read_texts(spark, input_dir)
    is_holdout = in_fold(2, n_folds=7)
    model = fit_language_model(documents.filter(~is_holdout))
    return score_likelihood(documents, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for quality, holding out one of five label folds from training."""
    model = fit_quality(
        read_table(spark, input_dir, "documents"),
        _read_training_labels(spark, input_dir),
    )
    return _select_predictions(
        score_quality(read_texts(spark, input_dir), model), threshold=0.3
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and summarize what was removed and kept per document."""
    return remove_duplicate_substrings(read_texts(spark, input_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _base32_sha1(payload_col: str) -> Column:
    """Return the SHA-1 digest in RFC 4648 base32, converting each group of ten hex digits to eight base32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(payload_col), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _is_classifier_holdout() -> Column:
    return in_fold(0, n_folds=5)


def _read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "labels").filter(~_is_classifier_holdout())


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_classifier_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
