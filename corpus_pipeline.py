"""Preprocess raw documents into token files: filter toxicity, deduplicate, decontaminate, mix sources, tokenize.

Each stage consumes the full output of the previous stage. Results are materialized as Parquet in the
cluster's shared directory, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gridtide import files
from gridtide.cluster import materialize, new_shared_path
from gridtide.llm.decontamination import decontaminate
from gridtide.llm.jaccard_join import drop_near_duplicates
from gridtide.llm.mixing import mix_documents, round_robin_weights
from gridtide.llm.queries import (
    SOURCE_WEIGHTS,
    TOKEN_DIR_CONF,
    toxicity_model,
    write_and_verify_tokens,
)
from gridtide.llm.tables import read_table
from gridtide.llm.toxicity import drop_toxic
from gridtide.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model trained on the ``labels`` table.

    Rows are scored independently. Null or empty text scores the fraction of labeled documents that are
    toxic. Null labels are ignored, and all documents are kept if there are no labels.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    One row is kept per id. Texts with no words are not treated as duplicates, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full.

    Rows are checked independently. Null or empty texts are kept, and null or empty benchmark items are ignored.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights of 5, 2 and 1, assigned round-robin.

    Repeated rows keep their id. Null is treated as a separate source, and sources with no words are dropped.
    """
    return mix_documents(docs, round_robin_weights(SOURCE_WEIGHTS))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including repeats, as bit-packed token ids and return each row's location in the files.

    Rows are ordered by id, nulls last. Null or empty text is encoded as just the end token.
    """
    return write_and_verify_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Every stage treats null text as empty, processes long texts without truncation and returns no rows for
    empty input. All but the last pass retained rows through unchanged, including any extra columns.
    """
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_shared_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), files.join(staging_dir, name))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "input",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new or empty folder for the token files")
    args = parser.parse_args()
    spark = build_session(settings={TOKEN_DIR_CONF: args.output})
    run(spark, args.input).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
