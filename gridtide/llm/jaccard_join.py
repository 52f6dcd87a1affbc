"""A similarity self-join on word shingles, with Bayesian pruning of candidates (Satuluri and Parthasarathy, 2012).

1. Texts with identical words are deduplicated into one *node*, so exact duplicates are never compared.
2. Nodes that match on a MinHash band share an LSH bucket. Each bucket is assigned to a *bucket group*
   (the ``home`` column). Overlapping buckets usually share a group, so most texts are shuffled once.
3. Large groups are split into blocks (see ``jaccard_blocks``), so that neither shared boilerplate nor
   many near-duplicates of one text force an all-pairs comparison.
4. Each block pair to compare is a separate task that prunes candidate pairs, verifies the rest
   and returns link counts and a spanning forest.
5. The forests are merged into connected components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.cluster import Materializer, materialize, scratch_tables
from gridtide.llm.arrays import from_binary
from gridtide.llm.components import connected_components
from gridtide.llm.jaccard_blocks import assign_blocks
from gridtide.llm.minhash import (
    SKETCH_SCHEMA,
    JaccardSettings,
    find_candidate_pairs,
    exact_jaccard,
    prune_candidate_pairs,
    sketch,
)
from gridtide.llm.runtime import (
    compact_partitions,
    skew_safe_left_join,
    apply_text_udf,
    alias_passthrough_columns,
    to_utf8_bytes,
)
from gridtide.llm.texts import Texts


def compute_similarity_classes(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least the
    threshold. Words are split on whitespace, with A-Z lower-cased. ``n_links`` counts linked documents,
    including exact duplicates. A class is a connected component, identified by its smallest ``doc_id``.

    A text shorter than a shingle is treated as one shingle. Null, empty and blank texts have no links.
    Long texts are not truncated. Rows with the same id are deduplicated by keeping the text with the
    smallest hash. Rows with a null id are ignored, as are other columns.
    """
    return _compute_classes(documents, settings, count_links=True)


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one unchanged row for the smallest ``doc_id`` in each similarity class, plus all rows with a null id."""
    df, restore_columns = alias_passthrough_columns(documents, "doc_id", "text")
    duplicate_ids = (
        _compute_classes(df, settings, count_links=False)
        .filter("class_id < doc_id")
        .select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    )
    representatives = df.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return restore_columns(
        representatives.withColumn("place", row_number).filter("place = 1")
    ).union(restore_columns(df.filter("doc_id IS NULL")))


def _compute_classes(
    documents: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    """Compute similarity classes. Without ``count_links``, fewer pairs are compared and ``n_links`` is omitted."""
    spark = documents.sparkSession
    documents = documents.filter(F.col("doc_id").isNotNull())
    documents = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    sketched = documents.withColumn(
        "sketch", apply_text_udf(spark, partial(sketch, settings), SKETCH_SCHEMA)
    )
    with scratch_tables(spark) as store:
        doc_sketches = sketched.groupBy("doc_id").agg(
            F.min(F.struct("text_hash", "sketch.*")).alias("row")
        )
        doc_sketches = store(doc_sketches.select("doc_id", "row.*"))
        representative = F.min(
            F.struct(
                F.col("doc_id").alias("node"), "text_hash", "n_shingles", "signature"
            )
        )
        nodes = doc_sketches.filter("n_shingles > 0").groupBy("fingerprint")
        nodes = nodes.agg(representative.alias("first"), F.count("*").alias("n_copies"))
        nodes = store(nodes.select("fingerprint", "n_copies", "first.*"))

        candidates = store(
            _assign_bucket_groups(nodes, settings, store)
            .join(nodes.drop("fingerprint"), "node")
            .join(
                documents.select(F.col("doc_id").alias("node"), "text_hash", "text"),
                ["node", "text_hash"],
            )
            .dropDuplicates(["node", "text_hash", "home"])
        )
        candidates, cores = assign_blocks(candidates, settings, store, count_links)
        links = store(_verified_links(candidates, settings))
        if cores is not None:
            links = links.unionByName(cores)
        classes = store(
            nodes.join(
                links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .filter("n_copies > 1 OR n_links > 0")
            .join(connected_components(links, store), "node", "left")
            .select(
                "fingerprint",
                "n_copies",
                F.coalesce("root", "node").alias("class_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias(
                    "n_links"
                ),
            )
        )
        classified = skew_safe_left_join(
            doc_sketches, classes, "fingerprint", "n_copies", spread_by="doc_id"
        )
        classified = classified.withColumn(
            "class_id", F.coalesce("class_id", "doc_id")
        ).fillna({"n_links": 0})
        classified = classified.select("doc_id", "class_id", "n_links")
        return materialize(classified if count_links else classified.drop("n_links"))


def _assign_bucket_groups(
    nodes: DataFrame, settings: JaccardSettings, store: Materializer
) -> DataFrame:
    """Return one row per ``node`` and bucket group (``home``), with a bitmask of the node's ``bands`` in that group."""
    band_bytes = 2 * settings.band_hashes
    band_starts = range(1, band_bytes * settings.bands, band_bytes)
    bucket_keys = (
        F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
        for start in band_starts
    )
    node_buckets = nodes.select(
        "node", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    memberships = store(
        skew_safe_left_join(
            node_buckets,
            store(compact_partitions(buckets.filter("size > 1"))),
            "bucket",
            "size",
            spread_by="node",
        )
        .filter("size > 1")
        .groupBy("node", "leader")
        .agg(F.expr("bit_or(shiftleft(1L, band))").alias("bands"))
    )

    # A bucket's group id is the smallest node that shares any bucket with its leader (its own smallest node).
    leader_groups = (
        memberships.groupBy("node")
        .agg(F.min("leader").alias("home"))
        .withColumnRenamed("node", "leader")
    )
    leader_groups = store(
        compact_partitions(
            leader_groups.join(
                memberships.groupBy("leader").agg(F.count("*").alias("size")), "leader"
            )
        )
    )
    assignments = skew_safe_left_join(
        memberships, leader_groups, "leader", "size", spread_by="node"
    ).groupBy("node", "home")
    return assignments.agg(F.bit_or("bands").alias("bands"))


def _verified_links(visitors: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the link count and local component ``root`` of each linked ``node`` in each block pair."""
    visitors = (
        visitors.withColumn("core", F.coalesce("core", "node"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(
            "home",
            "low",
            "high",
            "block",
            "node",
            "core",
            "n_copies",
            "bands",
            "signature",
            to_utf8_bytes().alias("text"),
        )
    )

    def compare_block_pair(visitors: pa.Table) -> pa.Table:
        return _compare_blocks(visitors, settings)

    return visitors.groupBy("home", "low", "high").applyInArrow(
        compare_block_pair, "node long, root long, n_links long"
    )


def _compare_blocks(visitors: pa.Table, settings: JaccardSettings) -> pa.Table:
    visitors = visitors.sort_by([("block", "ascending"), ("node", "ascending")])
    block, node, n_copies, bands = (
        visitors[name].to_numpy() for name in ("block", "node", "n_copies", "bands")
    )
    left, right = (
        np.flatnonzero(block == visitors[side][0].as_py()) for side in ("low", "high")
    )
    signatures = from_binary(visitors["signature"], np.uint16)[0].reshape(len(node), -1)

    pairs = find_candidate_pairs(signatures, bands, left, right, settings)
    core = visitors["core"].to_numpy()
    pairs = prune_candidate_pairs(
        pairs[:, core[pairs[0]] != core[pairs[1]]], signatures, settings
    )
    if pairs.size:
        is_paired = np.bincount(pairs.ravel(), minlength=len(node)) > 0
        texts = Texts(*from_binary(visitors["text"].filter(is_paired)))
        similarity = exact_jaccard(
            (np.cumsum(is_paired) - 1)[pairs], texts, settings.shingle_words
        )
        pairs = pairs[:, similarity >= settings.threshold]

    n_links = np.bincount(
        pairs.ravel(), n_copies[pairs[::-1].ravel()], len(node)
    ).astype(np.int64)
    return pa.table(
        {"node": node, "root": _find_component_roots(node, pairs), "n_links": n_links}
    ).filter(n_links > 0)


def _find_component_roots(nodes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component. ``pairs`` holds edges as row indices."""
    parents = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        pairs = parents[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, parents, nodes)
    return min_nodes[parents]
