"""Split the similarity join's bucket groups into bounded-size blocks, minimizing block comparisons.

Comparing all block pairs in a bucket group (the ``home`` column) takes quadratic time. Two
optimizations avoid most of that work for large groups without losing any links:

* Texts that only share boilerplate are split into *candidate groups* (the ``circle`` column). No pair
  across candidate groups survives pruning.
* Near-duplicates of one text form a *core*. Jaccard distance is a metric, so their links follow from
  their distances to a common centroid by the triangle inequality, without pairwise comparison.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.cluster import Materializer
from gridtide.llm.arrays import offsets_from_lengths, from_binary, list_array
from gridtide.llm.components import connected_components
from gridtide.llm.minhash import (
    JaccardSettings,
    jaccard_distances_to,
    majority_shingles,
    wide_signature,
)
from gridtide.llm.runtime import (
    compact_partitions,
    skew_safe_left_join,
    apply_text_udf,
    to_utf8_bytes,
)
from gridtide.llm.texts import Texts

# Approximate maximum number of texts per block, however short they are.
_TEXTS_PER_BLOCK = 1024

# Each text is shuffled once per block in its bucket group. Up to these limits, that is cheaper than
# finding candidate groups or a core.
_MAX_BLOCKS_WITHOUT_PREFILTER = 8
_MAX_BLOCKS_WITHOUT_CORE = 2

# Texts within rounding error of the core radius are excluded from the core and compared explicitly.
_ROUNDING_MARGIN = 1e-12


def assign_blocks(
    candidates: DataFrame,
    settings: JaccardSettings,
    store: Materializer,
    count_links: bool,
) -> tuple[DataFrame, DataFrame | None]:
    """Add ``block``, nullable ``core`` and ``n_blocks``. Each row must be compared with blocks below ``n_blocks``.

    If core detection ran, also returns the core members: each ``node`` with its core's smallest node
    as ``root`` and its ``n_links`` within the core. Without ``count_links``, cores use a larger radius:
    members share a similarity class but may not all be linked, so ``n_links`` is only an upper bound.
    """
    candidates, cores = candidates.withColumn("core", F.lit(None).cast("long")), None
    assigned, max_blocks = _distribute_to_blocks(candidates, settings, store)
    if max_blocks > _MAX_BLOCKS_WITHOUT_PREFILTER:
        is_oversized = F.col("n_blocks") > _MAX_BLOCKS_WITHOUT_PREFILTER
        oversized, remaining = (
            assigned.filter(condition).select(*candidates.columns)
            for condition in (is_oversized, ~is_oversized)
        )
        oversized = oversized.join(
            _find_candidate_groups(oversized, settings, store), "node"
        ).withColumn("home", F.xxhash64("home", "circle"))
        candidates = remaining.unionByName(store(oversized.drop("circle")))
        assigned, max_blocks = _distribute_to_blocks(candidates, settings, store)
    if max_blocks > _MAX_BLOCKS_WITHOUT_CORE:
        cores = _find_core_members(
            assigned.filter(F.col("n_blocks") > _MAX_BLOCKS_WITHOUT_CORE),
            settings,
            store,
            count_links,
        )
        candidates = candidates.drop("core").join(
            cores.select("node", F.col("root").alias("core")), "node", "left"
        )
        assigned, _ = _distribute_to_blocks(candidates, settings, store)
    return assigned.filter("n_blocks > 0"), cores


def _distribute_to_blocks(
    candidates: DataFrame, settings: JaccardSettings, store: Materializer
) -> tuple[DataFrame, int]:
    """Return the candidates hash-partitioned into blocks, and the maximum block count of any bucket group.

    The last blocks of a group are reserved for its largest core. These *closed* blocks are compared
    only with the preceding *open* blocks.
    """
    load = F.greatest(
        F.least(F.col("n_shingles") / settings.block_shingles, F.lit(0.5)),
        F.lit(1 / _TEXTS_PER_BLOCK),
    )
    aggregations = [
        F.sum("load").alias("load"),
        F.sum("size").alias("size"),
        F.min("first").alias("first"),
    ]
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("load", "core")))
    core_load = F.coalesce("largest.load", F.lit(0))
    n_open = F.col("n_open")
    n_closed = F.col("n_closed")
    group_stats = (
        candidates.select(
            "home",
            "core",
            load.alias("load"),
            F.lit(1).alias("size"),
            F.col("node").alias("first"),
        )
        .groupBy("home", "core")
        .agg(*aggregations)
        .groupBy("home")
        .agg(*aggregations, largest_core.alias("largest"))
        .filter("load > 1")
        .withColumn("n_open", F.ceil(F.col("load") - core_load).cast("int"))
        .withColumn("n_closed", F.ceil(core_load).cast("int"))
    )
    group_stats = store(compact_partitions(group_stats))

    in_largest_core = F.col("core") == F.col("largest.core")
    node_hash = F.hash("node")
    assigned = (
        skew_safe_left_join(candidates, group_stats, "home", "size", spread_by="node")
        .fillna({"n_open": 1, "n_closed": 0})
        .withColumn(
            "block",
            F.when(in_largest_core, n_open + F.pmod(node_hash, n_closed)).otherwise(
                F.pmod(node_hash, n_open)
            ),
        )
        .withColumn(
            "n_blocks", F.when(in_largest_core, n_open).otherwise(n_open + n_closed)
        )
    )
    return assigned, group_stats.agg(F.max(n_open + n_closed)).first()[0] or 1


def _find_candidate_groups(
    candidates: DataFrame, settings: JaccardSettings, store: Materializer
) -> DataFrame:
    """Assign the same ``circle`` to node pairs that could survive pruning, and drop most unmatched nodes.

    Uses prefix filtering: a pair survives only if m of its n MinHash values match, so the two nodes
    must share one of their n - m + 1 rarest values. Frequent boilerplate values can thus be skipped.
    """
    signature = apply_text_udf(
        candidates.sparkSession, partial(wide_signature, settings), "array<long>"
    )
    minhashes = store(
        candidates.select("node", "text")
        .dropDuplicates(["node"])
        .select("node", signature.alias("values"))
    )
    minhashes = minhashes.select("node", F.explode("values").alias("value"))
    shared_hashes = (
        minhashes.groupBy("value")
        .agg(F.min("node").alias("root"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    prefix_length = settings.n_hashes - settings.fewest_matches[settings.n_hashes] + 1
    prefix = F.slice(
        F.sort_array(F.collect_list(F.struct("size", "value", "root"))),
        1,
        prefix_length,
    )
    edges = store(
        skew_safe_left_join(
            minhashes, store(shared_hashes), "value", "size", spread_by="node"
        )
        .groupBy("node")
        .agg(F.array_distinct(F.array_compact(prefix.root)).alias("roots"))
        .select("node", F.explode("roots").alias("root"))
    )
    components = (
        edges.select("node")
        .distinct()
        .join(connected_components(edges, store), "node", "left")
    )
    return components.select("node", F.coalesce("root", "node").alias("circle"))


def _find_core_members(
    candidates: DataFrame,
    settings: JaccardSettings,
    store: Materializer,
    count_links: bool,
) -> DataFrame:
    """Find the texts near their bucket group's centroid. Centroid quality affects performance, not correctness.

    All texts within a radius of (1 - threshold) / 2 are pairwise linked. To share a class, they only
    need to be linked to the text nearest the centroid. A node near several centroids joins one core.
    """
    sample_blocks = candidates.filter(
        F.col("block") == F.pmod(F.hash("first"), "n_blocks")
    )
    distances = _compute_centroid_distances(candidates, sample_blocks, settings, store)
    radius = (1 - settings.threshold) / 2
    if not count_links:
        nearest = distances.groupBy("home").agg(
            F.min(F.struct("distance", "node")).node.alias("node")
        )
        pivots = candidates.join(nearest, ["home", "node"], "left_semi")
        distances = _compute_centroid_distances(candidates, pivots, settings, store)
        radius = 1 - settings.threshold

    within_radius = distances.filter(F.col("distance") < radius - _ROUNDING_MARGIN)
    members = within_radius.groupBy("node", "n_copies").agg(F.min("home").alias("home"))
    cores = members.groupBy("home").agg(
        F.min("node").alias("root"),
        F.sum("n_copies").alias("n_documents"),
        F.count("*").alias("size"),
    )
    members = skew_safe_left_join(
        members, store(compact_partitions(cores)), "home", "size", spread_by="node"
    )
    return store(
        compact_partitions(
            members.selectExpr("node", "root", "n_documents - n_copies AS n_links")
        )
    )


def _compute_centroid_distances(
    candidates: DataFrame,
    samples: DataFrame,
    settings: JaccardSettings,
    store: Materializer,
) -> DataFrame:
    """Compute each candidate's exact Jaccard ``distance`` to its bucket group's centroid.

    The centroid is the set of shingles found in most of the group's ``samples`` (at most one block).
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        shingles = majority_shingles(
            Texts(*from_binary(block["text"])), settings.shingle_words
        )
        centroid = list_array(shingles, offsets_from_lengths([len(shingles)]))
        return (
            block.select(["home", "n_blocks"])
            .slice(0, 1)
            .append_column("centre", centroid)
        )

    def compute_distances(block: pa.Table, centroids: pa.Table) -> pa.Table:
        texts = Texts(*from_binary(block["text"]))
        centroid = centroids["centre"][0].values
        distances = (
            jaccard_distances_to(centroid, texts, settings.shingle_words)
            if len(texts)
            else []
        )
        return block.select(["home", "node", "n_copies"]).append_column(
            "distance", pa.array(distances, pa.float64())
        )

    samples = samples.select("home", "n_blocks", to_utf8_bytes().alias("text")).groupBy(
        "home"
    )
    centroids = store(
        samples.applyInArrow(
            compute_centroid, "home long, n_blocks int, centre array<binary>"
        )
    )
    centroids = centroids.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    texts = candidates.select(
        "home", "block", "node", "n_copies", to_utf8_bytes().alias("text")
    )
    blocks = texts.groupBy("home", "block").cogroup(centroids.groupBy("home", "block"))
    return store(
        blocks.applyInArrow(
            compute_distances, "home long, node long, n_copies long, distance double"
        )
    )
