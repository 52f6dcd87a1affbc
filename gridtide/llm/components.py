"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.cluster import Materializer
from gridtide.llm.runtime import compact_partitions, skew_safe_left_join


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` must be a materialized table of ``node`` and ``root`` with ``root <= node``.
    The iteration count is logarithmic in component size, and no step collects a whole component.
    """
    edges = edges.filter("root < node").select("node", "root")
    while True:
        min_neighbors = edges.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("n_lower")
        )
        in_degrees = edges.groupBy(F.col("root").alias("node")).agg(
            F.count("*").alias("n_higher")
        )
        # At convergence, every non-root node has exactly one edge.
        unconverged = store(
            compact_partitions(
                min_neighbors.join(in_degrees, "node", "left").filter(
                    "n_lower > 1 OR n_higher > 0"
                )
            )
        )
        if unconverged.isEmpty():
            return edges

        root_updates = unconverged.filter("n_higher > 0").select(
            F.col("node").alias("root"), "lowest", "n_higher"
        )
        large_star = skew_safe_left_join(
            edges, root_updates, "root", "n_higher", spread_by="node"
        )
        large_star = large_star.select(
            "node", F.coalesce("lowest", "root").alias("root")
        )

        with_min_neighbor = large_star.join(
            large_star.groupBy("node").agg(F.min("root").alias("lowest")), "node"
        )
        source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        small_star = with_min_neighbor.select(
            source_node.alias("node"), F.col("lowest").alias("root")
        )
        edges = store(compact_partitions(small_star.distinct()))
