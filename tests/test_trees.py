"""Test vectorized random forest operations against a naive tree traversal."""

import tracemalloc

import numpy as np
import pytest

from gridtide.models import trees

WIDTH = 16


def make_random_tree(rng, num_features: int, depth: int) -> np.ndarray:
    """Build a random tree in which some branches end before the maximum depth."""
    nodes = np.zeros(1, trees.NODE_DTYPE)
    frontier = np.arange(1)
    for _ in range(depth):
        splits = np.zeros(len(frontier), trees.SPLIT_DTYPE)
        splits["node"], splits["weights"], splits["gain"] = (
            frontier,
            1,
            np.arange(len(frontier)) % 4 < 3,
        )
        splits["feature"], splits["cut"] = rng.integers(
            0, num_features, len(frontier)
        ), rng.integers(4, 12, len(frontier))
        nodes, leaves = trees.apply_splits(nodes, splits)
        frontier = np.concatenate(leaves)
    return nodes


def make_random_block(
    rng, block_id: int, num_features: int, num_rows: int
) -> trees.TrainingBlock:
    bins = rng.integers(0, WIDTH, (num_features, num_rows), np.uint8)
    return trees.TrainingBlock(
        block_id, bins, rng.integers(0, 1 << 28, num_rows, np.int32)
    )


@pytest.mark.parametrize("depth", [0, 1, 4, 5, 6, 12])
def test_node_histograms_match_naive_traversal(depth):
    rng = np.random.default_rng(depth)
    nodes = make_random_tree(rng, 7, depth)
    blocks = [
        make_random_block(rng, block_id, 7, 300 + block_id) for block_id in range(3)
    ]
    sample = [(block, trees.bootstrap_counts(42, 0, block)) for block in blocks]
    expected = np.zeros((2, 7, len(nodes), WIDTH), np.int64)
    for block, weights in sample:
        for bins, target, weight in zip(
            block.bins.T, block.targets.tolist(), weights.tolist()
        ):
            node_id = 0
            while nodes["gain"][node_id]:
                node_id = nodes["left"][node_id] + (
                    bins[nodes["feature"][node_id]] > nodes["cut"][node_id]
                )
            expected[:, np.arange(7), node_id, bins] += [[weight], [weight * target]]
    node_ids = np.arange(0, len(nodes), 2)
    assert np.array_equal(
        trees.count(sample, nodes, depth, node_ids, WIDTH), expected[:, :, node_ids]
    )


def test_histogram_peak_memory_does_not_scale_with_block_count():
    block = make_random_block(np.random.default_rng(1), 0, 200, 200)
    root = np.zeros(1, trees.NODE_DTYPE)

    def measure_peak_memory(num_blocks: int) -> int:
        tracemalloc.start()
        try:
            trees.count(
                [(block, np.ones(200, np.uint8))] * num_blocks,
                root,
                0,
                np.arange(1),
                WIDTH,
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(50) < 2 * measure_peak_memory(1)
