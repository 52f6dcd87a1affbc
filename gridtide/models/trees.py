"""NumPy kernels for random forest tasks: bootstrap sampling, histogram building and split finding.

A histogram holds the sample ``weight`` and the weighted target sum (``total``) per feature, node and
bin. Both are integers, so histograms can be added and subtracted exactly, in any order.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A row goes to ``left`` if its ``feature`` is at most the threshold (the upper edge of bin ``cut``), and
# otherwise to ``left + 1``. A leaf points to itself.
NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("cut", "i4"), ("left", "i4"), ("mean", "f8"), ("gain", "f8")]
)

# ``weights`` and ``totals`` are (left, right) pairs. If the gain is zero, all rows are on the left.
SPLIT_DTYPE = np.dtype(
    [
        ("node", "i4"),
        ("feature", "i4"),
        ("cut", "i4"),
        ("gain", "f8"),
        ("weights", "i8", 2),
        ("totals", "i8", 2),
    ]
)

# Inverse CDF lookup table that maps 16 random bits to a Poisson(1) bootstrap count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# Number of top levels with few enough nodes that a full column comparison per node is faster than a lookup per row.
_TOP_LEVELS = 5


class TrainingBlock(NamedTuple):
    """A block of consecutive training rows: bin indices by feature and row, and integer-quantized targets."""

    number: int
    bins: np.ndarray
    targets: np.ndarray


class SiblingPairs(NamedTuple):
    """Active sibling nodes. Only the smaller is ``counted``; the other is ``derived`` by histogram subtraction."""

    counted: np.ndarray
    derived: np.ndarray


def traverse_tree(
    values: np.ndarray,
    rows: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the node each of ``rows`` reaches ``depth`` steps from the root, given ``values[feature, row]``."""
    level = np.zeros(1, np.intp)
    positions = np.zeros(values.shape[1], np.uint8)
    for _ in range(min(depth, _TOP_LEVELS)):
        next_positions = positions + positions
        for position, node_id in enumerate(level.tolist()):
            next_positions += (
                (positions == position)
                & (values[feature[node_id]] > threshold[node_id])
            ).view(np.uint8)
        children = left[level].repeat(2)
        children[1::2] += children[1::2] != level
        level, positions = children, next_positions
    node = _take_unchecked(level, _take_unchecked(positions, rows))
    offsets = feature * values.shape[1]
    for _ in range(depth - _TOP_LEVELS):
        goes_right = _take_unchecked(
            values, _take_unchecked(offsets, node) + rows
        ) > _take_unchecked(threshold, node)
        node = _take_unchecked(left, node)
        node += goes_right
    return node


def bootstrap_counts(seed: int, tree: int, block: TrainingBlock) -> np.ndarray:
    """Return how many times each row of the block appears in the tree's bootstrap sample."""
    random_bits = np.random.PCG64([seed % (1 << 64), tree, block.number]).random_raw(
        len(block.targets) // 4 + 1
    )
    return _take_unchecked(
        _POISSON_LOOKUP, random_bits.view(np.uint16)[: len(block.targets)]
    )


def count(
    sample: Iterable[tuple[TrainingBlock, np.ndarray]],
    nodes: np.ndarray,
    depth: int,
    node_ids: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Build the histogram for ``node_ids`` at ``depth`` from (block, bootstrap counts) pairs.

    Blocks are accumulated one at a time, while their rows are still in the CPU cache.
    """
    node_offsets = np.full(len(nodes), -1)
    node_offsets[node_ids] = np.arange(len(node_ids)) * num_bins
    feature = nodes["feature"].astype(np.intp)
    left = nodes["left"].astype(np.intp)
    cut = np.where(nodes["gain"] > 0, nodes["cut"], num_bins - 1).astype(
        bin_dtype(num_bins)
    )
    sums = defaultdict(partial(np.zeros, len(node_ids) * num_bins, complex))
    for block, sample_weights in sample:
        rows = np.flatnonzero(sample_weights > 0)
        offsets = _take_unchecked(
            node_offsets, traverse_tree(block.bins, rows, feature, cut, left, depth)
        )
        selected = np.flatnonzero(offsets >= 0)
        rows = _take_unchecked(rows, selected)
        offsets = _take_unchecked(offsets, selected)
        # Pack the weight and weighted target into a complex number to accumulate both in one operation.
        row_stats = np.empty(len(rows), complex)
        row_stats.real = _take_unchecked(sample_weights, rows)
        row_stats.imag = row_stats.real * _take_unchecked(block.targets, rows)
        for feature_index, bins in enumerate(block.bins):
            np.add.at(
                sums[feature_index], offsets + _take_unchecked(bins, rows), row_stats
            )
    stacked = np.stack(list(sums.values()))
    return np.stack(
        [stacked.real, stacked.imag], dtype=np.int64, casting="unsafe"
    ).reshape(2, len(sums), -1, num_bins)


def find_best_splits(
    histogram: np.ndarray, node_ids: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Find the split that most reduces squared error for each node. Break ties by first feature, then lowest cut."""
    splits = np.zeros(len(node_ids), SPLIT_DTYPE)
    indices = np.arange(len(node_ids))
    weight, total = histogram[:, 0].sum(axis=2, keepdims=True)
    splits["node"], splits["weights"][:, :1], splits["totals"][:, :1] = (
        node_ids,
        weight,
        total,
    )
    for feature in range(histogram.shape[1]):
        left_weight, left_total = histogram[:, feature].cumsum(axis=2)
        right_weight = weight - left_weight
        mean_diff = left_total / np.maximum(left_weight, 1) - (
            total - left_total
        ) / np.maximum(right_weight, 1)
        gains = (
            mean_diff
            * mean_diff
            * (left_weight.astype(float) * right_weight)
            / np.maximum(weight, 1)
        )
        gains *= np.minimum(left_weight, right_weight) >= min_leaf_rows
        cuts = gains.argmax(axis=1)
        improved = np.flatnonzero(gains[indices, cuts] > splits["gain"])
        best = (improved, cuts[improved])
        (
            splits["feature"][improved],
            splits["cut"][improved],
            splits["gain"][improved],
        ) = (feature, cuts[improved], gains[best])
        splits["weights"][improved, 0], splits["totals"][improved, 0] = (
            left_weight[best],
            left_total[best],
        )
    splits["weights"][:, 1:] = weight - splits["weights"][:, :1]
    splits["totals"][:, 1:] = total - splits["totals"][:, :1]
    return splits


def apply_splits(
    nodes: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, SiblingPairs]:
    """Add two leaves for each split with positive gain, and return the updated nodes and the new leaves."""
    accepted = splits[splits["gain"] > 0]
    leaves = np.zeros(2 * len(accepted), NODE_DTYPE)
    leaves["left"], leaves["mean"] = (
        len(nodes) + np.arange(len(leaves)),
        (accepted["totals"] / accepted["weights"]).ravel(),
    )
    nodes = np.concatenate([nodes, leaves])
    left = leaves["left"][::2]
    nodes["mean"][splits["node"]] = splits["totals"].sum(axis=1) / splits[
        "weights"
    ].sum(axis=1)
    nodes["left"][accepted["node"]] = left
    for field in ("feature", "cut", "gain"):
        nodes[field][accepted["node"]] = accepted[field]
    smaller_side = accepted["weights"].argmin(axis=1)
    return nodes, SiblingPairs(left + smaller_side, left + 1 - smaller_side)


def bin_dtype(num_bins: int) -> np.dtype:
    """Return the smallest dtype that can index ``num_bins`` bins."""
    return np.min_scalar_type(num_bins - 1)


def pack(histogram: np.ndarray) -> bytes:
    """Compress a histogram's non-empty cells. Values are byte-shuffled first, since their high bytes are zero."""
    nonzero_mask = histogram[0].ravel() > 0
    values = histogram.reshape(2, -1).take(np.flatnonzero(nonzero_mask), axis=1)
    uncompressed = (
        np.packbits(nonzero_mask).tobytes()
        + values.view(np.uint8).reshape(-1, 8).T.tobytes()
    )
    return len(uncompressed).to_bytes(8) + pa.compress(
        uncompressed, "zstd", asbytes=True
    )


def add_packed_histogram(histogram: np.ndarray, packed: bytes) -> None:
    """Add a packed histogram of the same shape to ``histogram`` in place."""
    uncompressed = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), np.uint8
    )
    bitmap, values = np.split(uncompressed, [math.ceil(histogram[0].size / 8)])
    nonzero_indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    for sums, deltas in zip(
        histogram.reshape(2, -1),
        values.reshape(8, -1).T.copy().view(np.int64).reshape(2, -1),
    ):
        np.add.at(sums, nonzero_indices, deltas)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range. Skipping the bounds check halves the run time."""
    return values.take(indices, mode="wrap")
