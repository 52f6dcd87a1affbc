"""Distributed random forests, grown level by level on the full training set.

Rows are binned and materialized once, at one byte per feature. At each level, one task per row partition
and tree group (the ``grove`` column) builds histograms for the active nodes. These are shuffled by tree,
merged and searched for the best splits; only the splits are collected to the driver.

For deep trees, dense histograms are many times larger than the input. Partitions are therefore large, only
non-empty cells are shuffled, and only the smaller of two siblings is counted (histogram subtraction).
Bootstrap samples are regenerated from the seed at each level, so nothing is stored per row and tree. Deep
levels are trained in waves of a few tree groups, which limits disk usage to the histograms of one wave.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridtide import files
from gridtide.cluster import checkpoint, materialize, get_shared_dir, ship_package
from gridtide.models import TARGET_COLUMN, trees
from gridtide.models.split import TrainTestSplit
from gridtide.sinks.tables import Table

# The target range is quantized into this many integer steps so that sums are exact.
_TARGET_STEPS = 1 << 28

# Approximate sample size for computing quantile bin edges. The squared bin count is used instead if it is larger.
_QUANTILE_ROWS = 10_000

# Rows per block during tree traversal, sized to fit in the CPU cache.
_BLOCK_ROWS = 32_768

# Approximate compressed size of a non-empty histogram cell.
_PACKED_CELL_BYTES = 4

_PIECES = "block long, places binary, bins binary, targets binary"
_HISTOGRAMS = "tree long, batch long, histogram binary"
_SAVED_TREES = pa.schema(
    {"number": pa.int32(), "depth": pa.int32()}
    | dict.fromkeys(["feature", "left"], pa.list_(pa.int64()))
    | dict.fromkeys(["threshold", "value", "gain"], pa.list_(pa.float64()))
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters and resource limits. Every split considers all features, at up to ``bins`` thresholds.

    The minimum leaf size is ``min_leaf_rows``, regardless of dataset size. Training runs one task
    per ``grove_trees`` trees and ``partition_rows`` rows. A task holds up to ``histogram_mb`` of
    histograms; more memory means fewer passes over the rows. All trees are trained together until a
    level's histograms could exceed ``level_mb`` on disk, then a few tree groups at a time.
    """

    depth: int
    trees: int = 100
    seed: int = 42
    bins: int = 64
    min_leaf_rows: int = 1
    grove_trees: int = 10
    partition_rows: int = 2_000_000
    histogram_mb: int = 48
    level_mb: int = 128


class Tree(NamedTuple):
    """A decision tree as parallel node arrays. Values <= ``threshold`` go to ``left``, others to ``left + 1``.

    A leaf points to itself and predicts its ``value``. ``gain`` is proportional to the reduction in squared error.
    """

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted random forest with its ordered feature names and training price range.

    ``trees`` is empty if the training set was empty.
    """

    features: list[str]
    trees: tuple[Tree, ...] = ()
    low: float = 0.0
    high: float = 0.0

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted``, the mean over all trees. Features must not be missing. An empty forest returns no rows."""
        if not self.trees:
            return rows.limit(0).withColumn("predicted", F.lit(None).cast("double"))
        ship_package(rows.sparkSession)
        broadcast_trees = rows.sparkSession.sparkContext.broadcast(self.trees)

        def predict_batch(features: pa.Array) -> pa.Array:
            values = _as_matrix(features)
            row_indices = np.arange(len(features))
            total = np.zeros(len(features))
            for tree in broadcast_trees.value:
                leaves = trees.traverse_tree(
                    values,
                    row_indices,
                    tree.feature,
                    tree.threshold,
                    tree.left,
                    tree.depth,
                )
                total += tree.value.take(leaves)
            return pa.array(total / len(broadcast_trees.value))

        prediction = F.arrow_udf(predict_batch, "double")(_features(self.features))
        # Clip to the training price range: even averaging identical prices can introduce floating-point error.
        clipped = F.least(F.greatest(prediction, F.lit(self.low)), F.lit(self.high))
        return rows.select(*rows.columns, clipped.alias("predicted"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature``'s importance (share of the squared error reduction) and rank (``place``)."""
        gains = (
            np.bincount(tree.feature, tree.gain, len(self.features))
            for tree in self.trees
        )
        total_gains = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
        importances = (
            (total_gains / (total_gains.sum() or 1)).tolist() if self.trees else []
        )
        ranking = sorted(
            zip(self.features, importances), key=lambda entry: (-entry[1], entry[0])
        )
        rows = [
            F.struct(*map(F.lit, (*entry, rank)))
            for rank, entry in enumerate(ranking, start=1)
        ]
        return spark.tvf.inline(
            F.array(*rows).cast(
                "array<struct<feature string, importance double, place int>>"
            )
        )

    def save(self, table: Table) -> None:
        """Overwrite the table with one row per tree, or a single placeholder row for an empty forest.

        An interrupted write leaves the previous forest intact.
        """
        spark = table.spark
        broadcast_trees = spark.sparkContext.broadcast(
            [tree._asdict() for tree in self.trees] or [dict.fromkeys(Tree._fields)]
        )

        def serialize_trees(id_batches: Batches) -> Batches:
            for row in _iter_records(id_batches):
                yield pa.RecordBatch.from_pylist(
                    [{"number": row["id"], **broadcast_trees.value[row["id"]]}],
                    _SAVED_TREES,
                )

        ship_package(spark)
        trees_df = spark.range(max(len(self.trees), 1)).mapInArrow(
            serialize_trees, from_arrow_schema(_SAVED_TREES)
        )
        table.replace(
            trees_df.withColumns(
                {
                    name: F.lit(getattr(self, name))
                    for name in ("features", "low", "high")
                }
            )
        )
        broadcast_trees.destroy()

    @staticmethod
    def load(table: Table) -> "Forest":
        """Load the forest most recently saved to the table."""
        trees_df = table.read()
        if "threshold" not in trees_df.columns:
            raise ValueError(
                f"the forest in {table.path} has an older format; train it again"
            )
        features, low, high = trees_df.select("features", "low", "high").first()
        rows = trees_df.where("depth IS NOT NULL").toArrow().sort_by("number")
        arrays = (
            [nodes.values.to_numpy() for nodes in rows[name]]
            for name in Tree._fields[1:]
        )
        return Forest(
            features, tuple(map(Tree, rows["depth"].to_pylist(), *arrays)), low, high
        )


def fit_forest(
    split: TrainTestSplit, features: list[str], settings: ForestSettings
) -> Forest:
    """Fit a random forest on the training set.

    Bootstrap sampling is keyed on row numbers and all sums are exact, so the same data and settings
    produce the same forest on any cluster.
    """
    if split.train_rows == 0:
        return Forest(features)
    if (
        settings.depth < 0
        or settings.bins < 2
        or min(settings.trees, settings.min_leaf_rows) < 1
    ):
        raise ValueError(f"no forest can be grown with {settings}")
    ship_package(split.rows.sparkSession)
    train_df = split.train.select(
        "row_no",
        _features(features).alias("features"),
        F.col(TARGET_COLUMN).cast("double"),
    )
    low, high, mean = train_df.agg(
        F.min(TARGET_COLUMN), F.max(TARGET_COLUMN), F.avg(TARGET_COLUMN)
    ).first()
    in_sample = F.pmod(
        F.xxhash64("row_no", F.lit(settings.seed)), split.train_rows
    ) < max(_QUANTILE_ROWS, settings.bins**2)
    sample = _as_matrix(
        train_df.where(in_sample).toArrow()["features"].combine_chunks()
    )
    thresholds = [_compute_bin_thresholds(values, settings.bins) for values in sample]
    trainer = _Fit(
        settings, split.train_rows, thresholds, low, (high - low) / _TARGET_STEPS or 1.0
    )

    binned_df = train_df.mapInArrow(trainer.bin_rows, _PIECES)
    binned_df = checkpoint(
        binned_df.repartitionById(
            trainer.partitions, (F.col("block") % trainer.partitions).cast("int")
        )
    )
    # A tree with an empty bootstrap sample keeps this root and therefore predicts the training mean.
    root = np.zeros(1, trees.NODE_DTYPE)
    root["mean"] = np.rint((mean - low) / trainer.step)
    return Forest(
        features,
        tuple(map(trainer.finished, _grow_trees(binned_df, trainer, root))),
        low,
        high,
    )


class _Level(NamedTuple):
    """A level's active nodes (``opened``), keyed by tree and batch, and the stored histograms of their ``parents``."""

    depth: int
    opened: dict[tuple[int, int], trees.SiblingPairs]
    parents: DataFrame | None = None

    def of_trees(self, start: int, stop: int) -> "_Level":
        active_nodes = {
            key: siblings
            for key, siblings in self.opened.items()
            if start <= key[0] < stop
        }
        parents_df = (
            self.parents.where(F.col("tree").between(start, stop - 1))
            if self.depth
            else None
        )
        return _Level(self.depth, active_nodes, parents_df)


def _grow_trees(
    binned_df: DataFrame, trainer: "_Fit", root: np.ndarray
) -> list[np.ndarray]:
    """Grow all trees and return their nodes. A level's histograms are deleted once the next level is computed."""
    spark = binned_df.sparkSession
    settings = trainer.settings
    nodes = [root] * settings.trees

    def grow_levels(
        level: _Level, output_dir: str, max_bytes: float = math.inf
    ) -> _Level:
        start_depth = level.depth
        while (
            level.opened
            and level.depth < max(settings.depth, 1)
            and trainer.histogram_bytes(level) <= max_bytes
        ):
            depth = level.depth
            level = _split_level(
                binned_df, trainer, nodes, level, files.join(output_dir, str(depth))
            )
            if depth > start_depth:
                files.remove(spark, files.join(output_dir, str(depth - 1)))
        return level

    roots = _Level(
        0,
        {
            (tree, 0): trees.SiblingPairs(np.arange(1), np.arange(0))
            for tree in range(settings.trees)
        },
    )
    num_groups = math.ceil(settings.trees / settings.grove_trees)
    with files.temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        frontier = grow_levels(roots, temp_dir, settings.level_mb << 20)
        for wave in _schedule_tree_groups(
            num_groups, trainer.partitions, spark.sparkContext.defaultParallelism
        ):
            start, stop = (
                int(group) * settings.grove_trees for group in (wave[0], wave[-1] + 1)
            )
            with files.temporary_folder(spark, temp_dir) as wave_dir:
                grow_levels(frontier.of_trees(start, stop), wave_dir)
    return nodes


def _schedule_tree_groups(
    num_groups: int, num_partitions: int, num_cores: int
) -> list[np.ndarray]:
    """Split tree groups into as many waves as possible, using at most 10% more task rounds than a single wave."""

    def count_task_rounds(waves: list[np.ndarray]) -> int:
        return sum(math.ceil(len(wave) * num_partitions / num_cores) for wave in waves)

    schedules = [
        np.array_split(np.arange(num_groups), num_waves)
        for num_waves in range(num_groups, 0, -1)
    ]
    return next(
        waves
        for waves in schedules
        if count_task_rounds(waves) <= 1.1 * count_task_rounds(schedules[-1])
    )


def _split_level(
    binned_df: DataFrame,
    trainer: "_Fit",
    nodes: list[np.ndarray],
    level: _Level,
    path: str,
) -> _Level:
    """Apply a level's best splits to ``nodes``, write its histograms to ``path`` and return the next level."""
    spark = binned_df.sparkSession
    active_trees = {tree: nodes[tree] for tree, _ in level.opened}
    first_group, last_group = (
        tree // trainer.settings.grove_trees
        for tree in (min(active_trees), max(active_trees))
    )
    groups_df = spark.range(
        first_group, last_group + 1, 1, last_group + 1 - first_group
    ).toDF("grove")
    tasks_df = binned_df.crossJoin(groups_df.hint("shuffle_replicate_nl"))
    broadcast_level = spark.sparkContext.broadcast(
        (level.depth, active_trees, level.opened)
    )
    histograms_df = tasks_df.mapInArrow(
        partial(trainer.count_rows, broadcast_level), _HISTOGRAMS
    )
    if level.depth:
        histograms_df = histograms_df.unionByName(
            level.parents, allowMissingColumns=True
        )
    by_tree_df = histograms_df.repartitionById(
        spark.sparkContext.defaultParallelism, F.col("tree").cast("int")
    )
    by_tree_df = by_tree_df.sortWithinPartitions("tree", "batch")
    splits_df = materialize(
        by_tree_df.mapInArrow(
            partial(trainer.choose_splits, broadcast_level),
            f"{_HISTOGRAMS}, splits binary",
        ),
        path,
    )
    broadcast_level.destroy()
    active_nodes = {}
    for tree, batch, splits in sorted(
        splits_df.select("tree", "batch", "splits").collect()
    ):
        nodes[tree], leaves = trees.apply_splits(
            nodes[tree], np.frombuffer(splits, trees.SPLIT_DTYPE)
        )
        if len(leaves.counted):
            active_nodes[tree, batch] = leaves
    return _Level(level.depth + 1, active_nodes, splits_df)


@dataclass(frozen=True, eq=False)
class _Fit:
    """State and task functions for one training run. Targets are quantized to ``low`` plus a multiple of ``step``.

    A node *batch* holds as many of a tree's active nodes as fit in memory; its ID is the index of their first parent.
    """

    settings: ForestSettings
    rows: int
    thresholds: list[np.ndarray]
    low: float
    step: float

    @property
    def width(self) -> int:
        return max(map(len, self.thresholds)) + 1

    @property
    def partitions(self) -> int:
        return math.ceil(self.rows / self.settings.partition_rows)

    def histogram_bytes(self, level: _Level) -> int:
        """Estimate the maximum compressed size of a level's histograms. Each tree counts at most half of the rows."""
        num_cells = (
            sum(len(siblings.counted) for siblings in level.opened.values())
            * self.width
            * self.partitions
        )
        return (
            min(num_cells, self.settings.trees * self.rows // 2)
            * len(self.thresholds)
            * _PACKED_CELL_BYTES
        )

    def bin_rows(self, batches: Batches) -> Batches:
        """Bin features and quantize targets, yielding block fragments with each row's offset in its block."""
        for batch in batches:
            values = _as_matrix(batch["features"])
            targets = batch[TARGET_COLUMN].to_numpy(zero_copy_only=False)
            if not np.isfinite(targets).all():
                raise ValueError(f"every training row needs a finite {TARGET_COLUMN}")
            bins = np.column_stack(list(map(np.searchsorted, self.thresholds, values)))
            block_size = min(_BLOCK_ROWS, self.settings.partition_rows)
            blocks, offsets = np.divmod(batch["row_no"].to_numpy() - 1, block_size)
            columns = {
                "places": offsets.astype(np.uint16),
                "bins": bins.astype(trees.bin_dtype(self.width)),
                "targets": np.rint((targets - self.low) / self.step).astype(np.int32),
            }
            for block in np.unique(blocks).tolist():
                yield _to_record_batch(
                    block=block,
                    **{
                        name: array[blocks == block].tobytes()
                        for name, array in columns.items()
                    },
                )

    def count_rows(self, level: Broadcast, batches: Batches) -> Batches:
        """Build a partial histogram over one row partition for each active node batch in a tree group."""
        depth, nodes, active_nodes = level.value
        for group, records in groupby(
            sorted(_iter_records(batches), key=itemgetter("grove", "block")),
            itemgetter("grove"),
        ):
            blocks = [
                self._as_block(number, list(fragments))
                for number, fragments in groupby(records, itemgetter("block"))
            ]
            for (tree, batch), siblings in active_nodes.items():
                if tree // self.settings.grove_trees == group:
                    sample = (
                        (block, trees.bootstrap_counts(self.settings.seed, tree, block))
                        for block in blocks
                    )
                    histogram = trees.count(
                        sample, nodes[tree], depth, siblings.counted, self.width
                    )
                    yield _to_record_batch(
                        tree=tree, batch=batch, histogram=trees.pack(histogram)
                    )

    def choose_splits(self, level: Broadcast, batches: Batches) -> Batches:
        """Merge each node batch's partial histograms and yield the best splits with their histograms, rebatched."""
        (depth, _, active_nodes), settings, num_features = (
            level.value,
            self.settings,
            len(self.thresholds),
        )
        # 32 bytes per bin: two siblings, each with an 8-byte weight and an 8-byte target sum.
        max_pairs = max(
            (settings.histogram_mb << 20) // (32 * num_features * self.width), 1
        )
        for (tree, batch), records in groupby(
            _iter_records(batches), itemgetter("tree", "batch")
        ):
            siblings = active_nodes.get((tree, batch))
            if siblings is None:
                continue
            counted, derived = (
                np.zeros((2, num_features, len(side), self.width), np.int64)
                for side in siblings
            )
            for record in records:
                trees.add_packed_histogram(
                    derived if record.get("splits") else counted, record["histogram"]
                )
            if depth:
                derived -= counted
            histogram = np.concatenate([counted, derived], axis=2)
            splits = trees.find_best_splits(
                histogram, np.concatenate(siblings), settings.min_leaf_rows
            )
            splits["gain"] *= depth < settings.depth
            # Emit the root even if it is not split, because it has no parent split to supply its mean.
            output_indices = np.flatnonzero(
                splits["gain"] > 0 if depth else splits["weights"].any(axis=1)
            )
            for start in range(0, len(output_indices), max_pairs):
                batch_indices = output_indices[start : start + max_pairs]
                packed = (
                    trees.pack(histogram.take(batch_indices, axis=2))
                    if depth + 1 < settings.depth
                    else b""
                )
                batch_splits = splits[batch_indices]
                yield _to_record_batch(
                    tree=tree,
                    batch=int(batch_splits["node"][0]),
                    histogram=packed,
                    splits=batch_splits.tobytes(),
                )

    def finished(self, nodes: np.ndarray) -> Tree:
        """Build the final tree, converting bin indices and quantized targets back to their original units."""
        feature = nodes["feature"].astype(np.int64)
        left = nodes["left"].astype(np.int64)
        is_split = nodes["gain"] > 0
        threshold = np.full(len(nodes), np.inf)
        offsets = np.cumsum([0, *map(len, self.thresholds)])
        threshold[is_split] = np.concatenate(self.thresholds)[
            (offsets[feature] + nodes["cut"])[is_split]
        ]
        depth, level = 0, np.arange(1)
        while len(level := left[level[is_split[level]]]):
            depth = depth + 1
            level = np.concatenate([level, level + 1])
        return Tree(
            depth,
            feature,
            threshold,
            left,
            self.low + nodes["mean"] * self.step,
            nodes["gain"].copy(),
        )

    def _as_block(self, number: int, fragments: list[dict]) -> trees.TrainingBlock:
        def pop_column(name: str, dtype: np.dtype) -> np.ndarray:
            return np.frombuffer(
                b"".join(fragment.pop(name) for fragment in fragments), dtype
            )

        order = np.argsort(pop_column("places", np.uint16), kind="stable")
        bins = pop_column("bins", trees.bin_dtype(self.width)).reshape(len(order), -1)
        return trees.TrainingBlock(
            number,
            bins.take(order, axis=0).T.copy(),
            pop_column("targets", np.int32).take(order),
        )


def _compute_bin_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all if they fit ``bins``, else approximate quantile edges."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_ends = []
    cumulative_counts = np.cumsum(counts).tolist()
    for i in range(len(distinct) - 1):
        target = (len(bin_ends) + 1) * len(values) / bins
        if len(distinct) <= bins or abs(cumulative_counts[i] - target) < abs(
            cumulative_counts[i + 1] - target
        ):
            bin_ends.append(i)
    lower = distinct[bin_ends]
    upper = distinct[1:][bin_ends]
    midpoints = lower / 2 + upper / 2
    return np.where(midpoints < upper, midpoints, lower)


def _features(names: list[str]) -> Column:
    return F.struct(
        *(
            F.col(name).cast("double").alias(f"feature_{i}")
            for i, name in enumerate(names)
        )
    )


def _as_matrix(features: pa.StructArray) -> np.ndarray:
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in features.flatten()]
    )
    if np.isnan(values).any():
        raise ValueError("a forest takes only rows that have all features")
    return values


def _iter_records(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _to_record_batch(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])
