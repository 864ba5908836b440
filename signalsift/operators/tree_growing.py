"""Histogram-based training of random forests and boosted trees on large datasets, one level per pass over the blocks.

A *tree* is a dict of arrays indexed by node. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.
A row goes right if its ``feature`` bin exceeds ``cut``. ``sums`` holds each node's row count and target sum.
A *histogram* holds the same two statistics for one level, per node, candidate feature and bin.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import SparkSession

from signalsift.cluster import ensure_checkpoint_dir
from signalsift.sources import files

# Pickle this module's functions by value so that executors only need NumPy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The arrays allocate a slot for every possible node, and a bin index must fit in one byte.
MAX_DEPTH = 12
MAX_BINS = 128
# Maximum histogram entries per task, which determines how many of a forest's trees are batched into one pass.
COUNTS_PER_PASS = 16_000_000

# Sentinel cut for leaves. No bin exceeds it, so all of a leaf's rows are routed left.
_LEAF = 255
# Smaller gains are floating-point error from summing identical targets.
_MIN_GAIN = 1e-24
_HISTOGRAMS_PER_MERGE = 64
# Number of top levels where evaluating every split on all rows is faster than a per-row split lookup.
_LEVELS_BY_SPLIT = 5
# Features are aggregated in pairs as long as their joint histogram across all nodes fits in the CPU cache.
_MAX_PAIRED_CELLS = 2**15

# Indices are always in range, and skipping the bounds check halves the run time.
_take_clipped = partial(np.take, mode="clip")


def _init_tree(depth: int) -> dict:
    num_nodes = 2 ** (depth + 1)
    feature = np.zeros(num_nodes, np.intp)
    cut = np.full(num_nodes, _LEAF, np.uint8)
    return {
        "feature": feature,
        "cut": cut,
        "gain": np.zeros(num_nodes),
        "sums": np.zeros((2, num_nodes)),
    }


def _get_splits_above(tree: dict, level: int) -> tuple[np.ndarray, np.ndarray]:
    return tree["feature"][: 2**level], tree["cut"][: 2**level]


def _route_rows_by_split(
    block: np.ndarray, splits: tuple, levels: int, node: int = 1
) -> np.ndarray | int:
    """Return the node each row reaches ``levels`` levels below ``node``, as a uint8."""
    if not levels:
        return node
    feature, cut = splits
    left, right = (
        _route_rows_by_split(block, splits, levels - 1, child)
        for child in (2 * node, 2 * node + 1)
    )
    return left + (block[feature[node]] > cut[node]).view(np.uint8) * (right - left)


def _route_rows(
    block: np.ndarray, splits: tuple, rows: np.ndarray | None = None
) -> np.ndarray:
    """Route ``rows`` (default: all) through the splits and return their zero-based node offsets in the next level."""
    (feature, cut), num_rows = splits, block.shape[1]
    levels = len(cut).bit_length() - 1
    node = (
        _route_rows_by_split(block, splits, min(levels, _LEVELS_BY_SPLIT))
        if levels
        else np.ones(num_rows, np.uint8)
    )
    if rows is not None or levels > _LEVELS_BY_SPLIT:
        rows = np.arange(num_rows) if rows is None else rows
        node = _take_clipped(node, rows).astype(np.intp)
    for _ in range(levels - _LEVELS_BY_SPLIT):
        indices = _take_clipped(feature * num_rows, node)
        indices += rows
        goes_right = _take_clipped(block, indices) > _take_clipped(cut, node)
        node += node
        node += goes_right
    return node - len(cut)


def _find_best_splits(histogram: np.ndarray, candidates: np.ndarray) -> tuple:
    """Return each node's best split by variance reduction: its feature, cut, gain and child sums.

    Binary Gini impurity is twice the label variance, so both criteria select the same split.
    """
    left = histogram.cumsum(-1, float)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / (left[0] + right[0])) ** 2
        )
    gain[(left[0] == 0) | (right[0] == 0)] = 0
    node = np.arange(len(gain))
    best_candidate, cut = np.divmod(
        gain.reshape(len(gain), -1).argmax(1), gain.shape[-1]
    )
    child_sums = np.stack(
        [side[:, node, best_candidate, cut] for side in (left, right)], -1
    )
    return (
        candidates[node, best_candidate],
        cut,
        gain[node, best_candidate, cut],
        child_sums,
    )


def _add_level(
    tree: dict,
    feature: np.ndarray,
    cut: np.ndarray,
    gain: np.ndarray,
    child_sums: np.ndarray,
) -> None:
    level_start = len(gain)
    nodes = np.arange(level_start, 2 * level_start)
    is_split = (gain > _MIN_GAIN) & ((nodes == 1) | (tree["cut"][nodes // 2] != _LEAF))
    for name, values in (("feature", feature), ("cut", cut), ("gain", gain)):
        tree[name][nodes[is_split]] = values[is_split]
    tree["sums"][:, 2 * level_start : 4 * level_start] = child_sums.reshape(2, -1)
    tree["sums"][:, 1] = tree["sums"][:, 2:4].sum(1)


def _build_poisson_lookup() -> np.ndarray:
    """Build a lookup table that maps a 16-bit random value to a Poisson(1) bootstrap weight."""
    cdf = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def grow_forest(
    blocks: RDD,
    features: int,
    bins: int,
    trees: int,
    depth: int,
    offered: int,
    seed: int,
) -> list[dict]:
    """Train a random forest on bootstrap samples, considering ``offered`` random features at each node.

    Samples are regenerated from their seeds on each pass, so no per-row state is stored for any tree.
    """
    seed %= 2**64

    def sample_features(tree_no: int, num_nodes: int) -> np.ndarray:
        return (
            np.random.default_rng([seed, 0, tree_no, num_nodes])
            .random((num_nodes, features))
            .argsort(1)[:, :offered]
        )

    def build_histograms(
        splits_by_tree: dict, partition: Iterable[tuple]
    ) -> Iterator[tuple]:
        partition_blocks = list(partition)
        poisson_lookup = _build_poisson_lookup()
        in_bag_threshold = int(np.count_nonzero(poisson_lookup == 0))
        for tree_no, splits in splits_by_tree.items():
            num_nodes = len(splits[0])
            counts = np.zeros((offered, num_nodes * 2 * bins))
            candidates = sample_features(tree_no, num_nodes).T
            for key, block in partition_blocks:
                num_rows = block.shape[1]
                draws = (
                    np.random.PCG64([seed, 1, tree_no, *key])
                    .random_raw(num_rows // 4 + 1)
                    .view(np.uint16)[:num_rows]
                )
                rows = np.flatnonzero(draws >= in_bag_threshold)
                weights = _take_clipped(
                    poisson_lookup, _take_clipped(draws, rows)
                ).astype(float)
                node = _route_rows(block, splits, rows)
                bin_offsets = (2 * node + _take_clipped(block[-1], rows)) * bins
                for histogram, feature in zip(counts, candidates):
                    indices = _take_clipped(feature * num_rows, node)
                    indices += rows
                    histogram += np.bincount(
                        np.add(bin_offsets, _take_clipped(block, indices), indices),
                        weights,
                        len(histogram),
                    )
            yield tree_no, counts.astype(np.uint32).reshape(offered, num_nodes, 2, bins)

    def select_splits(tree_histogram: tuple) -> tuple:
        tree_no, counts = tree_histogram
        background, signal = counts.transpose(2, 1, 0, 3).astype(float)
        return tree_no, _find_best_splits(
            np.array([background + signal, signal]),
            sample_features(tree_no, len(signal)),
        )

    forest = [_init_tree(depth) for _ in range(trees)]
    for level in range(depth):
        batch_size = max(1, COUNTS_PER_PASS // (2**level * offered * 2 * bins))
        for start in range(0, trees, batch_size):
            splits = {
                tree_no: _get_splits_above(forest[tree_no], level)
                for tree_no in range(trees)[start : start + batch_size]
            }
            counts = blocks.mapPartitions(partial(build_histograms, splits))
            best_splits_rdd = counts.reduceByKey(
                partial(np.add, dtype=np.int64), blocks.getNumPartitions()
            ).map(select_splits)
            for tree_no, best_splits in best_splits_rdd.collect():
                _add_level(forest[tree_no], *best_splits)
            best_splits_rdd.cleanShuffleDependencies()
    return forest


def _compute_residuals(labels: np.ndarray, margin: np.ndarray | None) -> np.ndarray:
    """Return the next tree's targets: -1/+1 labels for the first tree, then the negative logistic loss gradient."""
    sign = 2 * labels.view(np.int8) - 1
    with np.errstate(over="ignore"):
        return (
            sign.astype(float)
            if margin is None
            else 4 * sign / (1 + np.exp(2 * sign * margin))
        )


def _build_residual_histograms(
    asked: dict, shape: tuple, states: Iterable[tuple]
) -> Iterator[np.ndarray]:
    """Build a partition's histograms. ``asked`` maps each fit to its splits and a mask of one node per sibling pair."""
    num_nodes, features, bins = shape
    use_pairs = num_nodes * bins**2 <= _MAX_PAIRED_CELLS
    num_pairs = (features + 1) // 2
    num_columns, cells_per_node = (
        (num_pairs, bins**2) if use_pairs else (features, bins)
    )
    # Store row counts in the real part and residual sums in the imaginary part to update both in one access.
    sums = np.zeros((len(asked), num_columns, num_nodes * cells_per_node), complex)
    for block, margins, _ in states:
        bin_codes = (
            block[:num_pairs].astype(np.uint16) * bins + block[-1 - num_pairs : -1]
            if use_pairs
            else block[:-1]
        )
        for fit_sums, (fit, (splits, node_mask)) in zip(sums, asked.items()):
            labels = block[-1]
            margin = margins.get(fit)
            indices_by_column = (column.astype(np.intp) for column in bin_codes)
            if not node_mask.all():
                node = _route_rows(block, splits)
                rows = np.flatnonzero(_take_clipped(node_mask, node))
                labels = _take_clipped(labels, rows)
                margin = None if margin is None else _take_clipped(margin, rows)
                bin_offsets = (_take_clipped(node, rows) >> 1).astype(
                    np.intp
                ) * cells_per_node
                indices_by_column = (
                    bin_offsets + _take_clipped(column, rows) for column in bin_codes
                )
            increments = np.ones(len(labels), complex)
            increments.imag = _compute_residuals(labels, margin)
            for column_sums, indices in zip(fit_sums, indices_by_column):
                np.add.at(column_sums, indices, increments)
    if use_pairs:
        joint = sums.reshape(len(asked), num_pairs, num_nodes, bins, bins)
        sums = np.concatenate(
            [joint[:, : features - num_pairs].sum(-1), joint.sum(-2)], 1
        )
    by_node = sums.reshape(len(asked), features, num_nodes, bins).swapaxes(1, 2)
    yield np.stack([by_node.real, by_node.imag], 1)


def _select_smaller_siblings(tree: dict, level: int) -> np.ndarray:
    row_counts = tree["sums"][0, 2**level : 2 ** (level + 1)]
    return (
        (row_counts.reshape(-1, 2).argmin(1)[:, None] == (0, 1)).ravel()
        if level
        else np.ones(1, bool)
    )


def _fit_residual_trees(
    states: RDD, features: int, bins: int, depths: dict[int, int]
) -> dict[int, dict]:
    """Train a regression tree on each fit's residuals, using histogram subtraction for the larger sibling."""
    trees = {fit: _init_tree(depth) for fit, depth in depths.items()}
    parent_histograms = {}
    reduce_depth = max(
        1, math.ceil(math.log(states.getNumPartitions(), _HISTOGRAMS_PER_MERGE))
    )
    for level in range(max(depths.values())):
        active_trees = {fit: tree for fit, tree in trees.items() if level < depths[fit]}
        requests = {
            fit: (_get_splits_above(tree, level), _select_smaller_siblings(tree, level))
            for fit, tree in active_trees.items()
        }
        build_histograms = partial(
            _build_residual_histograms,
            requests,
            (max(1, 2**level // 2), features, bins),
        )
        for (fit, (_, node_mask)), node_sums in zip(
            requests.items(),
            states.mapPartitions(build_histograms).treeReduce(add, reduce_depth),
        ):
            histogram = np.zeros((2, len(node_mask), features, bins))
            histogram[:, node_mask] = node_sums
            if level:
                histogram[:, ~node_mask] = parent_histograms[fit] - node_sums
                histogram[1][histogram[0] == 0] = 0
            _add_level(
                trees[fit],
                *_find_best_splits(
                    histogram, np.tile(np.arange(features), (len(node_mask), 1))
                ),
            )
            parent_histograms[fit] = histogram
    return trees


def _compute_leaf_updates(tree: dict) -> np.ndarray:
    """Return the margin update for each node in the tree's deepest level."""
    output = tree["sums"][1] / np.maximum(tree["sums"][0], 1)
    last_level_start = len(tree["cut"]) // 2
    for node in range(1, last_level_start):
        if tree["cut"][node] == _LEAF:
            output[2 * node] = output[node]
    return tree["weight"] * output[last_level_start:]


def _update_margins(added: dict, state: tuple) -> tuple:
    """Apply each fit's new tree to a block's margins and append its sum of squared residuals per deepest-level node."""
    block, previous_margins, squared_sums = state
    margins = {}
    for fit, (splits, leaf_updates) in added.items():
        leaf = _route_rows(block, splits).astype(np.intp)
        margin = previous_margins.get(fit)
        squared_sums = np.append(
            squared_sums,
            np.bincount(
                leaf, _compute_residuals(block[-1], margin) ** 2, len(leaf_updates)
            ),
        )
        margins[fit] = (
            _take_clipped(leaf_updates, leaf)
            if margin is None
            else margin + _take_clipped(leaf_updates, leaf)
        )
    return block, margins, squared_sums


def grow_boosted(
    spark: SparkSession,
    blocks: RDD,
    features: int,
    bins: int,
    fits: Sequence[tuple[int, int, float]],
    interval: int,
) -> list[list[dict]]:
    """Train gradient-boosted trees with logistic loss for each (depth, tree count, step size) in ``fits``.

    Each tree also stores its ``weight`` and per-node sums of squared targets (``squares``). All fits share every pass.
    Each fit has its own margins, which are cached with their blocks and checkpointed every ``interval`` trees.
    """
    ensure_checkpoint_dir(spark)
    depths, tree_counts, step_sizes = zip(*fits)
    states = blocks.map(lambda keyed_block: (keyed_block[1], {}, np.zeros(0)))
    fitted_trees = []
    cached_rdds = []
    checkpoint_paths = []
    try:
        for iteration in range(max(tree_counts)):
            if iteration:
                cached_rdds.append(states.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if interval > 0 and iteration % interval == 0:
                    states.checkpoint()
            active_depths, updates = {
                fit: depth
                for fit, depth in enumerate(depths)
                if iteration < tree_counts[fit]
            }, {}
            for fit, tree in _fit_residual_trees(
                states, features, bins, active_depths
            ).items():
                tree["weight"] = step_sizes[fit] if iteration else 1.0
                updates[fit] = _get_splits_above(
                    tree, depths[fit]
                ), _compute_leaf_updates(tree)
                fitted_trees.append((fit, tree))
            if states.isCheckpointed():
                checkpoint_paths.append(states.getCheckpointFile())
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if len(checkpoint_paths) > 1:
                files.delete_scratch_folder(spark, checkpoint_paths.pop(0))
            states = states.map(partial(_update_margins, updates))
        squared_sums = states.map(lambda state: state[2]).treeReduce(add)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        for path in checkpoint_paths:
            files.delete_scratch_folder(spark, path)
    for fit, tree in fitted_trees:
        leaf_squared_sums, squared_sums = np.split(squared_sums, [2 ** depths[fit]])
        by_level = (
            leaf_squared_sums.reshape(2**level, -1).sum(1)
            for level in range(depths[fit] + 1)
        )
        tree["squares"] = np.concatenate([[0], *by_level])
    return [
        [tree for tree_fit, tree in fitted_trees if tree_fit == fit]
        for fit in range(len(fits))
    ]
