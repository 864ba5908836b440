"""Score rows with random forest and boosted models from a tree node table, without a join or shuffle.

Generated ``CASE`` expressions do not scale to thousands of nodes, so trees are sent to tasks as arrays
and traversed level by level for each Arrow batch. For small trees it is faster to evaluate every split on
all rows, which avoids per-row lookups.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    floor,
    get,
    posexplode_outer,
    when,
)

from signalsift.cluster import checkpoint
from signalsift.functions.literals import typed_literal
from signalsift.functions.scores import model_outputs
from signalsift.functions.validity import all_finite
from signalsift.schema import FEATURES
from signalsift.sources.saved_models import iter_model_batches

# Maximum nodes sent to each task per pass (80 MB of arrays). Remaining trees are scored in additional passes.
NODES_PER_PASS = 2_000_000
# A tree is considered small if its node indices fit in one byte.
SMALL_TREE_NODES = 256
# Trees share many splits, so each batch caches up to this many split results, each costing one byte per row.
_MAX_CACHED_SPLITS = 2_048

_TREE_KEYS = ("model_name", "tree_no")
_STAGES_SCHEMA = (
    "array<struct<model_name string, kind string, trees int, wanted boolean>>"
)


def _tree_to_arrays(nodes: pd.DataFrame) -> dict:
    """Convert a tree to node-indexed arrays. Leaves point to themselves, so rows that reach one early stay there."""
    node_ids = pd.Index(nodes["node_no"])
    feature = nodes["feature_no"].to_numpy(np.intp)
    children = np.column_stack(
        [node_ids.get_indexer(nodes[side]) for side in ("left_no", "right_no")]
    )
    is_leaf, root = feature < 0, node_ids.get_loc(0)
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
    depth = 0
    level = np.array([root])
    internal_nodes = []
    while (level := level[~is_leaf[level]]).size:
        internal_nodes.extend(level.tolist())
        depth, level = depth + 1, children[level].ravel()
    threshold = nodes["threshold"].to_numpy()
    bottom_up_splits = (
        (i, int(feature[i]), float(threshold[i]), *children[i].tolist())
        for i in reversed(internal_nodes)
    )
    weight = nodes["tree_weight"].iat[0] if nodes["kind"].iat[0] == "gbt" else 1.0
    return {
        "root": root,
        "depth": depth,
        "feature": np.maximum(feature, 0),
        "threshold": threshold,
        "children": children.ravel(),
        "splits": list(bottom_up_splits) if len(nodes) <= SMALL_TREE_NODES else [],
        "output": weight * nodes["leaf_value"].to_numpy(),
    }


def _make_tree_accumulator(trees: list[dict]) -> Callable[..., Column]:
    """Build a UDF that takes a row's running sums and features and adds the tree outputs to the last sum.

    The first tree of a model appends a new sum of 0; the first tree of a later stage appends a copy of the last sum.
    If a tree has a ``column``, it has already been traversed and that column holds each row's leaf value.
    """

    # The UDF references nothing else in this package, so executors only need NumPy and Arrow.
    @arrow_udf("array<double>")
    def add_trees(previous_sums: pa.Array, *columns: pa.Array) -> pa.Array:
        values = np.array([column.to_numpy() for column in columns], float)
        num_rows = len(previous_sums)
        row_indices = np.arange(num_rows)
        sums = list(previous_sums.flatten().to_numpy().reshape(num_rows, -1).T)
        # Indices are always in range, and skipping the bounds check halves the run time.
        take_clipped = partial(np.take, mode="clip")

        @lru_cache(_MAX_CACHED_SPLITS)
        def exceeds_threshold(feature: int, threshold: float) -> np.ndarray:
            return (values[feature] > threshold).view(np.uint8)

        def find_leaves_by_split(tree: dict) -> np.ndarray:
            subtree_leaves = {}
            for node, feature, threshold, left, right in tree["splits"]:
                left_leaves = subtree_leaves.get(left, left)
                right_leaves = subtree_leaves.get(right, right)
                # Branchless equivalent of np.where.
                subtree_leaves[node] = left_leaves ^ (
                    exceeds_threshold(feature, threshold) * (left_leaves ^ right_leaves)
                )
            return subtree_leaves[tree["root"]]

        def find_leaves_by_level(tree: dict) -> np.ndarray:
            node = np.full(num_rows, tree["root"])
            column_offsets = tree["feature"] * num_rows
            for _ in range(tree["depth"]):
                goes_right = take_clipped(
                    values, row_indices + take_clipped(column_offsets, node)
                ) > take_clipped(tree["threshold"], node)
                node = take_clipped(tree["children"], 2 * node + goes_right)
            return node

        for tree in trees:
            node = (
                find_leaves_by_split(tree)
                if tree["splits"]
                else find_leaves_by_level(tree)
            )
            if tree["opens_stage"]:
                sums.append(0.0 if tree["opens_model"] else sums[-1])
            output = take_clipped(tree["output"], node)
            sums[-1] = sums[-1] + (
                output if tree["column"] is None else output * values[tree["column"]]
            )
        return pa.ListArray.from_arrays(
            np.arange(num_rows + 1) * len(sums), np.array(sums, float).T.ravel()
        )

    return add_trees


def _make_tree_traverser(nodes: pd.DataFrame) -> Callable[..., Column]:
    """Build a UDF that takes a row's ``node_no, leaf_value`` and features and traverses as far as ``nodes`` allows."""
    sorted_nodes = nodes.sort_values("node_no")
    node_ids, feature, threshold, left, right, leaf_value = (
        sorted_nodes[name].to_numpy()
        for name in (
            "node_no",
            "feature_no",
            "threshold",
            "left_no",
            "right_no",
            "leaf_value",
        )
    )

    @arrow_udf("node_no int, leaf_value double")
    def traverse(state: pa.Array, *columns: pa.Array) -> pa.Array:
        values = np.column_stack([column.to_numpy() for column in columns])
        node, output = (
            field.to_numpy(zero_copy_only=False, writable=True)
            for field in state.flatten()
        )
        active_rows = np.flatnonzero(np.isnan(output))
        while active_rows.size:
            idx = np.minimum(
                np.searchsorted(node_ids, node[active_rows]), len(node_ids) - 1
            )
            in_batch = node_ids[idx] == node[active_rows]
            is_leaf = feature[idx] < 0
            output[active_rows[in_batch & is_leaf]] = leaf_value[
                idx[in_batch & is_leaf]
            ]
            active_rows = active_rows[in_batch & ~is_leaf]
            idx = idx[in_batch & ~is_leaf]
            node[active_rows] = np.where(
                values[active_rows, feature[idx]] > threshold[idx],
                right[idx],
                left[idx],
            )
        return pa.StructArray.from_arrays(
            [node, pa.array(output, from_pandas=True)], ["node_no", "leaf_value"]
        )

    return traverse


def _with_leaf_value(
    df: DataFrame,
    output_col: str,
    tree: DataFrame,
    features: Sequence[str],
    nodes_per_pass: int,
) -> DataFrame:
    """Add the leaf value from a tree too large for one task, tracking each row's node across batches of nodes.

    One iteration over the batches is enough if children are numbered after their parents, as in MLlib trees.
    """
    blocks = tree.withColumn("block", floor(col("node_no") / nodes_per_pass))
    df = df.withColumn(
        output_col, expr("struct(0 AS node_no, double(NULL) AS leaf_value)")
    )
    while not df.where(col(output_col)["leaf_value"].isNull()).isEmpty():
        for batch in iter_model_batches(blocks, ["block"], nodes_per_pass):
            df = checkpoint(
                df.withColumn(
                    output_col,
                    _make_tree_traverser(batch.to_pandas())(output_col, *features),
                )
            )
    return df.withColumn(output_col, col(output_col)["leaf_value"])


def _collapse_trees_to_leaves(nodes: DataFrame, condition: Column) -> DataFrame:
    """Replace each tree matching ``condition`` with a single leaf of value 1."""
    leaf = {"feature_no": -1, "leaf_value": 1.0}
    replacements = {
        name: when(condition, value).otherwise(col(name))
        for name, value in leaf.items()
    }
    return nodes.where(~condition | (col("node_no") == 0)).withColumns(replacements)


def with_tree_sums(
    df: DataFrame,
    nodes: DataFrame,
    keep_cols: Sequence[str],
    trees_per_stage: int | None = None,
    features: Sequence[str] = FEATURES,
    nodes_per_pass: int = NODES_PER_PASS,
) -> tuple[DataFrame, list[dict]]:
    """Return ``keep_cols``, features and raw scores (``sums``) for rows with finite features, plus stage metadata.

    Each sum's metadata has ``model_name, kind, trees`` and ``wanted``, which is false for an incomplete final stage.
    """
    empty_sums = array().cast("array<double>").alias("sums")
    sums_df = df.where(all_finite(features)).select(
        *dict.fromkeys([*keep_cols, *features]), empty_sums
    )
    stages = []
    input_cols, leaf_col_indices = list(features), {}
    for name, tree_no, _ in (
        nodes.groupBy(*_TREE_KEYS)
        .count()
        .where(col("count") > nodes_per_pass)
        .collect()
    ):
        is_current_tree = (col("model_name") == name) & (col("tree_no") == tree_no)
        leaf_col_indices[name, tree_no] = len(input_cols)
        input_cols.append(f"leaf_value_{len(leaf_col_indices)}")
        sums_df = _with_leaf_value(
            sums_df,
            input_cols[-1],
            nodes.where(is_current_tree),
            features,
            nodes_per_pass,
        )
        nodes = _collapse_trees_to_leaves(nodes, is_current_tree)

    for pass_no, batch in enumerate(
        iter_model_batches(nodes, _TREE_KEYS, nodes_per_pass)
    ):
        trees = []
        for (name, kind, tree_no), tree in batch.to_pandas().groupby(
            ["model_name", "kind", "tree_no"]
        ):
            starts_stage = tree_no == 0 or (
                trees_per_stage is not None and tree_no % trees_per_stage == 0
            )
            if starts_stage:
                stages.append({"model_name": name, "kind": kind})
            num_trees = int(tree_no) + 1
            stages[-1].update(
                trees=num_trees,
                wanted=trees_per_stage is None or num_trees % trees_per_stage == 0,
            )
            metadata = {
                "opens_model": tree_no == 0,
                "opens_stage": starts_stage,
                "column": leaf_col_indices.get((name, tree_no)),
            }
            trees.append({**metadata, **_tree_to_arrays(tree)})
        # Checkpoint between passes; otherwise a single task would receive the trees from every pass.
        sums_df = (checkpoint(sums_df) if pass_no else sums_df).withColumn(
            "sums", _make_tree_accumulator(trees)("sums", *input_cols)
        )
    return sums_df, stages


def score_trees(
    df: DataFrame,
    nodes: DataFrame,
    keep_cols: Sequence[str],
    trees_per_stage: int | None = None,
    features: Sequence[str] = FEATURES,
    nodes_per_pass: int = NODES_PER_PASS,
) -> DataFrame:
    """Score every row whose features are all finite with each model.

    Returns ``model_name, trees``, ``keep_cols`` and ``raw_score, probability, prediction``, where ``trees`` is
    the number of trees used. If ``trees_per_stage`` is set, rows are scored at each multiple of it instead.
    Outputs are summed in tree order, so rows that reach the same leaves get identical scores.
    """
    sums_df, stages = with_tree_sums(
        df, nodes, keep_cols, trees_per_stage, features, nodes_per_pass
    )
    outputs = model_outputs(col("stage.kind"), col("raw_score"), col("stage.trees"))
    return (
        sums_df.select(
            *keep_cols, posexplode_outer("sums").alias("stage_no", "raw_score")
        )
        .withColumn("stage", get(typed_literal(stages, _STAGES_SCHEMA), "stage_no"))
        .where("stage.wanted")
        .select("stage.model_name", "stage.trees", *keep_cols, *outputs)
    )
