"""Grown trees as ordinary MLlib models, by way of MLlib's saved form. See ``tree_growing`` for what a tree holds."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from signalsift.cluster import new_scratch_path
from signalsift.sources import files

_NODE_DATA_EXPR = """struct(
    int(id) AS id, prediction, impurity, impurityStats, bigint(size) AS rawCount, if(inner, gain, -1d) AS gain,
    int(if(inner, left_id, -1)) AS leftChild, int(if(inner, left_id + 1, -1)) AS rightChild,
    struct(
        int(if(inner, feature, -1)) AS featureIndex,
        if(inner, array(threshold), array()) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def _build_node_table(
    tree_no: int, tree: dict, edges: Sequence[np.ndarray], boosted: bool
) -> pa.Table:
    """A tree's nodes, numbered without gaps. As in MLlib, two sibling leaves that predict alike become one."""
    size, total = tree["sums"]
    mean = total / np.maximum(size, 1)
    if boosted:
        prediction = mean
        gain = tree["gain"]
        stats = [size, total, tree["squares"]]
        impurity = tree["squares"] / np.maximum(size, 1) - mean**2
    else:
        prediction = (mean > 0.5).astype(float)
        gain = 2 * tree["gain"]
        stats = [size - total, total]
        impurity = 2 * mean * (1 - mean)
    inner = gain > 0
    for node in reversed(np.flatnonzero(inner).tolist()):
        left, right = 2 * node, 2 * node + 1
        inner[node] = (
            inner[left] or inner[right] or prediction[left] != prediction[right]
        )
    kept = np.concatenate([[1], np.flatnonzero(inner[np.arange(len(inner)) // 2])])
    splits = zip(inner[kept], tree["feature"][kept], tree["cut"][kept])
    plain = {
        "prediction": prediction,
        "impurity": impurity,
        "size": size,
        "gain": gain,
        "inner": inner,
    }
    return pa.table(
        {
            "tree_no": np.full(len(kept), tree_no),
            "id": np.arange(len(kept)),
            **{name: values[kept] for name, values in plain.items()},
            "impurityStats": np.column_stack(stats)[kept].tolist(),
            "left_id": np.searchsorted(kept, 2 * kept),
            "feature": tree["feature"][kept],
            "threshold": [
                edges[feature][cut] if is_inner else 0.0
                for is_inner, feature, cut in splits
            ],
        }
    )


def build_mllib_model(
    spark: SparkSession,
    classifier: GBTClassifier | RandomForestClassifier,
    trees: Sequence[dict],
    edges: Sequence[np.ndarray],
) -> GBTClassificationModel | RandomForestClassificationModel:
    """The trees as a model with the classifier's settings, which scores, saves and loads as any other."""
    boosted = isinstance(classifier, GBTClassifier)
    model = GBTClassificationModel if boosted else RandomForestClassificationModel
    member = (
        "regression.DecisionTreeRegressionModel"
        if boosted
        else "classification.DecisionTreeClassificationModel"
    )

    def metadata(kind: str, uid: str, settings: dict, **sizes: int) -> str:
        origin = {
            "class": f"org.apache.spark.ml.{kind}",
            "uid": uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {**origin, "paramMap": settings, "defaultParamMap": {}, **sizes}
        )

    settings = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    sizes = {"numFeatures": len(edges), "numClasses": 2, "numTrees": len(trees)}
    members = {
        "treeID": pa.array(range(len(trees)), pa.int32()),
        "metadata": [
            metadata(member, f"{classifier.uid}_{number}", {})
            for number in range(len(trees))
        ],
        "weights": [float(tree.get("weight", 1)) for tree in trees],
    }
    nodes = pa.concat_tables(
        _build_node_table(number, tree, edges, boosted)
        for number, tree in enumerate(trees)
    )
    node_data = spark.createDataFrame(nodes.combine_chunks()).selectExpr(
        "int(tree_no) AS treeID", _NODE_DATA_EXPR
    )
    folder = new_scratch_path(spark, "grown")
    try:
        described = metadata(
            f"classification.{model.__name__}", classifier.uid, settings, **sizes
        )
        files.write_text(spark, f"{folder}/metadata/part-00000", described)
        spark.createDataFrame(pa.table(members)).coalesce(1).write.parquet(
            f"{folder}/treesMetadata"
        )
        node_data.write.parquet(f"{folder}/data")
        return model.load(folder)
    finally:
        files.delete_scratch_folder(spark, folder)
