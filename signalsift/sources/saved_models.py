"""Persist fitted models as MLlib directories or as engine-independent tables.

A *linear model table* has one row per model: ``model_name, kind, intercept, coefficients, feature_std``.
A *tree node table* has one row per node: ``model_name, kind, tree_no, tree_weight, node_no, feature_no,
threshold, left_no, right_no, leaf_value``. Leaf nodes use -1 for the feature and child indices.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LinearSVCModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import ElementwiseProduct, StandardScalerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, struct, try_divide, when

from signalsift.functions.literals import typed_literal
from signalsift.sources import files

LINEAR_KINDS = {LogisticRegressionModel: "logreg", LinearSVCModel: "linear_svm"}
TREE_KINDS = {
    RandomForestClassificationModel: "random_forest",
    GBTClassificationModel: "gbt",
}
LINEAR_MODEL_SCHEMA = "model_name string, kind string, intercept double, coefficients array<double>, feature_std array<double>"
TREE_NODE_SCHEMA = (
    "model_name string, kind string, tree_no int, tree_weight double, node_no int, feature_no int, "
    "threshold double, left_no int, right_no int, leaf_value double"
)

_TRAINED_ON_MARKER = "_TRAINED_ON"


def save_model(
    spark: SparkSession, model: PipelineModel, path: str, training_data_id: str = ""
) -> None:
    """Save a model with its feature order and scaler, overwriting any existing model.

    ``training_data_id`` identifies the training data. It is written last, so it also acts as a commit marker.
    """
    model.write().overwrite().save(path)
    files.write_text(spark, f"{path}/{_TRAINED_ON_MARKER}", training_data_id)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline model that scores raw feature columns."""
    files.require_path(spark, path)
    return PipelineModel.load(path)


def is_saved(spark: SparkSession, path: str, training_data_id: str) -> bool:
    """Return whether ``path`` contains a fully saved model fitted on the given training data."""
    return files.read_text(spark, f"{path}/{_TRAINED_ON_MARKER}") == training_data_id


def load_or_fit(
    spark: SparkSession,
    path: str,
    training_data_id: str,
    fit: Callable[[], PipelineModel],
) -> PipelineModel:
    """Load the model at ``path`` if its commit marker matches ``training_data_id``; otherwise fit and save one."""
    if is_saved(spark, path, training_data_id):
        return load_model(spark, path)
    model = fit()
    save_model(spark, model, path, training_data_id)
    return model


def _get_scaler_std(scaler: ElementwiseProduct | StandardScalerModel) -> list[float]:
    if isinstance(scaler, ElementwiseProduct):
        return [
            1 / factor if factor else 0.0
            for factor in scaler.getScalingVec().toArray().tolist()
        ]
    if scaler.getWithMean() or not scaler.getWithStd():
        raise ValueError(
            "a linear model table holds only scalers that divide without centring"
        )
    return scaler.std.toArray().tolist()


def linear_model_to_row(model: PipelineModel) -> dict:
    """Convert a fitted pipeline to a linear model table row without ``model_name``, inverting any PCA rotation."""
    _, scaler, *pca_stages, classifier = model.stages
    weights = classifier.coefficients.toArray()
    for pca in reversed(pca_stages):
        weights = pca.pc.toArray() @ weights
    return {
        "kind": LINEAR_KINDS[type(classifier)],
        "intercept": classifier.intercept,
        "coefficients": weights.tolist(),
        "feature_std": _get_scaler_std(scaler),
    }


def build_tree_node_table(
    spark: SparkSession, model_name: str, model: PipelineModel, model_path: str
) -> DataFrame:
    """Build a tree node table from the Parquet files of a saved tree ensemble."""
    ensemble = model.stages[-1]
    kind = TREE_KINDS[type(ensemble)]
    (stage_path,) = files.glob_paths(spark, f"{model_path}/stages/*_{ensemble.uid}")
    nodes = spark.read.parquet(f"{stage_path}/data").select("treeID", "nodeData.*")
    is_leaf = col("leftChild") < 0
    class_weights = col("impurityStats")
    signal_probability = try_divide(
        class_weights[1], class_weights[0] + class_weights[1]
    )
    leaf_value = col("prediction") if kind == "gbt" else signal_probability
    return nodes.select(
        lit(model_name).alias("model_name"),
        lit(kind).alias("kind"),
        col("treeID").alias("tree_no"),
        typed_literal(ensemble.treeWeights, "array<double>")[col("treeID")].alias(
            "tree_weight"
        ),
        col("id").alias("node_no"),
        col("split.featureIndex").alias("feature_no"),
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
            "threshold"
        ),
        col("leftChild").alias("left_no"),
        col("rightChild").alias("right_no"),
        coalesce(when(is_leaf, leaf_value), lit(0.0)).alias("leaf_value"),
    )


def iter_model_batches(
    models: DataFrame, group_cols: Sequence[str], max_rows: int
) -> Iterator[pa.Table]:
    """Yield a model table as one or more Arrow batches small enough to send to every task.

    Batches are ordered by ``group_cols``. A group is never split across batches, so no single group
    should exceed ``max_rows``.
    """
    if models.count() <= max_rows:
        yield models.toArrow()
        return

    def collect_key_range(first_key: Sequence, last_key: Sequence) -> pa.Table:
        bounds = (
            struct(*(lit(value).alias(name) for name, value in zip(group_cols, key)))
            for key in (first_key, last_key)
        )
        return models.filter(struct(*group_cols).between(*bounds)).toArrow()

    batch_keys, batch_size = [], 0
    for *key, group_size in (
        models.groupBy(*group_cols).count().orderBy(*group_cols).toLocalIterator()
    ):
        if batch_keys and batch_size + group_size > max_rows:
            yield collect_key_range(batch_keys[0], batch_keys[-1])
            batch_keys, batch_size = [], 0
        batch_keys.append(key)
        batch_size += group_size
    yield collect_key_range(batch_keys[0], batch_keys[-1])
