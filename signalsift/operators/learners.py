"""Classifier training with the jobs' default hyperparameters, and scoring with fitted models.

Training data must be validated (see ``build_training_table``) and should be cached (see ``cache_holdout``).
"""

import math
import sys
import zlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, greatest, least, lit

from signalsift.cluster import (
    checkpoint,
    core_count,
    new_scratch_path,
    ensure_checkpoint_dir,
)
from signalsift.functions.scores import model_outputs
from signalsift.operators import tree_growing
from signalsift.operators.binned_rows import (
    ROWS_PER_BLOCK,
    binned_blocks,
    split_thresholds,
)
from signalsift.operators.columns import with_positive_score, select_prediction_columns
from signalsift.operators.features import build_pipeline, fit_pca, fit_scaler
from signalsift.operators.tree_scoring import with_tree_sums
from signalsift.schema import FEATURES, LABEL, SEED
from signalsift.sources import files
from signalsift.sources.grown_models import build_mllib_model
from signalsift.sources.saved_models import build_tree_node_table

Learner = Callable[[DataFrame, Sequence[str]], PipelineModel]

LOGREG_L2 = 0.01
SVM_L2 = 0.1
TREE_BINS = 32
_MIN_VARIANCE = 1e-9

# MLlib's tree learners cache hundreds of bytes per row and read them at every level. At or above this row count, trees
# are trained on packed rows instead, at one byte per feature.
PACKED_FROM_ROWS = 200_000
# A boosting pass handles one tree per fit, so below this value of rows * fits, task startup would dominate run time.
MIN_BOOSTED_ROWS_PER_TASK = 1_000_000

# MLlib caches a bootstrap count and recent node IDs, about 16 bytes per row and tree. Above this many counts per core,
# a forest is trained as subforests. Very small subforests would save little, as each also caches the binned rows.
BOOTSTRAP_COUNTS_PER_CORE = 20_000_000
MIN_TREES_PER_SUBFOREST = 20

# Declaring both classes avoids an MLlib scan, and keeps score vectors at length 2 if the data has only one class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _fit(
    classifier: Estimator,
    train: DataFrame,
    features: Sequence[str],
    scaler: Transformer | None = None,
) -> PipelineModel:
    # Tree learners truncate their lineage only if the session has a checkpoint directory.
    ensure_checkpoint_dir(train.sparkSession)
    return build_pipeline(classifier, features, scaler).fit(
        train.withMetadata(LABEL, _BINARY_LABEL_METADATA)
    )


def fit_logreg(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    max_iter: int = 30,
    reg: float = LOGREG_L2,
    elastic_net: float = 0.0,
    ddof: int = 1,
    rotate: bool = False,
) -> PipelineModel:
    """Fit logistic regression on scaled features, regularizing the weights but not the intercept.

    ``rotate`` applies a PCA rotation first, at the cost of two extra passes. Rotation preserves the weight norm
    and therefore the optimum under an L2 penalty, but the solver converges much faster on uncorrelated features.
    """
    if rotate and elastic_net:
        raise ValueError("a rotation would change the optimum under an L1 penalty")
    classifier = LogisticRegression(
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=elastic_net,
        standardization=False,
    )
    scaler = fit_scaler(train, features, ddof)
    rotation = (
        fit_pca(train, features, scaler, max(reg, _MIN_VARIANCE)) if rotate else None
    )
    # Clear the label metadata: with two classes declared and only one present, MLlib would treat it as class 1.
    return build_pipeline(classifier, features, scaler, rotation).fit(
        train.withMetadata(LABEL, {})
    )


def fit_linear_svm(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    max_iter: int = 30,
    reg: float = SVM_L2,
) -> PipelineModel:
    """Fit a linear SVM (hinge loss) on scaled features. The model outputs margins but no probabilities."""
    classifier = LinearSVC(maxIter=max_iter, regParam=reg, standardization=False)
    return _fit(classifier, train, features, fit_scaler(train, features))


def should_pack_rows(rows: int, max_depth: int, bins: int = TREE_BINS) -> bool:
    """Return whether to train trees on packed rows, given the row count, tree depth and bin count."""
    return (
        0 < max_depth <= tree_growing.MAX_DEPTH
        and bins <= tree_growing.MAX_BINS
        and rows >= PACKED_FROM_ROWS
    )


def _fit_packed(
    classifiers: Sequence[Estimator],
    train: DataFrame,
    features: Sequence[str],
    rows: int,
    grow_trees: Callable[..., list[list[dict]]],
    min_task_rows: int = ROWS_PER_BLOCK,
    side_by_side: int = 1,
) -> list[PipelineModel]:
    """Fit one model per classifier on all packed rows with ``grow_trees``. Classifiers must share bins and seed."""
    edges = split_thresholds(
        train, features, rows, classifiers[0].getMaxBins(), classifiers[0].getSeed()
    )
    with binned_blocks(
        train, features, rows, edges, min_task_rows, side_by_side
    ) as blocks:
        ensembles = grow_trees(blocks, len(features), 1 + max(map(len, edges)))
    models = (
        build_mllib_model(train.sparkSession, *pair, edges)
        for pair in zip(classifiers, ensembles, strict=True)
    )
    return [
        PipelineModel(build_pipeline(model, features).getStages()) for model in models
    ]


def _merge_forests(
    spark: SparkSession, classifier: Estimator, parts: Sequence[PipelineModel]
) -> PipelineModel:
    """Merge subforests into one MLlib forest that has the classifier's params and can be saved and loaded normally."""
    *feature_stages, first = parts[0].stages
    jvm_package = spark._jvm.org.apache.spark.ml.classification
    trees = [
        tree for subforest in parts for tree in subforest.stages[-1]._java_obj.trees()
    ]
    jvm_trees = spark.sparkContext._gateway.new_array(
        jvm_package.DecisionTreeClassificationModel, len(trees)
    )
    for index, tree in enumerate(trees):
        jvm_trees[index] = tree
    forest = jvm_package.RandomForestClassificationModel(
        classifier.uid, jvm_trees, first.numFeatures, first.numClasses
    )
    return PipelineModel(
        [
            *feature_stages,
            RandomForestClassificationModel(forest).copy(classifier.extractParamMap()),
        ]
    )


def fit_random_forest(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    trees: int = 80,
    max_depth: int = 8,
    subset: str = "auto",
    seed: int = SEED,
) -> PipelineModel:
    """Fit a random forest with Gini impurity and bootstrapping. ``auto`` considers sqrt(n) of n features per node.

    Large datasets use packed rows. With very deep trees or a ``subset`` other than ``auto``, ``sqrt`` or ``all``,
    MLlib trains one subforest at a time instead, each on all rows and with its own seed.
    """
    spark = train.sparkSession
    row_count = train.count()
    max_trees_per_fit = (
        BOOTSTRAP_COUNTS_PER_CORE * core_count(spark) // max(row_count, 1)
    )
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy=subset,
        maxBins=TREE_BINS,
        seed=seed,
        # Cache node IDs when memory allows, so tasks need not traverse every tree at every level.
        cacheNodeIds=max_trees_per_fit >= min(trees, MIN_TREES_PER_SUBFOREST),
    )
    sqrt_size = math.ceil(math.sqrt(len(features)))
    subset_size = {
        "auto": sqrt_size if trees > 1 else len(features),
        "sqrt": sqrt_size,
        "all": len(features),
    }.get(subset)
    if subset_size and should_pack_rows(row_count, max_depth):
        grow_trees = partial(
            tree_growing.grow_forest,
            trees=trees,
            depth=max_depth,
            offered=subset_size,
            seed=seed,
        )
        return _fit_packed(
            [classifier], train, features, row_count, lambda *args: [grow_trees(*args)]
        )[0]
    num_subforests = math.ceil(trees / max(max_trees_per_fit, MIN_TREES_PER_SUBFOREST))
    if num_subforests <= 1:
        return _fit(classifier, train, features)

    def fit_subforest(index: int) -> PipelineModel:
        # MLlib adds the partition index to the seed, so consecutive seeds would reuse the same random sequences.
        estimator = (
            classifier.copy()
            .setNumTrees((trees + index) // num_subforests)
            .setSeed(zlib.crc32(f"{seed}:{index}".encode()))
        )
        return _fit(estimator, train, features)

    return _merge_forests(
        spark, classifier, [fit_subforest(index) for index in range(num_subforests)]
    )


def _build_gbt_classifier(
    max_depth: int, max_iter: int, step_size: float, bins: int, interval: int, seed: int
) -> GBTClassifier:
    return GBTClassifier(
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=bins,
        checkpointInterval=interval,
        seed=seed,
    )


def fit_gbt_batch(
    train: DataFrame,
    features: Sequence[str],
    rows: int,
    param_grid: Sequence[tuple[int, int, float]],
    *,
    bins: int = TREE_BINS,
    checkpoint_interval: int = 10,
    seed: int = SEED,
    side_by_side: int = 1,
) -> list[PipelineModel]:
    """Fit a GBT model per ``max_depth, max_iter, step_size``. The row count ``rows`` must pass ``should_pack_rows``.

    The data is binned and packed once, and all grid points share every pass, at 8 bytes per row and grid point.
    Each of the hundreds of passes has task startup overhead, so cores are split over ``side_by_side`` concurrent calls.
    """
    classifiers = [
        _build_gbt_classifier(*params, bins, checkpoint_interval, seed)
        for params in param_grid
    ]
    grow_trees = partial(
        tree_growing.grow_boosted,
        train.sparkSession,
        fits=param_grid,
        interval=checkpoint_interval,
    )
    min_task_rows = MIN_BOOSTED_ROWS_PER_TASK // len(param_grid)
    return _fit_packed(
        classifiers, train, features, rows, grow_trees, min_task_rows, side_by_side
    )


def fit_gbt(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    max_iter: int = 50,
    max_depth: int = 5,
    step_size: float = 0.1,
    bins: int = TREE_BINS,
    checkpoint_interval: int = 10,
    seed: int = SEED,
    keep_partitions: bool = False,
) -> PipelineModel:
    """Fit gradient-boosted trees with logistic loss, checkpointing periodically to the shared directory.

    Large datasets are packed into fewer partitions unless ``keep_partitions`` is set. Both paths produce the same
    trees, up to rounding.
    """
    params = (max_depth, max_iter, step_size)
    if keep_partitions or not should_pack_rows(
        row_count := train.count(), max_depth, bins
    ):
        return _fit(
            _build_gbt_classifier(*params, bins, checkpoint_interval, seed),
            train,
            features,
        )
    shared_kwargs = {
        "bins": bins,
        "checkpoint_interval": checkpoint_interval,
        "seed": seed,
    }
    return fit_gbt_batch(train, features, row_count, [params], **shared_kwargs)[0]


def truncate_gbt_model(
    spark: SparkSession, boosted: GBTClassificationModel, length: int
) -> GBTClassificationModel:
    """Return a GBT model containing only the first ``length`` trees."""
    trees = boosted._java_obj.trees()[:length]
    weights = boosted._java_obj.treeWeights()[:length]
    jvm_package = spark._jvm.org.apache.spark.ml.classification
    return GBTClassificationModel(
        jvm_package.GBTClassificationModel(boosted.uid, trees, weights)
    )


def fit_baseline_logreg(
    train: DataFrame, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Fit a baseline logistic regression that minimizes the summed log loss plus half the squared weight norm."""
    row_count = train.count()
    return fit_logreg(
        train,
        features,
        max_iter=200,
        reg=1 / row_count,
        ddof=0,
        rotate=row_count > len(features),
    )


def fit_baseline_forest(
    train: DataFrame, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Fit a baseline random forest with 200 trees and a maximum depth of 10."""
    return fit_random_forest(train, features, trees=200, max_depth=10)


CLASSIFIERS: Mapping[str, Learner] = {
    "logreg": fit_logreg,
    "random_forest": fit_random_forest,
    "gbt": fit_gbt,
    "linear_svm": fit_linear_svm,
}

BASELINES: Mapping[str, Learner] = {
    "baseline_logreg": fit_baseline_logreg,
    "baseline_forest": fit_baseline_forest,
}


def uses_packed_rows(learner: Learner, rows: int) -> bool:
    """Return whether the learner is known to pack rows at this row count. Tree learners with custom params may not."""
    return learner in (fit_random_forest, fit_gbt) and rows >= PACKED_FROM_ROWS


def _has_large_training_set(classifier: Transformer) -> bool:
    if not isinstance(classifier, RandomForestClassificationModel):
        return False
    return (
        classifier._java_obj.trees()[0].rootNode().impurityStats().count()
        >= PACKED_FROM_ROWS
    )


def compute_tree_sums(
    models: Mapping[str, PipelineModel],
    rows: DataFrame,
    keep: Sequence[str],
    every: int | None = None,
) -> tuple[DataFrame, list[dict]]:
    """Apply ``with_tree_sums`` using named tree models, which must have been fitted on the same features."""
    spark = rows.sparkSession
    assembler = next(iter(models.values())).stages[0]
    scratch_dir = new_scratch_path(spark, "trees")
    node_tables = []
    try:
        for index, (name, model) in enumerate(models.items()):
            model.save(f"{scratch_dir}/{index}")
            node_tables.append(
                build_tree_node_table(spark, name, model, f"{scratch_dir}/{index}")
            )
        return with_tree_sums(
            rows,
            reduce(DataFrame.union, node_tables),
            keep,
            every,
            assembler.getInputCols(),
        )
    finally:
        files.delete_scratch_folder(spark, scratch_dir)


def _score_in_batches(
    forest: PipelineModel, rows: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score with a forest one tree at a time. MLlib evaluates all trees per row, which overflows the CPU cache."""
    sums_df, _ = compute_tree_sums({"forest": forest}, rows, [*keep, LABEL])
    output_cols = model_outputs(
        lit("random_forest"), get("sums", 0), forest.stages[-1].getNumTrees
    )
    return sums_df.select(*keep, LABEL, *output_cols)


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``keep``, ``label``, the class-1 ``raw_score``, its ``probability`` if available, and ``prediction``.

    Feature values must be finite.
    """
    if len(model.stages) == 2 and _has_large_training_set(model.stages[-1]):
        return _score_in_batches(model, rows, keep)
    scored = select_prediction_columns(model.transform(rows), keep)
    optional_cols = ["probability"] if "probability" in scored.columns else []
    if optional_cols:
        scored = with_positive_score(scored, "probability", out="probability")
    # A linear model trained on a single class has infinite margins. Clamp them so the rows can still be ranked.
    max_float = lit(sys.float_info.max)
    raw_score = greatest(
        -max_float, least(max_float, vector_to_array(col("rawPrediction"))[1])
    )
    return scored.select(
        *keep, LABEL, raw_score.alias("raw_score"), *optional_cols, "prediction"
    )


def score_for_metrics(
    name: str, model: PipelineModel, rows: DataFrame, by: str = "raw_score"
) -> DataFrame:
    """Return ``model, label, score, prediction``, checkpointed so that inference runs once for all metrics."""
    scored = score(model, rows)
    return checkpoint(
        scored.select(
            lit(name).alias("model"), LABEL, col(by).alias("score"), "prediction"
        )
    )
