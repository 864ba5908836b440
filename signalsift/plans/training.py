"""Plans for training models on the full table, exporting coefficients and checking save/load round trips."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, lit

from signalsift.cluster import map_concurrently, repartition_small_scan
from signalsift.functions.scores import hinge_loss, logistic_loss
from signalsift.operators import learners
from signalsift.operators.columns import apply_threshold
from signalsift.operators.holdout import (
    TrainingTable,
    choose_fit_parallelism,
    cache_holdout,
    cache_full_table,
)
from signalsift.operators.learners import CLASSIFIERS, Learner, score
from signalsift.operators.sampling import (
    assign_folds,
    cached,
    get_train_test_sets,
    with_split,
)
from signalsift.operators.tuning import cross_validate
from signalsift.plans.inputs import load_training_collisions
from signalsift.schema import KEY, LABEL
from signalsift.sources.saved_models import linear_model_to_row, load_model, save_model
from signalsift.sources.tables import create_results_table
from signalsift.sources.workspace import Workspace

# Published coefficients should be optimal, so allow the final fits enough iterations to converge.
FINAL_FIT_ITERATIONS = 200

_OUTPUT_COLUMNS = ("raw_score", "probability", "prediction")
_COEFFICIENT_SCHEMA = "term string, feature_std double, coefficient double, row_count bigint, objective double"


def fit_and_score(
    table: TrainingTable, learner: Learner, any_order: bool = False
) -> DataFrame:
    """Fit on 80% of the rows and return every row with its ``split`` and scores. Empty input gives an empty result.

    Set ``any_order`` for order-insensitive learners, such as linear models, to skip the shuffle and checkpoint.
    """
    split_df = with_split(repartition_small_scan(table.rows, table.key), key=table.key)
    leading_cols = [table.key, LABEL, "split"]
    if not table.usable_rows:
        return split_df.select(
            *leading_cols,
            *(lit(None).cast("double").alias(name) for name in _OUTPUT_COLUMNS),
        )
    if any_order:
        with cached(get_train_test_sets(split_df)[0]) as train_df:
            model = learner(train_df, table.features)
    else:
        with cache_holdout(table) as holdout:
            model = learner(holdout.train, table.features)
    scored_df = score(model, split_df, [table.key, "split"])
    return scored_df.select(*leading_cols, *scored_df.drop(*leading_cols).columns)


def train_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an L2-regularised logistic regression and score every usable collision."""
    return fit_and_score(
        load_training_collisions(spark, data_dir), learners.fit_logreg, any_order=True
    )


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM and score every usable collision."""
    scored_df = fit_and_score(
        load_training_collisions(spark, data_dir),
        learners.fit_linear_svm,
        any_order=True,
    )
    return scored_df.drop("probability")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an 80-tree random forest and score every usable collision."""
    return fit_and_score(
        load_training_collisions(spark, data_dir), learners.fit_random_forest
    )


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 50 gradient-boosted trees and score every usable collision."""
    return fit_and_score(load_training_collisions(spark, data_dir), learners.fit_gbt)


def _train_baseline(
    spark: SparkSession, data_dir: str, learner: Learner, any_order: bool = False
) -> DataFrame:
    scored_df = fit_and_score(
        load_training_collisions(spark, data_dir), learner, any_order
    )
    predictions_df = apply_threshold(scored_df.drop("raw_score"), "probability")
    return predictions_df.withColumn("prediction", col("prediction").cast("double"))


def train_baseline_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the lightly regularised logistic baseline and score every usable collision (signal if p >= 0.5)."""
    return _train_baseline(
        spark, data_dir, learners.fit_baseline_logreg, any_order=True
    )


def train_baseline_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 200-tree random forest baseline and score every usable collision (signal if p >= 0.5)."""
    return _train_baseline(spark, data_dir, learners.fit_baseline_forest)


def fit_linear_coefficients(
    table: TrainingTable,
    learner: Callable[..., PipelineModel],
    loss: Callable[[Column], Column],
    reg: float,
) -> DataFrame:
    """Fit a linear model on all rows and return its coefficients, feature standard deviations and intercept.

    The result is empty unless both classes are present.
    ``objective`` is the mean ``loss`` of the signed margins plus ``reg / 2`` times the sum of squared weights.
    """
    with cached(repartition_small_scan(table.rows, table.key)) as train_df:
        if train_df.select(LABEL).distinct().count() < 2:
            return create_results_table(table.spark, [], _COEFFICIENT_SCHEMA)
        model = learner(
            train_df, table.features, reg=reg, max_iter=FINAL_FIT_ITERATIONS
        )
        (mean_loss,) = (
            score(model, train_df)
            .agg(avg(loss((2 * col(LABEL) - 1) * col("raw_score"))))
            .first()
        )
    model_row = linear_model_to_row(model)
    weights = model_row["coefficients"]
    fit_stats = {
        "row_count": table.usable_rows,
        "objective": mean_loss + reg / 2 * sum(weight**2 for weight in weights),
    }
    terms = [
        *zip(table.features, model_row["feature_std"], weights),
        ("intercept", None, model_row["intercept"]),
    ]
    records = (
        {"term": term, "feature_std": std, "coefficient": weight, **fit_stats}
        for term, std, weight in terms
    )
    return create_results_table(table.spark, records, _COEFFICIENT_SCHEMA)


def logreg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and feature scales of the final logistic regression."""
    table = load_training_collisions(spark, data_dir)
    return fit_linear_coefficients(
        table, learners.fit_logreg, logistic_loss, learners.LOGREG_L2
    )


def linear_svm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and feature scales of the final linear SVM."""
    table = load_training_collisions(spark, data_dir)
    return fit_linear_coefficients(
        table, learners.fit_linear_svm, hinge_loss, learners.SVM_L2
    )


def save_and_reload_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    models: Mapping[str, Learner] = CLASSIFIERS,
) -> DataFrame:
    """Fit each model on all rows, save it, and score every row with both the original and the reloaded model."""
    table = load_training_collisions(spark, data_dir)
    workspace = Workspace.open(spark, output, run_id)

    def score_round_trip(train_df: DataFrame, name: str) -> DataFrame:
        model = models[name](train_df, table.features)
        save_model(spark, model, workspace.model(name))
        rename_map = {"raw_score": "score_before", "prediction": "prediction_before"}
        scored_df = score(
            model, repartition_small_scan(table.rows, KEY), [KEY, *table.features]
        )
        before_df = scored_df.drop("probability").withColumnsRenamed(rename_map)
        return score(
            load_model(spark, workspace.model(name)),
            before_df,
            [KEY, *rename_map.values()],
        ).select(
            lit(name).alias("model"),
            KEY,
            LABEL,
            *rename_map.values(),
            col("raw_score").alias("score_after"),
            col("prediction").alias("prediction_after"),
        )

    with cache_full_table(table) as train_df:
        parallelism = choose_fit_parallelism(spark, table.usable_rows)
        scored_dfs = map_concurrently(
            spark, partial(score_round_trip, train_df), models, parallelism
        )
    return reduce(DataFrame.union, scored_dfs)


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    folds: int = 3,
    models: Mapping[str, Learner] = CLASSIFIERS,
) -> DataFrame:
    """Compute per-fold and mean ROC AUC for each model, so the ranking does not depend on a single split."""
    table = load_training_collisions(spark, data_dir)
    with cache_full_table(
        replace(table, rows=assign_folds(table.rows, folds, key=table.key))
    ) as folds_df:
        results_df = cross_validate(
            folds_df,
            table.features,
            models,
            folds,
            choose_fit_parallelism(spark, table.usable_rows),
        )
    return results_df.select(
        "model",
        "fold",
        lit(table.usable_rows).cast("long").alias("usable_rows"),
        "validation_rows",
        "auc_roc",
        avg("auc_roc").over(Window.partitionBy("model")).alias("mean_auc_roc"),
    )
