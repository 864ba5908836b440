"""Train two simple baselines on a fixed-size sample for comparison with the main models."""

import time
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from signalsift.operators.columns import apply_threshold, with_run_metadata
from signalsift.operators.holdout import (
    TrainingTable,
    cached_holdout,
    choose_num_partitions,
)
from signalsift.operators.learners import BASELINES, Learner, score_for_metrics
from signalsift.operators.metrics import evaluate_baseline
from signalsift.operators.sampling import SAMPLE_SIZE, sample_n, stratified_split
from signalsift.plans.inputs import load_training_collisions
from signalsift.sources.reports import write_report
from signalsift.sources.workspace import Workspace


def compare_baselines(
    table: TrainingTable,
    workspace: Workspace,
    sample_size: int = SAMPLE_SIZE,
    learners: Mapping[str, Learner] = BASELINES,
) -> DataFrame:
    """Fit the baselines on ``sample_size`` rows with a stratified 20% holdout, then write and return the report.

    Unlike in the main comparison, ``auc_pr`` is average precision and ``f1`` is the F1 score for class 1.
    """
    sample = sample_n(table.rows, sample_size, key=table.key)
    num_partitions = choose_num_partitions(
        table.spark, min(sample_size, table.usable_rows)
    )
    scored_dfs = []
    with cached_holdout(
        stratified_split(sample, key="place"), table.features, "place", num_partitions
    ) as split:
        # Fit sequentially so that contention for cluster resources does not skew the timings.
        for name, learner in learners.items():
            start_time = time.perf_counter()
            model = learner(split.train, table.features)
            train_seconds = time.perf_counter() - start_time
            scores = score_for_metrics(name, model, split.test, by="probability")
            scored_dfs.append(scores.withColumn("train_seconds", lit(train_seconds)))

    metrics_df = evaluate_baseline(
        apply_threshold(reduce(DataFrame.union, scored_dfs)), ["model", "train_seconds"]
    )
    report = with_run_metadata(
        metrics_df, workspace.run_id, n_rows=split.train_rows + split.test_rows
    ).select(
        "run_id",
        "model",
        "n_rows",
        "test_rows",
        "train_seconds",
        "auc_roc",
        "auc_pr",
        "f1",
        "confusion_matrix",
    )
    return write_report(report, workspace.report("baseline"), ["model"])


def baseline_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Report training time and evaluation metrics for both baselines on up to 300,000 collisions."""
    return compare_baselines(
        load_training_collisions(spark, data_dir), Workspace.open(spark, output, run_id)
    )
