"""Evaluation metrics for stored holdout scores, per run and model.

Main model predictions (table ``predictions``) are ranked by raw score, which is also available for the SVM.
Baseline predictions (table ``baseline_scores``) are ranked by probability and classified at a threshold of 0.5.
"""

from pyspark.sql import DataFrame, SparkSession

from signalsift.cluster import new_scratch_path
from signalsift.functions import measures
from signalsift.operators import agreement, curves, diagnostics, metrics, profiling
from signalsift.operators.columns import (
    apply_threshold,
    nested_to_json,
    with_positive_score,
)
from signalsift.schema import KEY, LABEL, RUN_MODEL_KEYS
from signalsift.sources.metric_records import CONFUSION_COUNTS_FIELD, write_metrics
from signalsift.sources.reports import write_report
from signalsift.sources.tables import load_table


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_positive_score(
        load_table(spark, data_dir, "predictions"), "raw_prediction"
    )


def check_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and invalid labels, predictions and scores. Review this before relying on the metrics."""
    return profiling.profile_predictions(
        _load_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each observed pair of true and predicted class."""
    return metrics.compute_confusion_counts(
        _load_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class F1 scores and their support-weighted mean."""
    return metrics.compute_weighted_f1(
        _load_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return metrics.auc_roc(_load_predictions(spark, data_dir), RUN_MODEL_KEYS)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact trapezoidal area under the precision-recall curve."""
    return metrics.auc_pr(_load_predictions(spark, data_dir), RUN_MODEL_KEYS)


def binned_curve_areas(
    spark: SparkSession, data_dir: str, bins: int = 1000
) -> DataFrame:
    """Approximate ROC AUC and PR AUC using about ``bins`` bins, avoiding the shuffle on very large holdout sets."""
    return metrics.compute_curve_areas(
        _load_predictions(spark, data_dir), RUN_MODEL_KEYS, bins
    ).drop("average_precision")


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on the exact ROC and precision-recall curves."""
    curve = curves.exact_curve(
        metrics.filter_valid_scores(_load_predictions(spark, data_dir)), RUN_MODEL_KEYS
    )
    return curves.curve_points(curve, RUN_MODEL_KEYS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw-score threshold that maximizes signal-class F1, with its confusion counts."""
    return metrics.find_best_threshold(
        _load_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of models in a run, count how often both, only one or neither is correct."""
    return agreement.model_agreement(_load_predictions(spark, data_dir))


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ROC AUCs for each pair of models in a run, with the standard error and significance of the difference."""
    return diagnostics.compute_auc_differences(_load_predictions(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's predicted probability against the observed signal rate in ten bins, plus overall losses."""
    return diagnostics.compute_calibration(
        with_positive_score(load_table(spark, data_dir, "predictions")), RUN_MODEL_KEYS
    )


def evaluate_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute metrics, overwrite ``<output>/records`` (JSON) and ``<output>/summary`` (CSV), and return the summary."""
    output = output or new_scratch_path(spark, "evaluation")
    metrics_df = metrics.evaluate_predictions(
        _load_predictions(spark, data_dir), RUN_MODEL_KEYS
    )
    records = metrics_df.withColumn(
        CONFUSION_COUNTS_FIELD, measures.nonzero_cells()
    ).drop(*measures.CONFUSION_CELLS)
    saved_records = write_metrics(records, f"{output}/records")
    return write_report(
        nested_to_json(saved_records, CONFUSION_COUNTS_FIELD),
        f"{output}/summary",
        RUN_MODEL_KEYS,
    )


def threshold_predictions(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each baseline row's class-1 probability and its predicted class at ``threshold``."""
    scored = apply_threshold(
        with_positive_score(load_table(spark, data_dir, "baseline_scores")),
        threshold=threshold,
    )
    return scored.select(*RUN_MODEL_KEYS, KEY, LABEL, "score", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dense 2x2 confusion matrix for each baseline."""
    return metrics.confusion_matrix(
        threshold_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def positive_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal-class precision, recall and F1 for each baseline."""
    return metrics.compute_binary_f1(
        threshold_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact step-wise average precision for each baseline."""
    return metrics.compute_average_precision(
        threshold_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's confusion counts and F1 at thresholds from 0 to 1 in steps of 0.05."""
    return metrics.sweep_thresholds(
        threshold_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def evaluate_baselines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the baselines, overwrite the CSV report at ``output``, and return the report."""
    metrics_df = metrics.evaluate_baseline(
        threshold_predictions(spark, data_dir), RUN_MODEL_KEYS
    )
    return write_report(
        metrics_df, output or new_scratch_path(spark, "baselines"), RUN_MODEL_KEYS
    )
