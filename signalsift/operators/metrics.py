"""Evaluation metrics for scored rows, grouped by the ``groups`` columns.

Inputs need a ``label`` and, depending on the metric, a ``score`` and a ``prediction``. Rows whose label
or prediction is not 0 or 1, or whose score is not finite, are dropped rather than imputed.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from signalsift.cluster import (
    checkpoint_with_shuffle_cleanup,
    get_shuffle_partitions,
    override_shuffle_partitions,
)
from signalsift.functions import measures
from signalsift.functions.measures import CONFUSION_CELLS
from signalsift.functions.validity import is_binary, is_finite
from signalsift.operators.curves import (
    binned_curve,
    curve_areas,
    exact_curve,
    exact_roc_auc,
    packed_roc_auc,
    score_histogram,
)
from signalsift.operators.sampling import ROWS_PER_SORT
from signalsift.schema import LABEL

SWEEP_PERCENTS = tuple(range(0, 101, 5))


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a finite score."""
    return scored.filter(is_binary(LABEL) & is_finite("score"))


def filter_valid_predictions(scored: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a binary prediction."""
    return scored.filter(is_binary(LABEL) & is_binary("prediction"))


def compute_confusion_counts(
    scored: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Return ``y, yhat, count`` for each observed pair of true and predicted class."""
    class_cols = [
        col(LABEL).cast("int").alias("y"),
        col("prediction").cast("int").alias("yhat"),
    ]
    return filter_valid_predictions(scored).groupBy(*groups, *class_cols).count()


def compute_confusion_cells(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``tn, fp, fn, tp`` for a batch or streaming DataFrame."""
    return (
        filter_valid_predictions(scored).groupBy(*groups).agg(*measures.cell_counts())
    )


def confusion_matrix(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` and the confusion ``matrix`` [[tn, fp], [fn, tp]], with 0 in empty cells."""
    return compute_confusion_cells(scored, groups).select(
        *groups,
        measures.total_count().alias("row_count"),
        measures.confusion_matrix_array().alias("matrix"),
    )


def compute_weighted_f1(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute per-class support and F1, and the support-weighted mean ``weighted_f1``."""
    return compute_confusion_cells(scored, groups).select(
        *groups,
        (col("tp") + col("fn")).alias("positives"),
        (col("tn") + col("fp")).alias("negatives"),
        measures.class_f1(0).alias("f1_class_0"),
        measures.class_f1(1).alias("f1_class_1"),
        measures.weighted_f1().alias("weighted_f1"),
    )


def compute_binary_f1(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``precision``, ``recall`` and ``positive_f1`` for the positive class, with the underlying counts."""
    return compute_confusion_cells(scored, groups).select(
        *groups,
        "tp",
        "fp",
        "fn",
        measures.precision().alias("precision"),
        measures.recall().alias("recall"),
        measures.class_f1().alias("positive_f1"),
    )


def compute_curve_areas(
    scored: DataFrame, groups: Sequence[str] = (), bins: int = 0
) -> DataFrame:
    """Compute class counts, ROC AUC, PR AUC and average precision, either exactly or with about ``bins`` bins."""
    valid_df = filter_valid_scores(scored)
    return curve_areas(
        binned_curve(valid_df, groups, bins) if bins else exact_curve(valid_df, groups),
        groups,
    )


def auc_roc(
    scored: DataFrame,
    groups: Sequence[str] = (),
    bins: int = 0,
    packed: bool = False,
    models: Mapping[str, str] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Compute ROC AUC: the probability that a positive row scores above a negative row, with ties counting half.

    ``packed`` computes the same exact AUC more cheaply for a few large groups; see ``packed_roc_auc``.
    Only that mode accepts one score column for each of the ``models``. For checkpointed input, ``stored`` avoids
    a shuffle in the exact, unpacked mode; see ``exact_curve``.
    """
    if models is not None:
        if bins or not packed:
            raise ValueError("a score column per model needs the packed, exact area")
        return packed_roc_auc(scored.filter(is_binary(LABEL)), groups, models)
    if bins:
        return compute_curve_areas(scored, groups, bins).drop(
            "auc_pr", "average_precision"
        )
    valid_df = filter_valid_scores(scored)
    return (
        packed_roc_auc(valid_df, groups)
        if packed
        else exact_roc_auc(valid_df, groups, stored)
    )


def auc_pr(scored: DataFrame, groups: Sequence[str] = (), bins: int = 0) -> DataFrame:
    """Compute the area under the precision-recall curve using the trapezoidal rule."""
    return compute_curve_areas(scored, groups, bins).drop(
        "auc_roc", "average_precision"
    )


def compute_average_precision(
    scored: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the step-wise area under the precision-recall curve."""
    return compute_curve_areas(scored, groups).drop("auc_roc", "auc_pr")


def compute_with_sized_shuffle(
    metric_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    scored: DataFrame,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute a metric on checkpointed scores, with enough shuffle partitions for their row count.

    The shuffle partition count is a session-wide setting. If it is too low, it is raised temporarily and the
    metric is computed eagerly, so this function is not thread-safe.
    """
    spark = scored.sparkSession
    num_partitions = math.ceil(scored.count() / ROWS_PER_SORT)
    if num_partitions <= get_shuffle_partitions(spark):
        return metric_fn(scored, groups)
    with override_shuffle_partitions(spark, num_partitions):
        return checkpoint_with_shuffle_cleanup(metric_fn(scored, groups))


def combine_group_results(groups: Sequence[str], *results: DataFrame) -> DataFrame:
    """Combine results that each have one row per group. Unlike a join, this supports null keys or no keys."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    return union_df.groupBy(*groups).agg(
        *(F.max(name).alias(name) for name in union_df.columns if name not in groups)
    )


def _compute_areas_and_confusion(
    scored: DataFrame, groups: Sequence[str], stored: bool = False
) -> DataFrame:
    """Compute curve areas and confusion counts over rows with a valid label, score and prediction."""
    curve = exact_curve(
        filter_valid_predictions(filter_valid_scores(scored)),
        groups,
        classified=True,
        stored=stored,
    )
    exprs = {
        "tn": "new_fp - called_fp",
        "fp": "called_fp",
        "fn": "new_tp - called_tp",
        "tp": "called_tp",
    }
    return curve_areas(
        curve,
        groups,
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {cell}")
            for cell, expr in exprs.items()
        ),
    )


def evaluate_predictions(
    scored: DataFrame, groups: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """Compute the main metrics: ``auc_roc``, trapezoidal ``auc_pr``, weighted ``f1`` and the confusion counts.

    For checkpointed input, ``stored`` gives the same result with less memory and shuffling; see ``exact_curve``.
    """
    return _compute_areas_and_confusion(scored, groups, stored).select(
        *groups,
        "auc_roc",
        "auc_pr",
        measures.weighted_f1().alias("f1"),
        *CONFUSION_CELLS,
    )


def evaluate_baseline(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the baseline metrics, where ``auc_pr`` is average precision and ``f1`` is the positive-class F1."""
    return _compute_areas_and_confusion(scored, groups).select(
        *groups,
        measures.total_count().alias("test_rows"),
        "auc_roc",
        col("average_precision").alias("auc_pr"),
        measures.class_f1().alias("f1"),
        measures.format_confusion_matrix().alias("confusion_matrix"),
    )


def find_best_threshold(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Find the inclusive score threshold that maximizes ``positive_f1``, breaking ties by highest threshold."""
    candidates_df = (
        exact_curve(filter_valid_scores(scored), groups)
        .filter(col("positives") > 0)
        .withColumns(
            {"tn": col("negatives") - col("fp"), "fn": col("positives") - col("tp")}
        )
    )
    best = F.max(
        struct(
            measures.class_f1().alias("positive_f1"),
            col("score").alias("threshold"),
            *CONFUSION_CELLS,
        )
    )
    best_df = (
        candidates_df.groupBy(*groups).agg(best.alias("best")).select(*groups, "best.*")
    )
    return best_df.select(*groups, "threshold", "positive_f1", *CONFUSION_CELLS)


def sweep_thresholds(
    scored: DataFrame, groups: Sequence[str], percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute confusion counts and ``positive_f1`` at each ``threshold_percent``.

    Scores are first bucketed by the highest threshold they meet and pre-aggregated, so that exploding by
    threshold replicates only a few counts per group rather than every row.
    """
    score = col("score")
    bucket = coalesce(
        *(
            when(score >= percent / 100, percent)
            for percent in sorted(percents, reverse=True)
        )
    )
    histogram = score_histogram(
        filter_valid_scores(scored).withColumn("score", bucket), groups
    )
    meets_threshold = coalesce(score >= col("threshold_percent"), lit(False))
    count_exprs = [
        F.sum(
            when(
                meets_threshold == bool(yhat), col("new_tp" if y else "new_fp")
            ).otherwise(0)
        ).alias(cell)
        for cell, (y, yhat) in CONFUSION_CELLS.items()
    ]
    return (
        histogram.withColumn("threshold_percent", explode(lit(list(percents))))
        .groupBy(*groups, "threshold_percent")
        .agg(*count_exprs)
        .withColumn("positive_f1", measures.class_f1())
    )
