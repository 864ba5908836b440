"""Parameter grids and cross-validation."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc_nulls_last,
    get,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
)

from signalsift.cluster import checkpointed_for_now, map_concurrently
from signalsift.operators.features import FEATURES_COL
from signalsift.operators.learners import (
    Learner,
    truncate_gbt_model,
    fit_gbt,
    fit_gbt_batch,
    score_for_metrics,
    compute_tree_sums,
    should_pack_rows,
)
from signalsift.operators.metrics import auc_roc
from signalsift.schema import LABEL

DEFAULT_STEP_SIZE = 0.1
# Fits batched per pass over a fold. Larger batches save little time, cache more data and lose more work if interrupted.
FITS_PER_PASS = 4


class GridPoint(NamedTuple):
    """A GBT hyperparameter combination. Score ties are broken in favor of the point that sorts first."""

    max_depth: int
    max_iter: int
    step_size: float

    @classmethod
    def of(cls, record: Row | Mapping) -> "GridPoint":
        """Create a grid point from a row or mapping."""
        return cls(*(record[name] for name in cls._fields))


class FoldScore(NamedTuple):
    """Validation result for one grid point on one fold. ``auc_roc`` is ``None`` if the fold is missing a class."""

    point: GridPoint
    fold: int
    validation_rows: int
    auc_roc: float | None


def build_param_grid(
    max_depth: Iterable[int],
    max_iter: Iterable[int],
    step_size: Iterable[float] = (DEFAULT_STEP_SIZE,),
) -> tuple[GridPoint, ...]:
    """Return the Cartesian product of the hyperparameter values."""
    return tuple(
        GridPoint(*values) for values in product(max_depth, max_iter, step_size)
    )


@dataclass(frozen=True)
class GridSearch:
    """Grid search configuration. ``name`` is also the name of the saved model."""

    name: str
    sample_fraction: float
    num_folds: int
    grid: tuple[GridPoint, ...]

    def fits(self) -> list[tuple[GridPoint, int]]:
        """Return all (grid point, fold) pairs."""
        return [(point, fold) for fold in range(self.num_folds) for point in self.grid]


PRESETS: Mapping[str, GridSearch] = {
    "full": GridSearch(
        "gbt_cv",
        0.3,
        3,
        build_param_grid(max_depth=(4, 5), max_iter=(30, 50), step_size=(0.05, 0.1)),
    ),
    "light": GridSearch(
        "gbt_cv_light", 0.1, 2, build_param_grid(max_depth=(4, 5), max_iter=(20, 30))
    ),
}


def rank_results(
    results: DataFrame,
    metric: Column | str,
    tie_breakers: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Add ``place``, the 1-based rank within each group by descending metric, with nulls last."""
    window = Window.partitionBy(*group_cols).orderBy(
        desc_nulls_last(metric), *tie_breakers
    )
    return results.withColumn("place", row_number().over(window))


def aggregate_cv_results(
    fold_scores: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Aggregate per-fold scores into ``metric_auc_roc_mean`` and ``place`` for each search and grid point."""
    # Sum in sorted order so that equal scores produce identical means and ties go to the smaller model.
    scores = sort_array(collect_list("auc_roc"))
    mean = try_divide(
        aggregate(scores, lit(0.0), lambda total, score: total + score), size(scores)
    )
    means = fold_scores.groupBy(*search_keys, *GridPoint._fields).agg(
        mean.alias("metric_auc_roc_mean")
    )
    return rank_results(means, "metric_auc_roc_mean", GridPoint._fields, search_keys)


def compute_holdout_auc(model: PipelineModel, test: DataFrame) -> float | None:
    """Compute a model's exact ROC AUC on the test set, or return ``None`` if a class is missing."""
    auc_rows = auc_roc(score_for_metrics("tested", model, test), ["model"]).collect()
    return auc_rows[0].auc_roc if auc_rows else None


def _split_by_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    is_validation = col("fold") == fold
    return df.filter(~is_validation), df.filter(is_validation)


def _compute_validation_auc(
    scored: DataFrame, group_cols: Sequence[str], packed: bool = False
) -> DataFrame:
    validation_rows = col("positives") + col("negatives")
    return auc_roc(scored, group_cols, packed=packed).select(
        *group_cols, validation_rows.alias("validation_rows"), "auc_roc"
    )


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    learners: Mapping[str, Learner],
    folds: int,
    parallelism: int = 2,
) -> DataFrame:
    """Cross-validate each learner using the ``fold`` column and return ``model, fold, validation_rows, auc_roc``."""
    spark = df.sparkSession

    def fit_and_score(fit: tuple[str, int]) -> DataFrame:
        name, fold = fit
        train, validation = _split_by_fold(df, fold)
        return score_for_metrics(
            name, learners[name](train, features), validation
        ).withColumn("fold", lit(fold))

    scored_dfs = map_concurrently(
        spark, fit_and_score, product(learners, range(folds)), parallelism
    )
    return _compute_validation_auc(
        reduce(DataFrame.union, scored_dfs), ["model", "fold"], packed=True
    )


def compute_staged_scores(
    model: PipelineModel, rows: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Return ``label, max_iter, score``, where ``score`` is the GBT margin after each of ``tree_counts`` trees."""
    *feature_stages, gbt_model = model.stages
    rows = PipelineModel(feature_stages).transform(rows).select(LABEL, FEATURES_COL)
    for num_trees in dict.fromkeys(tree_counts):
        truncated_model = truncate_gbt_model(rows.sparkSession, gbt_model, num_trees)
        margin_col = f"margin_{num_trees}"
        rows = (
            truncated_model.setRawPredictionCol(margin_col)
            .setProbabilityCol("")
            .setPredictionCol("")
            .transform(rows)
        )
        rows = rows.withColumn(margin_col, vector_to_array(col(margin_col))[1])
    stack_args = ", ".join(
        f"{num_trees}, margin_{num_trees}" for num_trees in tree_counts
    )
    return rows.selectExpr(
        LABEL, f"stack({len(tree_counts)}, {stack_args}) AS (max_iter, score)"
    )


def _compute_staged_auc(
    models: Mapping[GridPoint, PipelineModel],
    rows: DataFrame,
    points: Sequence[GridPoint],
) -> dict:
    """Compute the validation row count and ROC AUC per grid point in one pass. Empty input gives an empty dict.

    Each point is evaluated on a prefix of the model in ``models`` with the same depth and step size.
    """
    models_by_name = {
        f"{point.max_depth} {point.step_size}": model for point, model in models.items()
    }
    points_by_name = dict(zip(models_by_name, models))
    score_exprs = {}
    sums_df, stages = compute_tree_sums(
        models_by_name,
        rows,
        [LABEL],
        every=math.gcd(*(point.max_iter for point in points)),
    )
    for i, stage in enumerate(stages):
        score_exprs[
            points_by_name[stage["model_name"]]._replace(max_iter=stage["trees"])
        ] = get("sums", i)
    points_by_col = {f"score_{i}": point for i, point in enumerate(points)}
    scored = sums_df.select(
        LABEL,
        *(score_exprs[point].alias(name) for name, point in points_by_col.items()),
    )
    auc_rows = auc_roc(
        scored,
        ["model_name"],
        packed=True,
        models={name: name for name in points_by_col},
    ).collect()
    return {
        points_by_col[row.model_name]: (row.positives + row.negatives, row.auc_roc)
        for row in auc_rows
    }


def cross_validate_grid(
    df: DataFrame,
    features: Sequence[str],
    fits: Iterable[tuple[GridPoint, int]],
    on_score: Callable[[FoldScore], None],
    parallelism: int = 2,
) -> None:
    """Cross-validate GBT grid points, calling ``on_score`` as soon as each score is available.

    Boosting only appends trees, so a model with fewer iterations is a prefix of one with more. Grid points
    that differ only in ``max_iter`` share one fit. On large datasets, fits for the same fold also share their
    packed rows, training passes and a single pass over the validation set.
    """
    tree_counts = defaultdict(list)
    for point, fold in fits:
        tree_counts[point.max_depth, point.step_size, fold].append(point.max_iter)

    def evaluate_fit(fit_key: tuple[int, float, int]) -> None:
        max_depth, step_size, fold = fit_key
        train, validation = _split_by_fold(df, fold)
        model = fit_gbt(
            train,
            features,
            max_depth=max_depth,
            max_iter=max(tree_counts[fit_key]),
            step_size=step_size,
        )
        with checkpointed_for_now(
            compute_staged_scores(model, validation, tree_counts[fit_key])
        ) as scored:
            results = {
                row.max_iter: row[1:]
                for row in _compute_validation_auc(scored, ["max_iter"]).collect()
            }
        for max_iter in tree_counts[fit_key]:
            on_score(
                FoldScore(
                    GridPoint(max_depth, max_iter, step_size),
                    fold,
                    *results.get(max_iter, (0, None)),
                )
            )

    def evaluate_batch(
        fold: int, rows: int, fit_points: Sequence[GridPoint], concurrency: int
    ) -> None:
        train, validation = _split_by_fold(df, fold)
        models = dict(
            zip(
                fit_points,
                fit_gbt_batch(
                    train, features, rows, fit_points, side_by_side=concurrency
                ),
            )
        )
        points = [
            GridPoint(depth, num_trees, step)
            for depth, _, step in fit_points
            for num_trees in tree_counts[depth, step, fold]
        ]
        results = _compute_staged_auc(models, validation, points)
        for point in points:
            on_score(FoldScore(point, fold, *results.get(point, (0, None))))

    fold_sizes = (
        dict(df.select("fold").dropna().groupBy("fold").count().collect())
        if tree_counts
        else {}
    )
    jobs, packed_fits = [], defaultdict(list)
    for (max_depth, step_size, fold), max_iters in tree_counts.items():
        if should_pack_rows(
            train_rows := sum(fold_sizes.values()) - fold_sizes.get(fold, 0), max_depth
        ):
            packed_fits[fold, train_rows].append(
                GridPoint(max_depth, max(max_iters), step_size)
            )
        else:
            jobs.append(partial(evaluate_fit, (max_depth, step_size, fold)))
    batches = [
        (fold, train_rows, fit_points[start : start + FITS_PER_PASS])
        for (fold, train_rows), fit_points in packed_fits.items()
        for start in range(0, len(fit_points), FITS_PER_PASS)
    ]
    for start in range(0, len(batches), parallelism):
        concurrent_batches = batches[start : start + parallelism]
        jobs += [
            partial(evaluate_batch, *batch, len(concurrent_batches))
            for batch in concurrent_batches
        ]
    map_concurrently(df.sparkSession, lambda job: job(), jobs, parallelism)
