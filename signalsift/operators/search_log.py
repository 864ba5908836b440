"""Queries over the grid search log, which has one row per fit attempt, including retries and failures."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from signalsift.functions.validity import is_finite
from signalsift.operators.tuning import (
    DEFAULT_STEP_SIZE,
    GridPoint,
    GridSearch,
    rank_results,
)
from signalsift.sources.tables import create_results_table

SEARCH_KEYS = ("run_id", "sample_fraction", "num_folds")
GRID_POINT_KEYS = GridPoint._fields

# Round means to this many decimals for ranking, so that ties do not depend on the order folds are summed in.
RANKING_DECIMALS = 9


def _fill_default_step_size(log_df: DataFrame) -> DataFrame:
    return log_df.withColumn("step_size", coalesce("step_size", lit(DEFAULT_STEP_SIZE)))


def rank_grid_points(log_df: DataFrame) -> DataFrame:
    """Compute ``metric_auc_roc_mean`` and ``place`` for each grid point with a result on every fold of its search.

    Each fold uses its latest finite score.
    """
    successful_df = log_df.filter(
        is_finite("auc_roc") & (col("fold") >= 0) & (col("fold") < col("num_folds"))
    )
    mean_auc_df = (
        _fill_default_step_size(successful_df)
        .groupBy(*SEARCH_KEYS, *GRID_POINT_KEYS, "fold")
        .agg(F.max(struct("finished_at", "auc_roc"))["auc_roc"].alias("auc_roc"))
        .groupBy(*SEARCH_KEYS, *GRID_POINT_KEYS)
        .agg(
            count("*").alias("folds_done"), avg("auc_roc").alias("metric_auc_roc_mean")
        )
        .filter(col("folds_done") == col("num_folds"))
        .drop("folds_done")
    )
    return rank_results(
        mean_auc_df,
        F.round("metric_auc_roc_mean", RANKING_DECIMALS),
        GRID_POINT_KEYS,
        SEARCH_KEYS,
    )


def find_pending_fits(log_df: DataFrame, searches: Iterable[GridSearch]) -> DataFrame:
    """Return each logged run's pending fits, with a ``state`` of ``failed`` or ``not_started``.

    Runs are matched to ``searches`` by their number of folds.
    """
    planned_df = create_results_table(
        log_df.sparkSession,
        (
            {"num_folds": search.num_folds, **point._asdict(), "fold": fold}
            for search in searches
            for point, fold in search.fits()
        ),
        "num_folds int, max_depth int, max_iter int, step_size double, fold int",
    )
    join_keys = ["run_id", *planned_df.columns]
    expected_df = (
        log_df.select("run_id", "num_folds")
        .distinct()
        .join(broadcast(planned_df), "num_folds")
    )
    attempted_df = (
        _fill_default_step_size(log_df)
        .groupBy(*join_keys)
        .agg(count_if(is_finite("auc_roc")).alias("successes"))
    )
    successes = col("successes")
    return (
        expected_df.join(attempted_df.hint("merge"), join_keys, "left")
        .filter(coalesce(successes, lit(0)) == 0)
        .select(
            *join_keys,
            when(successes.isNull(), "not_started").otherwise("failed").alias("state")
        )
    )
