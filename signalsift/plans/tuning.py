"""Resumable, cross-validated grid search for gradient-boosted trees."""

import logging
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from signalsift.cluster import checkpoints_in
from signalsift.operators.columns import with_run_metadata
from signalsift.operators.holdout import (
    Holdout,
    TrainingTable,
    choose_gbt_parallelism,
    cache_holdout,
    get_or_record_num_partitions,
)
from signalsift.operators.learners import fit_gbt
from signalsift.operators.tuning import (
    PRESETS,
    FoldScore,
    GridPoint,
    GridSearch,
    cross_validate_grid,
    aggregate_cv_results,
    compute_holdout_auc,
)
from signalsift.plans.inputs import load_training_collisions
from signalsift.sources.fold_scores import read_fold_scores
from signalsift.sources.metric_records import write_record
from signalsift.sources.reports import write_report
from signalsift.sources.saved_models import load_or_fit
from signalsift.sources.tables import create_results_table
from signalsift.sources.workspace import Workspace

log = logging.getLogger(__name__)


def cache_search_holdout(
    table: TrainingTable,
    workspace: Workspace,
    search: GridSearch,
    partitions: int | None = None,
) -> AbstractContextManager[Holdout]:
    """Return a context manager that caches the train/test sets with the search's original partition count."""
    partitions = get_or_record_num_partitions(
        table, search.sample_fraction, workspace.layout(search.name), partitions
    )
    return cache_holdout(
        table, search.sample_fraction, partitions=partitions, folds=search.num_folds
    )


def _load_stored_scores(
    holdout: Holdout, workspace: Workspace, search: GridSearch
) -> list[dict]:
    """Load the logged scores that match this grid, data fingerprint and fold count."""
    scores_df = read_fold_scores(
        holdout.rows.sparkSession, workspace.search_log(search.name)
    )
    matching_df = scores_df.filter(
        (col("split") == holdout.fingerprint) & (col("num_folds") == search.num_folds)
    )
    return [
        row.asDict()
        for row in matching_df.drop("finished_at").collect()
        if GridPoint.of(row) in search.grid
    ]


def run_pending_fits(
    holdout: Holdout,
    workspace: Workspace,
    search: GridSearch,
    max_fits: int | None = None,
) -> int:
    """Run and log up to ``max_fits`` fits that have no stored score, and return the number still pending."""
    spark = holdout.rows.sparkSession
    stored_scores = _load_stored_scores(holdout, workspace, search)
    completed = {(GridPoint.of(score), score["fold"]) for score in stored_scores}
    pending = [fit for fit in search.fits() if fit not in completed]
    attempt = 1 + max((score["attempt"] for score in stored_scores), default=0)

    def write_score(score: FoldScore) -> None:
        record = {
            "run_id": workspace.run_id,
            "sample_fraction": search.sample_fraction,
            "num_folds": search.num_folds,
            **score.point._asdict(),
            "fold": score.fold,
            "auc_roc": score.auc_roc,
            "finished_at": datetime.now(UTC).isoformat(),
            "validation_rows": score.validation_rows,
            "attempt": attempt,
            "split": holdout.fingerprint,
        }
        name = "depth{}-trees{}-step{}-fold{}".format(*score.point, score.fold)
        write_record(spark, f"{workspace.search_log(search.name)}/{name}.json", record)

    fits_to_run = pending[:max_fits]
    log.info(
        "%s: %d fits are stored, running %d more",
        workspace.named(search.name),
        len(completed),
        len(fits_to_run),
    )
    parallelism = choose_gbt_parallelism(spark, holdout.train_rows, search.num_folds)
    cross_validate_grid(
        holdout.folded(search.num_folds),
        holdout.features,
        fits_to_run,
        write_score,
        parallelism,
    )
    return len(pending) - len(fits_to_run)


def refit_and_report_best_model(
    holdout: Holdout, workspace: Workspace, search: GridSearch
) -> DataFrame:
    """Rank the grid by its stored scores, refit and save the best model, and add ``test_auc_roc`` to its row."""
    spark = holdout.rows.sparkSession
    score_schema = (
        "run_id string, max_depth int, max_iter int, step_size double, auc_roc double"
    )
    ranking_df = aggregate_cv_results(
        create_results_table(
            spark, _load_stored_scores(holdout, workspace, search), score_schema
        ),
        ["run_id"],
    )
    cv_results = [row.asDict() for row in ranking_df.collect()]
    best_result = min(cv_results, key=lambda row: row["place"])
    best_params = GridPoint.of(best_result)
    model = load_or_fit(
        spark,
        workspace.model(search.name),
        f"{holdout.fingerprint} {best_params}",
        lambda: fit_gbt(holdout.train, holdout.features, **best_params._asdict()),
    )
    best_result["test_auc_roc"] = compute_holdout_auc(model, holdout.test)
    log.info(
        "%s: %s wins, with a test ROC AUC of %s",
        workspace.named(search.name),
        best_params,
        best_result["test_auc_roc"],
    )
    return create_results_table(
        spark,
        cv_results,
        ranking_df.drop("run_id").schema.add("test_auc_roc", "double"),
    )


def tune_gbt(
    table: TrainingTable,
    workspace: Workspace,
    search: GridSearch,
    checkpoint_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Cross-validate the grid on the training set, test the best model, and write and return the ranking.

    Rerunning with the same run id runs only the missing fits. Checkpoints are written to
    ``checkpoint_dir``, which defaults to the session's shared directory.
    """
    with checkpoints_in(table.spark, checkpoint_dir), cache_search_holdout(
        table, workspace, search, partitions
    ) as holdout:
        run_pending_fits(holdout, workspace, search)
        ranking_df = refit_and_report_best_model(holdout, workspace, search)
    tagged_df = with_run_metadata(
        ranking_df,
        workspace.run_id,
        sample_fraction=search.sample_fraction,
        num_folds=lit(search.num_folds),
        usable_rows=table.usable_rows,
    )
    report_df = tagged_df.select(
        *GridPoint._fields, *tagged_df.drop(*GridPoint._fields).columns
    )
    return write_report(
        report_df, workspace.report(f"{search.name}_results"), ["place"]
    )


def tune_gbt_full(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Search eight grid points with three-fold cross-validation on a 30% sample of the collisions."""
    workspace = Workspace.open(spark, output, run_id)
    return tune_gbt(
        load_training_collisions(spark, data_dir),
        workspace,
        PRESETS["full"],
        checkpoint_dir,
    )


def tune_gbt_light(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Search four grid points at the default step size with two-fold cross-validation on a 10% sample."""
    workspace = Workspace.open(spark, output, run_id)
    return tune_gbt(
        load_training_collisions(spark, data_dir),
        workspace,
        PRESETS["light"],
        checkpoint_dir,
    ).drop("step_size")
