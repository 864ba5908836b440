"""Benchmarks of gradient-boosted tree training across partition counts, data sizes and core counts."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from signalsift.cluster import override_shuffle_partitions
from signalsift.operators.holdout import (
    TrainingTable,
    cache_holdout,
    read_training_table,
)
from signalsift.operators.learners import fit_gbt
from signalsift.operators.speedup import WEAK_SCALING_PARTITIONS
from signalsift.operators.tuning import compute_holdout_auc
from signalsift.plans.inputs import load_training_collisions
from signalsift.sources.reports import write_report
from signalsift.sources.tables import create_results_table
from signalsift.sources.workspace import Workspace

log = logging.getLogger(__name__)

TRIAL_TREES = 30
PARTITION_COUNTS = (16, 32, 64)
FIXED_FRACTION = 0.1
SWEEP_FRACTIONS = (0.05, 0.1, 0.2)

_TRIAL_SCHEMA = (
    "run_id string, experiment string, master string, shuffle_partitions int, sample_fraction double, "
    "usable_rows bigint, train_rows bigint, test_rows bigint, fit_seconds double, eval_seconds double, auc_roc double"
)


class Trial(NamedTuple):
    """Configuration for a single benchmark trial."""

    experiment: str
    shuffle_partitions: int
    sample_fraction: float


def run_trial(
    table: TrainingTable, run_id: str, trial: Trial, trees: int = TRIAL_TREES
) -> dict:
    """Time one model fit and its evaluation, excluding loading, splitting and caching."""
    spark = table.spark
    num_partitions = trial.shuffle_partitions
    with cache_holdout(
        table, trial.sample_fraction, partitions=num_partitions
    ) as holdout, override_shuffle_partitions(spark, num_partitions):
        fit_start = time.perf_counter()
        model = fit_gbt(
            holdout.train, holdout.features, max_iter=trees, keep_partitions=True
        )
        fit_end = time.perf_counter()
        auc_roc = compute_holdout_auc(model, holdout.test)
        eval_end = time.perf_counter()
    log.info(
        "%s: fitted %d rows in %.1f s", trial, holdout.train_rows, fit_end - fit_start
    )
    return {
        "run_id": run_id,
        "master": spark.sparkContext.master,
        **trial._asdict(),
        "usable_rows": table.usable_rows,
        "train_rows": holdout.train_rows,
        "test_rows": holdout.test_rows,
        "fit_seconds": fit_end - fit_start,
        "eval_seconds": eval_end - fit_end,
        "auc_roc": auc_roc,
    }


def _write_results(
    spark: SparkSession, workspace: Workspace, results: list[dict]
) -> DataFrame:
    sort_cols = ["experiment", "master", "shuffle_partitions", "sample_fraction"]
    return write_report(
        create_results_table(spark, results, _TRIAL_SCHEMA),
        workspace.report("scaling_results"),
        sort_cols,
    )


def sweep_partitions_and_size(
    table: TrainingTable,
    workspace: Workspace,
    partition_counts: Iterable[int] = PARTITION_COUNTS,
    fractions: Iterable[float] = SWEEP_FRACTIONS,
    trees: int = TRIAL_TREES,
) -> DataFrame:
    """Sweep partition count, then data size, holding the other fixed; write and return the report."""
    trials = [
        *(Trial("partitions", count, FIXED_FRACTION) for count in partition_counts),
        *(Trial("size", WEAK_SCALING_PARTITIONS, fraction) for fraction in fractions),
    ]
    results = [run_trial(table, workspace.run_id, trial, trees) for trial in trials]
    return _write_results(table.spark, workspace, results)


def sweep_clusters(
    session_factory: Callable[[str], SparkSession],
    masters: Sequence[str],
    table_path: str,
    workspace: Workspace,
    partition_counts: Sequence[int] = PARTITION_COUNTS,
    fractions: Sequence[float] = SWEEP_FRACTIONS,
    trees: int = TRIAL_TREES,
) -> DataFrame:
    """Run strong and weak scaling trials on each cluster, with one fraction per master; write and return the report.

    ``session_factory`` creates a session for a master. Each is stopped before the next starts; the last stays active.
    """
    if not masters or len(masters) != len(fractions):
        raise ValueError("give one sample fraction for each master")
    results, spark = [], None
    for master, fraction in zip(masters, fractions):
        if spark:
            spark.stop()
        spark = session_factory(master)
        table = read_training_table(spark, table_path)
        trials = [
            *(Trial("strong", count, FIXED_FRACTION) for count in partition_counts),
            Trial("weak", WEAK_SCALING_PARTITIONS, fraction),
        ]
        results += [
            run_trial(table, workspace.run_id, trial, trees) for trial in trials
        ]
    return _write_results(spark, workspace, results)


def scaling_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Measure fit time, evaluation time and ROC AUC on the collisions at three partition counts and three sizes."""
    return sweep_partitions_and_size(
        load_training_collisions(spark, data_dir), Workspace.open(spark, output, run_id)
    )
