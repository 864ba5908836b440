"""Run history reports built from metric records, grid search logs and scaling trials."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalsift.cluster import new_scratch_path
from signalsift.operators import run_records, search_log, speedup
from signalsift.operators.tuning import PRESETS
from signalsift.schema import RUN_MODEL_KEYS
from signalsift.sources.metric_records import parse_metric_files, read_metrics
from signalsift.sources.reports import write_report
from signalsift.sources.snapshots import SnapshotTable
from signalsift.sources.tables import load_table

log = logging.getLogger(__name__)


def summarize_runs(
    spark: SparkSession,
    folder: str,
    report: str,
    run_id: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Flatten a metrics directory into a CSV report, optionally filtered by ``run_id``, and return the report.

    Unreadable files are skipped. All of their paths are written to a second report, ``<report>-unreadable``.
    """
    records_df = read_metrics(spark, folder, multiline).persist()
    try:
        unreadable_df = records_df.filter(~col("readable")).select("file_path")
        unreadable_report = f"{report.rstrip('/')}-unreadable"
        if count := write_report(
            unreadable_df.distinct(), unreadable_report, ["file_path"]
        ).count():
            log.warning(
                "skipped %d files in %s that hold no complete JSON object; see %s",
                count,
                folder,
                unreadable_report,
            )
        filtered_df = (
            records_df if run_id is None else records_df.filter(col("run_id") == run_id)
        )
        return write_report(
            run_records.flatten_records(filtered_df),
            report,
            [*RUN_MODEL_KEYS, *run_records.METRICS],
        )
    finally:
        records_df.unpersist()


def merge_into_summary(summary: SnapshotTable, metric_files: DataFrame) -> DataFrame:
    """Upsert a batch of metric files into the summary and return the latest metrics per run and model.

    The merge is idempotent, and batches may arrive out of order. Previously merged files are never reread.
    """
    latest_df = run_records.get_latest_records(parse_metric_files(metric_files))
    if summary.version():
        latest_df = run_records.get_latest_records(
            summary.read().unionByName(latest_df)
        )
    summary.publish(latest_df)
    return summary.read()


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_metric_files(load_table(spark, data_dir, "metric_files"))


def read_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse top-level JSON files into typed rows with nested confusion counts, flagging unreadable files."""
    return _load_records(spark, data_dir).drop("written_at")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each run by the ROC AUC in their latest records."""
    return run_records.build_leaderboard(_load_records(spark, data_dir))


def audit_recorded_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's ``f1`` matches the weighted F1, the positive-class F1, or neither."""
    return run_records.audit_f1(_load_records(spark, data_dir))


def rank_search_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each logged search's parameter sets, best first; overwrite and return the CSV report at ``output``."""
    ranked_df = search_log.rank_grid_points(load_table(spark, data_dir, "fold_scores"))
    return write_report(
        ranked_df,
        output or new_scratch_path(spark, "searches"),
        [*search_log.SEARCH_KEYS, "place"],
    )


def pending_grid_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending fits for the logged full and light grid searches."""
    return search_log.find_pending_fits(
        load_table(spark, data_dir, "fold_scores"), PRESETS.values()
    )


def strong_scaling_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speedup and efficiency per core count at a fixed data size."""
    return speedup.compute_strong_scaling(load_table(spark, data_dir, "scaling_trials"))


def weak_scaling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative per-core throughput as data size and core count grow together."""
    return speedup.compute_weak_scaling(load_table(spark, data_dir, "scaling_trials"))


def partition_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest partition count per cluster and data size, and each count's slowdown relative to it."""
    return speedup.compute_partition_overhead(
        load_table(spark, data_dir, "scaling_trials")
    )
