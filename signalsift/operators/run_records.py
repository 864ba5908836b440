"""Queries over the metric records returned by ``parse_metric_files``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from signalsift.functions import measures
from signalsift.operators.tuning import rank_results
from signalsift.schema import RUN_MODEL_KEYS
from signalsift.sources.metric_records import CONFUSION_COUNTS_FIELD

METRICS = ("sample_fraction", "auc_roc", "auc_pr", "f1")
F1_TOLERANCE = 1e-9


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten the readable records for CSV export, with the columns in alphabetical order."""
    flat_df = records.filter("readable").withColumn(
        CONFUSION_COUNTS_FIELD, measures.format_cells_json(CONFUSION_COUNTS_FIELD)
    )
    return flat_df.select(*sorted([*RUN_MODEL_KEYS, *METRICS, CONFUSION_COUNTS_FIELD]))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each run and model, breaking ties by greatest file path.

    The output is also valid input, so new records can be merged incrementally into an earlier result.
    """
    latest = F.max(struct("written_at", "file_path", *METRICS)).alias("newest")
    latest_df = (
        records.dropna(subset=RUN_MODEL_KEYS).groupBy(*RUN_MODEL_KEYS).agg(latest)
    )
    return latest_df.select(
        *RUN_MODEL_KEYS,
        *(f"newest.{name}" for name in ("file_path", "written_at", *METRICS)),
    )


def build_leaderboard(records: DataFrame) -> DataFrame:
    """Rank each run's models by the ROC AUC of their latest records, adding ``place`` and ``gap_to_best``."""
    auc_df = (
        get_latest_records(records)
        .select(*RUN_MODEL_KEYS, "auc_roc")
        .filter(col("auc_roc").isNotNull())
    )
    best_auc = F.max("auc_roc").over(Window.partitionBy("run_id"))
    return rank_results(auc_df, "auc_roc", ["model"], ["run_id"]).withColumn(
        "gap_to_best", best_auc - col("auc_roc")
    )


def get_best_runs(records: DataFrame) -> DataFrame:
    """Return each model's record count and its record with the highest ROC AUC (batch or streaming)."""
    valid_df = records.dropna(subset=RUN_MODEL_KEYS).filter(col("auc_roc").isNotNull())
    best = F.min(
        struct((-col("auc_roc")).alias("shortfall"), "file_path", "run_id", "auc_roc")
    )
    return (
        valid_df.groupBy("model")
        .agg(count("*").alias("records"), best.alias("best"))
        .select(
            "model",
            "records",
            col("best.auc_roc").alias("best_auc_roc"),
            "best.run_id",
            "best.file_path",
        )
    )


def audit_f1(records: DataFrame) -> DataFrame:
    """Recompute weighted and positive-class F1 from each record's counts, and report which one matches its ``f1``."""
    recomputed_df = (
        records.select(
            "file_path",
            col("f1").alias("recorded_f1"),
            *measures.confusion_counts_from_cells(CONFUSION_COUNTS_FIELD),
        )
        .select(
            "file_path",
            measures.total_count().alias("test_rows"),
            "recorded_f1",
            measures.class_f1().alias("positive_f1"),
            measures.weighted_f1().alias("weighted_f1"),
        )
        .filter(col("test_rows") > 0)
    )
    match_exprs = (
        when(F.abs(col("recorded_f1") - col(f"{kind}_f1")) <= F1_TOLERANCE, kind)
        for kind in ("weighted", "positive")
    )
    return recomputed_df.withColumn("f1_kind", coalesce(*match_exprs, lit("neither")))
