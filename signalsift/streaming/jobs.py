"""Streaming jobs. Each takes a streaming DataFrame, starts a query and returns it.

No job sets a watermark. State is limited to a few counters per day or model regardless of input
size, so late-arriving rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    floor,
    histogram_numeric,
    inline,
    lit,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from signalsift.functions import measures
from signalsift.functions.validity import all_finite
from signalsift.operators import curves, metrics
from signalsift.operators.columns import with_positive_score
from signalsift.operators.linear_scoring import score_linear
from signalsift.operators.profiling import compute_daily_class_balance
from signalsift.operators.run_records import get_best_runs
from signalsift.schema import RAW_SCHEMA, KEY, LABEL, RUN_MODEL_KEYS
from signalsift.sources.deliveries import parse_lines
from signalsift.sources.metric_records import parse_metric_files
from signalsift.sources.tables import read_labelled_table, normalize_partition_label
from signalsift.streaming.sinks import StreamOutput

# Probabilities less than 0.001 apart may share a bin. A power of two makes the bin edges exact.
PROBABILITY_BINS = 1024

SCORE_SCHEMA = "collision_id bigint, model_name string, raw_score double, probability double, prediction double"


def ingest_lines(lines: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Parse ``file_name, line_text`` and append each line exactly once to a label-partitioned table."""
    return output.append(
        normalize_partition_label(parse_lines(lines.select("file_name", "line_text"))),
        LABEL,
    )


def get_ingested_counts(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Count total rows and rows with all-finite features per file and label in the ``ingest_lines`` output."""
    ingested_df = read_labelled_table(
        spark, output.table, StructType.fromDDL(f"file_name string, {RAW_SCHEMA}")
    )
    return ingested_df.groupBy("file_name", LABEL).agg(
        count("*").alias("row_count"), count_if(all_finite()).alias("complete_rows")
    )


def score_collisions(
    collisions: DataFrame, linear_models: DataFrame, output: StreamOutput
) -> StreamingQuery:
    """Score collisions with the latest logistic regression model as of stream start and append the results."""
    latest_model = (
        linear_models.filter(col("kind") == "logreg")
        .orderBy(desc("model_name"))
        .limit(1)
    )
    scored_df = score_linear(collisions, latest_model, [KEY])
    return output.append(scored_df.select(KEY, *scored_df.drop(KEY).columns))


def track_class_balance(collisions: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Maintain running class counts per day."""
    return output.keep_current(
        compute_daily_class_balance(collisions), ["recorded_day"]
    )


def track_f1(predictions: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Maintain confusion matrix counts, positive-class F1 and weighted F1 per run and model."""
    f1_cols = {
        "positive_f1": measures.class_f1(),
        "weighted_f1": measures.weighted_f1(),
    }
    return output.keep_current(
        metrics.compute_confusion_cells(predictions, RUN_MODEL_KEYS).withColumns(
            f1_cols
        ),
        RUN_MODEL_KEYS,
    )


def track_roc_auc(scores: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Maintain an approximate ROC AUC per run and model, computed from a probability histogram."""
    valid_scores = metrics.filter_valid_scores(with_positive_score(scores)).filter(
        col("score").between(0, 1)
    )
    bin_index = floor(col("score") * PROBABILITY_BINS).cast("double")
    # The histogram has capacity for every bin, so it only merges equal values and stays exact.
    histograms = (
        histogram_numeric(when(col(LABEL) == y, bin_index), lit(PROBABILITY_BINS + 1))
        for y in (0, 1)
    )
    state_df = valid_scores.groupBy(*RUN_MODEL_KEYS).agg(
        array(*histograms).alias("by_label")
    )

    def estimate_auc(updates_df: DataFrame) -> DataFrame:
        row_count = col("y").cast("long")
        label = col(LABEL)
        histogram = (
            updates_df.select(
                *RUN_MODEL_KEYS, posexplode("by_label").alias(LABEL, "bins")
            )
            .select(*RUN_MODEL_KEYS, LABEL, inline("bins"))
            .groupBy(*RUN_MODEL_KEYS, F.round("x").alias("score"))
            .agg(
                F.sum(row_count * label).alias("new_tp"),
                F.sum(row_count * (1 - label)).alias("new_fp"),
            )
        )
        auc_df = curves.curve_areas(
            curves.curve_from_histogram(histogram, RUN_MODEL_KEYS), RUN_MODEL_KEYS
        )
        return auc_df.select(*RUN_MODEL_KEYS, "positives", "negatives", "auc_roc")

    return output.keep_current(state_df, RUN_MODEL_KEYS, estimate_auc)


def track_best_runs(metric_files: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Maintain the best run per model, skipping malformed metric files."""
    return output.keep_current(
        get_best_runs(parse_metric_files(metric_files)), ["model"]
    )
