"""Data quality checks and profiling for training and scored data, to run before relying on a model or metric."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode_outer,
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    try_divide,
    unix_seconds,
)

from signalsift.functions.literals import quoted
from signalsift.functions.validity import is_binary, is_finite
from signalsift.operators.learners import TREE_BINS
from signalsift.operators.metrics import auc_roc
from signalsift.schema import FEATURES, KEY, LABEL
from signalsift.sources.tables import create_results_table

SECONDS_PER_DAY = 86_400
# A quantile sketch of this size has a rank error of at most about 0.15% of the row count.
SKETCH_SIZE = 2_000
# Per-task sketches are first merged into this many groups, so that no single task receives them all.
SKETCH_GROUPS = 512


def label_distribution(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``share`` for every label value, including null and NaN."""
    counts_df = df.groupBy(LABEL).agg(count("*").alias("row_count"))
    return counts_df.withColumn(
        "share", col("row_count") / counts_df.agg(F.sum("row_count")).scalar()
    )


def compute_daily_class_balance(df: DataFrame) -> DataFrame:
    """Compute class counts per UTC day of ``recorded_at``, regardless of session time zone (batch or streaming)."""
    day = date_from_unix_date(
        floor(unix_seconds("recorded_at") / SECONDS_PER_DAY).cast("int")
    )
    valid_label_count = col("positives") + col("negatives")
    return (
        df.groupBy(day.alias("recorded_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(col(LABEL) == 1).alias("positives"),
            count_if(col(LABEL) == 0).alias("negatives"),
        )
        .withColumn("bad_labels", col("row_count") - valid_label_count)
        .withColumn("positive_share", try_divide("positives", valid_label_count))
    )


def _build_column_stats_expr(name: str) -> str:
    column = quoted(name)
    finite = f"if(abs({column}) < double('inf'), double({column}), null)"
    valid_count = (
        f"count_if({column} IN (0, 1))" if name == LABEL else f"count({finite})"
    )
    return (
        f"struct(count({column}) AS present, count_if(isnan({column})) AS nan_count, count({finite}) AS finite_count, "
        f"{valid_count} AS usable, min({finite}) AS min_value, max({finite}) AS max_value)"
    )


def profile_columns(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Profile the label and each feature for null, non-finite and constant values in a single pass."""
    column_names = [LABEL, *features]
    column_stats = expr(
        f"array({', '.join(map(_build_column_stats_expr, column_names))})"
    )
    row_count = col("row_count")
    return (
        df.agg(count("*").alias("row_count"), column_stats.alias("tallies"))
        .select("row_count", posexplode_outer("tallies").alias("position", "tally"))
        .select("row_count", "position", "tally.*")
        .select(
            lit(column_names)[col("position")].alias("column_name"),
            (row_count - col("present")).alias("null_count"),
            "nan_count",
            (col("present") - col("nan_count") - col("finite_count")).alias(
                "infinite_count"
            ),
            "finite_count",
            (row_count - col("usable")).alias("unusable_count"),
            "min_value",
            "max_value",
            coalesce(col("min_value") == col("max_value"), lit(False)).alias(
                "is_constant"
            ),
        )
    )


def profile_predictions(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count duplicate keys and invalid labels, predictions and scores per group, and flag whether AUC is defined."""
    row_count = count("*")
    has_score = is_finite("score")
    label = col(LABEL)
    return scored.groupBy(*groups).agg(
        row_count.alias("row_count"),
        (row_count - count_distinct(KEY)).alias("repeated_rows"),
        (row_count - count_if(is_binary(LABEL))).alias("bad_labels"),
        (row_count - count_if(is_binary("prediction"))).alias("bad_predictions"),
        (row_count - count_if(has_score)).alias("bad_scores"),
        (
            least(
                count_if(has_score & (label == 0)), count_if(has_score & (label == 1))
            )
            > 0
        ).alias("auc_defined"),
    )


def compute_bin_edges(
    valid_df: DataFrame, features: Sequence[str] = FEATURES, bins: int = TREE_BINS
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each feature. Every edge is an observed value."""
    sketches = map_from_arrays(
        lit(list(features)),
        array(*(kll_sketch_agg_double(name, SKETCH_SIZE) for name in features)),
    )
    edges = kll_sketch_get_quantile_double(
        "sketch", lit([index / bins for index in range(1, bins)])
    )
    return (
        valid_df.withColumn("sketch_group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(sketches.alias("sketches"))
        .select(explode_outer("sketches").alias("feature", "sketch"))
        .groupBy("feature")
        .agg(kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .select(
            "feature",
            kll_sketch_get_n_double("sketch").alias("row_count"),
            posexplode(edges),
        )
        .select(
            "feature",
            (col("pos") + 1).alias("edge_no"),
            "row_count",
            col("col").alias("edge"),
        )
    )


def compute_feature_auc(
    valid_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's exact univariate ROC AUC. Below 0.5, low values indicate the positive class."""
    scores_df = valid_df.select(
        LABEL, posexplode(array(*features)).alias("feature_no", "score")
    )
    lookup_rows = (
        {"feature_no": index, "feature": name} for index, name in enumerate(features)
    )
    return (
        create_results_table(
            valid_df.sparkSession, lookup_rows, "feature_no int, feature string"
        )
        .join(auc_roc(scores_df, ["feature_no"]), "feature_no", "left")
        .drop("feature_no")
        .fillna(0, ["positives", "negatives"])
    )
