"""Model diagnostics: probability calibration and significance tests for AUC differences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from signalsift.cluster import checkpoint, get_shuffle_partitions
from signalsift.operators.curves import exact_curve
from signalsift.operators.joins import SizedTable, lookup, checkpoint_and_measure
from signalsift.operators.metrics import filter_valid_scores
from signalsift.schema import KEY, LABEL

MIN_PROBABILITY = 1e-15
# Standard errors that a difference must exceed to be significant at the 5% level.
CRITICAL_VALUE = 1.96

_MODEL_PAIR_KEYS = ("run_id", "model_a", "model_b")
# Rows with tied scores are joined in salted chunks, sized so that an average task processes this many.
_CHUNKS_PER_TASK = 8


def compute_calibration(
    scored_df: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean probability and observed positive rate per equal-width bin of a probability ``score``.

    ``brier_score``, ``log_loss`` and ``calibration_error`` are group-level metrics, repeated in each bin.
    """
    probability = col("score")
    label = col(LABEL)
    row_count = col("row_count")
    true_class_probability = greatest(
        when(label == 1, probability).otherwise(1 - probability), lit(MIN_PROBABILITY)
    )
    group_window = Window.partitionBy(*group_cols)
    return (
        filter_valid_scores(scored_df)
        .filter(probability.between(0, 1))
        .groupBy(
            *group_cols,
            least(floor(bins * probability), lit(bins - 1)).cast("int").alias("bin_no"),
        )
        .agg(
            count("*").alias("row_count"),
            avg(probability).alias("mean_probability"),
            avg(label).alias("positive_share"),
            avg((probability - label) ** 2).alias("brier_score"),
            avg(-log(true_class_probability)).alias("log_loss"),
            F.abs(avg(probability) - avg(label)).alias("calibration_error"),
        )
        .withColumns(
            {
                name: F.sum(row_count * col(name)).over(group_window)
                / F.sum(row_count).over(group_window)
                for name in ("brier_score", "log_loss", "calibration_error")
            }
        )
    )


def _pair_model_scores(predictions: DataFrame) -> DataFrame:
    """Return ``score_a`` and ``score_b`` per collision and model pair that scored it. Assumes few models per run."""
    scores = sort_array(collect_set(struct("model", "score")))
    remaining_scores = F.slice("scores", col("position") + 2, size("scores"))
    return (
        filter_valid_scores(predictions)
        .groupBy("run_id", KEY, LABEL)
        .agg(scores.alias("scores"))
        .select("*", posexplode("scores").alias("position", "a"))
        .select("*", explode(remaining_scores).alias("b"))
        .filter("a.model < b.model")
        .select("run_id", "a.model", "b.model", KEY, LABEL, "a.score", "b.score")
        .toDF(*_MODEL_PAIR_KEYS, KEY, LABEL, "score_a", "score_b")
    )


def _compute_placements(paired_df: DataFrame) -> DataFrame:
    """Compute the unnormalised placement (``wins``) and row count (``tied``) per pair, ``side``, class and score."""
    unpivoted_df = paired_df.select(
        *_MODEL_PAIR_KEYS,
        LABEL,
        posexplode(array("score_a", "score_b")).alias("side", "score"),
    )
    class_placements = expr(
        "stack(2, false, new_fp, tp - new_tp / 2, true, new_tp, negatives - fp + new_fp / 2)"
    )
    return (
        exact_curve(unpivoted_df, [*_MODEL_PAIR_KEYS, "side"])
        .select(
            *_MODEL_PAIR_KEYS,
            "side",
            "score",
            class_placements.alias("is_signal", "tied", "wins"),
        )
        .filter("tied > 0")
    )


def _join_placements(paired_df: DataFrame, placements_df: DataFrame) -> DataFrame:
    """Return the model pair, ``is_signal``, ``wins_a`` and ``wins_b`` for each collision scored by both models.

    Most scores occur in few rows, so only hot keys are salted. Each hot key fills more than one chunk of a task,
    so the number of hot keys is bounded by the shuffle partition count, regardless of the row count.
    """
    # Wrapping the join keys in a struct makes the join null-safe.
    group_key = struct(*_MODEL_PAIR_KEYS, "is_signal")
    df = paired_df.withColumn("is_signal", col(LABEL) == 1).withColumn(
        "group", group_key
    )
    rows_per_salt = 1 + paired_df.count() // (
        _CHUNKS_PER_TASK * get_shuffle_partitions(paired_df.sparkSession)
    )
    placements_df = placements_df.withColumns(
        {"group": group_key, "salts": ceil(col("tied") / rows_per_salt)}
    )
    hot_keys = checkpoint_and_measure(
        placements_df.filter("salts > 1").select(
            struct("group", "side", "score").alias("point"), "salts"
        )
    )
    for side, suffix in enumerate("ab"):
        point_key = struct(
            "group", lit(side).alias("side"), col(f"score_{suffix}").alias("score")
        )
        df = (
            lookup(df.withColumn("point", point_key), hot_keys, "point", col(KEY))
            .withColumn(
                f"salt_{suffix}", pmod(xxhash64(KEY), coalesce("salts", lit(1)))
            )
            .drop("point", "salts")
        )

    replicated_df = placements_df.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    for side, suffix in enumerate("ab"):
        # Put the score first so the sort-merge join rarely has to compare strings.
        join_keys = [f"score_{suffix}", f"salt_{suffix}", "group"]
        wins_df = (
            replicated_df.filter(col("side") == side)
            .select("score", "salt", "group", "wins")
            .toDF(*join_keys, f"wins_{suffix}")
        )
        df = lookup(df, SizedTable(wins_df, is_small=False), join_keys)
    return df.select("group.*", "wins_a", "wins_b")


def compute_auc_differences(predictions: DataFrame) -> DataFrame:
    """Run DeLong's test for each pair of models in a run, on the collisions scored by both.

    A collision's placement value (the fraction of the opposite class it is correctly ranked against) is derived from
    the exact curve, which avoids a pairwise join of collisions.
    """
    paired_df = checkpoint(_pair_model_scores(predictions))
    placements_df = _join_placements(
        paired_df, checkpoint(_compute_placements(paired_df))
    )
    is_signal = col("is_signal")
    wins_diff = col("wins_a") - col("wins_b")
    positives = count_if(is_signal)
    negatives = count_if(~is_signal)
    num_pairs = positives.cast("double") * negatives
    unscaled_std_error = sqrt(
        positives * var_samp(when(is_signal, wins_diff))
        + negatives * var_samp(when(~is_signal, wins_diff))
    )
    return placements_df.groupBy(*_MODEL_PAIR_KEYS).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        *(
            try_divide(F.sum(when(is_signal, col(f"wins_{suffix}"))), num_pairs).alias(
                f"auc_{suffix}"
            )
            for suffix in "ab"
        ),
        try_divide(unscaled_std_error, num_pairs).alias("std_error"),
        (
            F.abs(F.sum(when(is_signal, wins_diff)))
            > CRITICAL_VALUE * unscaled_std_error
        ).alias("significant"),
    )
