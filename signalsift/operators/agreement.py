"""Pairwise agreement metrics that show whether the models in a run make the same errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from signalsift.operators.metrics import filter_valid_predictions
from signalsift.schema import KEY, LABEL

# Maps each count column to (model A is correct, model B is correct).
OUTCOMES = {
    "both_right": (True, True),
    "only_a_right": (True, False),
    "only_b_right": (False, True),
    "both_wrong": (False, False),
}


def model_agreement(predictions: DataFrame) -> DataFrame:
    """Compute outcome counts and the agreement rate per run and model pair, over the collisions both models scored.

    To avoid a self-join, each collision is aggregated into a pattern of predictions, one per model, and
    the patterns are counted. Models are then compared on only the few distinct patterns in each run.
    """
    outcome = struct(
        "model", "prediction", (col("prediction") == col(LABEL)).alias("is_right")
    )
    pattern_counts = (
        filter_valid_predictions(predictions)
        .groupBy("run_id", KEY)
        .agg(sort_array(collect_set(outcome)).alias("verdicts"))
        .groupBy("run_id", "verdicts")
        .agg(count("*").alias("collisions"))
    )
    remaining_outcomes = F.slice("verdicts", col("position") + 2, size("verdicts"))
    model_pairs = pattern_counts.select(
        "*", posexplode("verdicts").alias("position", "a")
    ).select("run_id", "collisions", "a", explode(remaining_outcomes).alias("b"))
    a = col("a")
    b = col("b")
    collisions = col("collisions")
    outcome_counts = [
        F.sum(
            when(
                (a["is_right"] == a_correct) & (b["is_right"] == b_correct), collisions
            ).otherwise(0)
        ).alias(name)
        for name, (a_correct, b_correct) in OUTCOMES.items()
    ]
    agreement_count = F.sum(
        when(a["prediction"] == b["prediction"], collisions).otherwise(0)
    )
    return model_pairs.groupBy(
        "run_id", a["model"].alias("model_a"), b["model"].alias("model_b")
    ).agg(*outcome_counts, (agreement_count / F.sum(collisions)).alias("agreement"))
