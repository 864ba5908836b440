"""Model retraining and champion/challenger promotion using an out-of-time test set."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit

from signalsift.cluster import checkpoint, repartition_small_scan
from signalsift.functions.validity import is_valid_training_row
from signalsift.operators import metrics
from signalsift.operators.holdout import choose_num_partitions
from signalsift.operators.learners import Learner, fit_gbt, score
from signalsift.operators.model_scoring import score_models
from signalsift.operators.sampling import materialized
from signalsift.plans.inputs import load_collisions, load_saved_model_tables
from signalsift.plans.scoring import model_names
from signalsift.schema import FEATURES, KEY, LABEL
from signalsift.sources.metric_records import write_record
from signalsift.sources.saved_models import save_model
from signalsift.sources.tables import create_results_table
from signalsift.sources.workspace import Workspace

log = logging.getLogger(__name__)

CUT_OFF = datetime(2025, 10, 1, tzinfo=UTC)
CHALLENGER = {"role": "challenger", "model_name": "gbt"}


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    cut_off: datetime = CUT_OFF,
    learner: Learner = fit_gbt,
) -> DataFrame:
    """Train a challenger on collisions before ``cut_off``; evaluate it and all saved models from ``cut_off`` onward.

    The model with the highest ROC AUC is marked ``promoted``; ties prefer saved models, then the first by name.
    The challenger is trained only if the training set has both classes, and a model is promoted only if the test
    set has both. The challenger and the promotion decision are saved to the workspace.
    """
    workspace = Workspace.open(spark, output, run_id)
    collisions_df = load_collisions(spark, data_dir)
    model_keys = list(CHALLENGER)
    is_valid = is_valid_training_row()
    is_before_cut_off = col("recorded_at") < lit(cut_off)
    counts = collisions_df.agg(
        (count("*") - count_if(is_valid)).alias("unusable_rows"),
        count_if(is_valid & is_before_cut_off.isNull()).alias("undated_rows"),
        count_if(is_valid & is_before_cut_off).alias("train_rows"),
        count_if(is_valid & is_before_cut_off & (col(LABEL) == 1)).alias(
            "train_positives"
        ),
        count_if(is_valid & ~is_before_cut_off).alias("test_rows"),
    ).first()
    log.warning(
        "left out %d unusable and %d undated rows",
        counts.unusable_rows,
        counts.undated_rows,
    )
    train_df, test_df = (
        collisions_df.filter(is_valid & in_split).select(KEY, LABEL, *FEATURES)
        for in_split in (is_before_cut_off, ~is_before_cut_off)
    )

    model_tables = load_saved_model_tables(spark, data_dir)
    test_df = repartition_small_scan(test_df, KEY)
    candidates_df = model_names(*model_tables).select(
        lit("saved").alias("role"), "model_name"
    )
    scored_df = score_models(test_df, *model_tables, [LABEL]).select(
        lit("saved").alias("role"), "model_name", LABEL, "raw_score"
    )
    if 0 < counts.train_positives < counts.train_rows:
        with materialized(
            train_df, choose_num_partitions(spark, counts.train_rows), KEY
        ) as materialized_train_df:
            challenger = learner(materialized_train_df, FEATURES)
        save_model(spark, challenger, workspace.model(CHALLENGER["model_name"]))
        candidates_df = candidates_df.union(
            create_results_table(spark, [CHALLENGER], candidates_df.schema)
        )
        scored_df = scored_df.union(
            score(challenger, test_df).select(
                *map(lit, CHALLENGER.values()), LABEL, "raw_score"
            )
        )

    checkpointed_df = checkpoint(scored_df.withColumnRenamed("raw_score", "score"))
    auc_df = metrics.compute_with_sized_shuffle(
        metrics.auc_roc, checkpointed_df, model_keys
    )
    results_df = checkpoint(
        metrics.combine_group_results(
            model_keys, candidates_df, auc_df.select(*model_keys, "auc_roc")
        )
    )
    best_model = (
        results_df.dropna(subset="auc_roc")
        .orderBy(desc("auc_roc"), col("role") != "saved", "model_name")
        .first()
    )
    decision = {
        "run_id": workspace.run_id,
        "cut_off": cut_off.isoformat(),
        "promoted": best_model and best_model.asDict(),
    }
    write_record(spark, workspace.promotion, {**decision, **counts.asDict()})
    is_promoted = (
        (col("role") == best_model.role) & (col("model_name") == best_model.model_name)
        if best_model
        else lit(False)
    )
    row_count_cols = (
        lit(counts[name]).cast("long").alias(name)
        for name in ("train_rows", "test_rows")
    )
    return results_df.select(
        *model_keys, *row_count_cols, "auc_roc", is_promoted.alias("promoted")
    )
