"""Tests for physical plan properties that determine scalability on a large cluster."""

import re

import pytest

from signalsift.operators import metrics
from signalsift.operators.columns import with_positive_score
from signalsift.plans import evaluation, features, history, ingest
from signalsift.sources.tables import load_table
from tests.support import get_executed_plan


def names(plan):
    return plan.__name__


def test_exact_curve_reuses_exchange_and_prunes_columns(spark, small_data):
    plan = get_executed_plan(evaluation.pr_auc(spark, small_data))
    assert (
        plan.count("FileScan") == 1 and "ReusedExchange" in plan and "Join" not in plan
    )
    assert "probability" not in plan and "collision_id" not in plan


def test_auc_and_confusion_counts_use_single_scan(spark, small_data):
    scored = with_positive_score(
        load_table(spark, small_data, "predictions"), "raw_prediction"
    )
    plan = get_executed_plan(metrics.evaluate_predictions(scored, ["run_id", "model"]))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_metrics_json_is_parsed_once(spark, small_data):
    assert (
        get_executed_plan(history.model_leaderboard(spark, small_data)).count(
            "from_json"
        )
        == 1
    )


def test_label_filter_prunes_partitions(spark, small_data, tmp_path):
    signal_df = ingest.store_by_label(spark, small_data, str(tmp_path)).filter(
        "label = 1"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*label#\d+ = 1\.0", get_executed_plan(signal_df)
    )
