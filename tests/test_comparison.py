import json

import pandas as pd
import pytest

from signalsift.cluster import checkpoints_in
from signalsift.operators.holdout import build_training_table
from signalsift.operators.learners import fit_baseline_logreg
from signalsift.plans.baseline import compare_baselines
from signalsift.plans.inputs import load_training_collisions
from signalsift.sources.workspace import Workspace
from tests.support import FAST_MODELS, get_single_csv, weighted_f1


@pytest.mark.parametrize("size", [501, 300_000])
def test_baselines_are_evaluated_on_exact_stratified_20_percent_holdout(
    spark, small_data, tmp_path, size
):
    table = load_training_collisions(spark, small_data)
    workspace = Workspace(str(tmp_path), "r1")
    models = {
        "baseline_logreg": fit_baseline_logreg,
        "baseline_forest": FAST_MODELS["random_forest"],
    }
    rows = compare_baselines(table, workspace, size, models).collect()
    assert list(
        pd.read_csv(get_single_csv(tmp_path / "reports" / "baseline_r1")).model
    ) == sorted(models)
    positive_counts = set()
    for row in rows:
        (tn, fp), (fn, tp) = json.loads(row.confusion_matrix)
        assert row.n_rows == min(size, table.usable_rows)
        assert row.test_rows == tn + fp + fn + tp == (row.n_rows + 4) // 5
        assert row.f1 == pytest.approx(2 * tp / (2 * tp + fp + fn))
        assert row.train_seconds > 0 and row.auc_roc > 0.7
        positive_counts.add(tp + fn)
    assert len(positive_counts) == 1
