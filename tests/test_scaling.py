import pandas as pd
import pytest

from signalsift.plans import scaling
from signalsift.plans.inputs import load_training_collisions
from signalsift.sources.workspace import Workspace
from tests.support import get_single_csv, is_within_sampling_error


@pytest.fixture
def partitions_fitted(monkeypatch):
    partition_counts = []
    original_fit_gbt = scaling.fit_gbt

    def spy_fit_gbt(train_df, *args, **kwargs):
        partition_counts.append(train_df.rdd.getNumPartitions())
        return original_fit_gbt(train_df, *args, **kwargs)

    monkeypatch.setattr(scaling, "fit_gbt", spy_fit_gbt)
    return partition_counts


def test_sweep_runs_all_trials_and_restores_spark_conf(
    spark, medium_data, tmp_path, partitions_fitted
):
    table = load_training_collisions(spark, medium_data)
    original_conf = spark.conf.getAll
    rows = scaling.sweep_partitions_and_size(
        table, Workspace(str(tmp_path), "r1"), [2, 5], [0.2], trees=2
    ).collect()
    assert spark.conf.getAll == original_conf and partitions_fitted == [2, 5, 32]
    trials = [
        (row.experiment, row.shuffle_partitions, row.sample_fraction) for row in rows
    ]
    assert trials == [("partitions", 2, 0.1), ("partitions", 5, 0.1), ("size", 32, 0.2)]
    for row in rows:
        assert is_within_sampling_error(
            row.train_rows, row.usable_rows, 0.8 * row.sample_fraction
        )
        assert is_within_sampling_error(
            row.test_rows, row.usable_rows, 0.2 * row.sample_fraction
        )
        assert row.fit_seconds > 0 and row.eval_seconds > 0 and row.auc_roc > 0.66
        assert row.master == spark.sparkContext.master
    assert (
        len(pd.read_csv(get_single_csv(tmp_path / "reports" / "scaling_results_r1")))
        == 3
    )


def test_default_sweep_runs_six_trials_with_thirty_trees(
    spark, small_data, tmp_path, monkeypatch
):
    trials = []

    def fake_run_trial(table, run_id, trial, trees):
        trials.append((*trial, trees))
        return trial._asdict()

    monkeypatch.setattr(scaling, "run_trial", fake_run_trial)
    assert scaling.scaling_sweep(spark, small_data, str(tmp_path)).count() == 6
    assert trials == [
        *(("partitions", count, 0.1, 30) for count in (16, 32, 64)),
        *(("size", 32, fraction, 30) for fraction in (0.05, 0.1, 0.2)),
    ]
