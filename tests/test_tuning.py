from itertools import product

import numpy as np
import pandas as pd
import pytest

from signalsift.operators import tuning as tuning_operators
from signalsift.operators.holdout import cache_holdout
from signalsift.operators.learners import fit_gbt, score
from signalsift.operators.search_log import find_pending_fits
from signalsift.operators.tuning import (
    PRESETS,
    GridSearch,
    aggregate_cv_results,
    build_param_grid,
    compute_staged_scores,
)
from signalsift.plans import tuning
from signalsift.plans.inputs import load_training_collisions
from signalsift.sources import files
from signalsift.sources.fold_scores import read_fold_scores
from signalsift.sources.saved_models import load_model
from signalsift.sources.workspace import Workspace
from tests.support import create_df, get_single_csv

TINY_SEARCH = GridSearch(
    "tiny", 0.8, 2, build_param_grid(max_depth=(1, 2), max_iter=(2, 3))
)


def test_presets():
    assert [(len(search.grid), len(search.fits())) for search in PRESETS.values()] == [
        (8, 24),
        (4, 8),
    ]
    assert PRESETS["light"].grid == (
        (4, 20, 0.1),
        (4, 30, 0.1),
        (5, 20, 0.1),
        (5, 30, 0.1),
    )


def test_staged_scores_match_separately_fitted_models(spark, small_data):
    with cache_holdout(load_training_collisions(spark, small_data)) as data:
        models = {
            num_trees: fit_gbt(data.train, max_iter=num_trees, max_depth=2)
            for num_trees in (2, 5)
        }
        staged = compute_staged_scores(models[5], data.test, list(models)).toPandas()
        for num_trees, model in models.items():
            expected = score(model, data.test).toPandas().raw_score
            assert np.allclose(
                staged.score[staged.max_iter == num_trees], expected, rtol=0, atol=1e-12
            )


def test_ranking_breaks_ties_by_smaller_model_and_sorts_null_means_last(spark):
    scores = {
        "run_id": "r1",
        "max_depth": [5, 5, 5, 4, 4, 4, 3, 6, 6],
        "max_iter": 1,
        "step_size": 0.1,
        "auc_roc": [0.1, 0.2, 0.3, 0.3, 0.2, 0.1, None, 0.9, None],
    }
    ranked = (
        aggregate_cv_results(create_df(spark, scores), ["run_id"])
        .sort("place")
        .collect()
    )
    assert [row.max_depth for row in ranked] == [6, 4, 5, 3]


def test_light_search_saves_and_evaluates_best_model(spark, medium_data, tmp_path):
    ranking = tuning.tune_gbt_light(spark, medium_data, str(tmp_path), "r1").toPandas()
    assert (
        list(ranking.place) == [1, 2, 3, 4]
        and ranking.metric_auc_roc_mean.is_monotonic_decreasing
    )
    assert ranking.metric_auc_roc_mean.between(0.66, 0.96).all()
    assert list(ranking.test_auc_roc.between(0.66, 0.96)) == [True, False, False, False]
    saved = load_model(spark, str(tmp_path / "models" / "gbt_cv_light_r1")).stages[-1]
    assert (saved.getMaxDepth(), saved.getNumTrees) == (
        ranking.max_depth[0],
        ranking.max_iter[0],
    )
    assert list(
        pd.read_csv(
            get_single_csv(tmp_path / "reports" / "gbt_cv_light_results_r1")
        ).place
    ) == [1, 2, 3, 4]


def test_full_search_evaluates_eight_distinct_models_and_uses_given_checkpoint_dir(
    spark, medium_data, tmp_path, monkeypatch
):
    checkpoint_dirs = set()

    def fit_gbt_spy(train, *args, **kwargs):
        checkpoint_dirs.add(spark.sparkContext.getCheckpointDir())
        return fit_gbt(train, *args, **kwargs)

    monkeypatch.setattr(tuning_operators, "fit_gbt", fit_gbt_spy)
    ranking = tuning.tune_gbt_full(
        spark, medium_data, str(tmp_path), "r1", str(tmp_path / "given")
    ).toPandas()
    grid_points = list(zip(ranking.max_depth, ranking.max_iter, ranking.step_size))
    assert sorted(grid_points) == list(product((4, 5), (30, 50), (0.05, 0.1)))
    assert set(zip(ranking.sample_fraction, ranking.num_folds)) == {(0.3, 3)}
    means = ranking.metric_auc_roc_mean
    assert (
        list(ranking.place) == list(range(1, 9))
        and means.is_monotonic_decreasing
        and means.is_unique
    )
    assert (
        means.between(0.77, 0.92).all()
        and list(ranking.test_auc_roc.between(0.77, 0.92)) == [True] + [False] * 7
    )
    saved = load_model(spark, str(tmp_path / "models" / "gbt_cv_r1")).stages[-1]
    assert (saved.getMaxDepth(), saved.getNumTrees, saved.getStepSize()) == grid_points[
        0
    ]
    assert all(
        str(tmp_path / "given") in checkpoint_dir for checkpoint_dir in checkpoint_dirs
    )
    assert str(tmp_path) not in spark.sparkContext.getCheckpointDir()


def test_resumed_search_skips_completed_fits(spark, small_data, tmp_path, monkeypatch):
    collisions_df = load_training_collisions(spark, small_data)
    workspace = Workspace(str(tmp_path), "r1")
    log_dir = workspace.search_log(TINY_SEARCH.name)
    with tuning.cache_search_holdout(collisions_df, workspace, TINY_SEARCH) as data:
        assert tuning.run_pending_fits(data, workspace, TINY_SEARCH, max_fits=3) == 5
    # Simulate a crash partway through writing the fourth score.
    files.write_text(
        spark,
        f"{log_dir}/depth2-trees3-step0.1-fold0.json",
        '{"run_id": "r1", "num_folds": 2, "max_de',
    )
    assert (
        find_pending_fits(read_fold_scores(spark, log_dir), [TINY_SEARCH]).count() == 5
    )

    resumed = tuning.tune_gbt(collisions_df, workspace, TINY_SEARCH).toPandas()
    scores = read_fold_scores(spark, log_dir).toPandas()
    assert (
        sorted(scores.attempt) == [1] * 3 + [2] * 5 and scores.finished_at.notna().all()
    )
    assert (scores.groupby("fold").validation_rows.nunique() == 1).all()
    uninterrupted = tuning.tune_gbt(
        collisions_df, Workspace(str(tmp_path / "other"), "r1"), TINY_SEARCH
    ).toPandas()
    pd.testing.assert_frame_equal(resumed, uninterrupted)

    for module in (tuning, tuning_operators):
        monkeypatch.setattr(
            module, "fit_gbt", lambda *_, **__: pytest.fail("nothing is left to fit")
        )
    pd.testing.assert_frame_equal(
        tuning.tune_gbt(collisions_df, workspace, TINY_SEARCH).toPandas(), resumed
    )
