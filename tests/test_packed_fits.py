"""Tests comparing tree models trained on packed rows with MLlib's implementations. All data is synthetic."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from signalsift.cluster import ensure_checkpoint_dir
from signalsift.operators import binned_rows, learners, tree_growing, tuning
from signalsift.operators.holdout import build_training_table
from signalsift.schema import FEATURES
from signalsift.sources.saved_models import (
    load_model,
    save_model,
    build_tree_node_table,
)
from tests.support import FAST_MODELS, get_executed_plan, create_df, pairwise_auc

NUM_ROWS = 12_000
TREE_MODELS = {name: FAST_MODELS[name] for name in ("random_forest", "gbt")}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(NUM_ROWS, len(FEATURES))), columns=FEATURES)
    pdf[FEATURES[1]] = pdf[FEATURES[1]].round()
    pdf[FEATURES[2]] = pdf[FEATURES[2]].clip(lower=0)
    pdf[FEATURES[3]] = 7.0
    label = (
        pdf[list(FEATURES[:3])].sum(axis=1) + rng.normal(size=NUM_ROWS) > 0
    ).astype(float)
    return create_df(spark, pdf.assign(label=label)).coalesce(3).localCheckpoint()


def force_packed_fits(monkeypatch):
    monkeypatch.setattr(learners, "PACKED_FROM_ROWS", 1)
    monkeypatch.setattr(
        learners, "_fit", lambda *_: pytest.fail("the rows were not packed")
    )
    monkeypatch.setattr(binned_rows, "ROWS_PER_BLOCK", 6_000)


def collect_scores(model, df):
    return learners.score(model, df).toPandas()


def test_packed_rows_use_one_byte_per_column(rows):
    edges = binned_rows.split_thresholds(rows, FEATURES, NUM_ROWS, 32, seed=1)
    with binned_rows.binned_blocks(rows, FEATURES, NUM_ROWS, edges) as blocks:
        packed = np.hstack([block for _, block in sorted(blocks.collect())])
    pdf = rows.toPandas()
    expected = [
        *(
            np.searchsorted(thresholds, pdf[name])
            for name, thresholds in zip(FEATURES, edges)
        ),
        pdf.label,
    ]
    assert packed.nbytes == NUM_ROWS * (len(FEATURES) + 1)
    assert np.array_equal(packed, expected)


def test_packed_forest_has_all_trees_and_round_trips_through_save_and_load(
    spark, rows, tmp_path, monkeypatch
):
    expected = collect_scores(
        learners.fit_random_forest(rows, trees=40, max_depth=4), rows
    )
    path = str(tmp_path / "forest")
    force_packed_fits(monkeypatch)
    model = learners.fit_random_forest(rows, trees=40, max_depth=4)
    save_model(spark, model, path)

    scored = collect_scores(model, rows)
    assert scored.equals(collect_scores(load_model(spark, path), rows))
    assert np.allclose(scored.probability, scored.raw_score / 40, rtol=0, atol=1e-12)
    aucs = [
        pairwise_auc(pdf.label[:2_000], pdf.raw_score[:2_000])
        for pdf in (scored, expected)
    ]
    assert aucs[0] == pytest.approx(aucs[1], abs=0.015)
    assert (
        build_tree_node_table(spark, "forest", model, path)
        .toPandas()
        .groupby("tree_no")
        .leaf_value.sum()
        .nunique()
        == 40
    )
    root_counts_df = (
        spark.read.parquet(f"{path}/stages/1_*/data")
        .where("nodeData.id = 0")
        .select("nodeData.rawCount")
    )
    sample_sizes = root_counts_df.toPandas().rawCount
    assert (
        abs(sample_sizes - NUM_ROWS) < 5 * NUM_ROWS**0.5
    ).all() and sample_sizes.nunique() > 20


def test_vectorized_forest_scoring_matches_mllib(rows, monkeypatch):
    model = learners.fit_random_forest(rows, FEATURES[::-1], trees=5, max_depth=9)
    expected = collect_scores(model, rows)
    force_packed_fits(monkeypatch)
    scored = learners.score(model, rows)
    assert "ArrowEvalPython" in get_executed_plan(scored)
    pd.testing.assert_frame_equal(scored.toPandas(), expected, rtol=0, atol=1e-14)


def test_packed_forest_is_independent_of_trees_per_pass(rows, monkeypatch):
    force_packed_fits(monkeypatch)
    expected = collect_scores(
        learners.fit_random_forest(rows, trees=3, max_depth=2), rows
    )
    monkeypatch.setattr(tree_growing, "COUNTS_PER_PASS", 1)
    assert expected.equals(
        collect_scores(learners.fit_random_forest(rows, trees=3, max_depth=2), rows)
    )


def test_packed_forest_handles_single_class_input(rows, monkeypatch):
    force_packed_fits(monkeypatch)
    model = learners.fit_random_forest(
        rows.withColumn("label", lit(1.0)), trees=2, max_depth=2
    )
    assert set(collect_scores(model, rows).probability) == {1.0}


@pytest.mark.parametrize("label", ["label", f"double({FEATURES[1]} > 0)", "0d"])
def test_packed_gbt_matches_mllib(rows, label, monkeypatch):
    train_df = rows.withColumn("label", expr(label))
    expected = collect_scores(learners.fit_gbt(train_df, max_iter=3, max_depth=3), rows)
    force_packed_fits(monkeypatch)
    assert np.allclose(
        collect_scores(learners.fit_gbt(train_df, max_iter=3, max_depth=3), rows),
        expected,
        rtol=0,
        atol=1e-10,
    )


def test_packed_gbt_cleans_up_cache_and_checkpoints(spark, rows, monkeypatch):
    def get_persisted_resources():
        checkpoint_files = {
            path
            for path in Path(ensure_checkpoint_dir(spark)).rglob("*")
            if path.is_file()
        }
        return checkpoint_files | set(spark.sparkContext._jsc.getPersistentRDDs())

    force_packed_fits(monkeypatch)
    before = get_persisted_resources()
    model = learners.fit_gbt(rows, max_iter=5, max_depth=1, checkpoint_interval=2)
    assert get_persisted_resources() <= before
    assert model.stages[-1].treeWeights == [1.0, 0.1, 0.1, 0.1, 0.1]


def test_deep_packed_gbt_matches_mllib_with_odd_feature_count(rows, monkeypatch):
    params = {"features": FEATURES[:5], "max_iter": 2, "max_depth": 7, "bins": 64}
    expected = collect_scores(learners.fit_gbt(rows, **params), rows)
    force_packed_fits(monkeypatch)
    assert np.allclose(
        collect_scores(learners.fit_gbt(rows, **params), rows),
        expected,
        rtol=0,
        atol=1e-10,
    )


def fold_scores(df, fits):
    fold_scores = []
    folds_df = df.withColumn("fold", (col(FEATURES[-1]) > 0.5).cast("int"))
    tuning.cross_validate_grid(folds_df, FEATURES, fits, fold_scores.append)
    return sorted(fold_scores)


def test_grid_search_packs_rows_once_per_fold_and_matches_mllib(rows, monkeypatch):
    fits = [
        (point, 1)
        for point in tuning.build_param_grid((1, 2), (2, 3), (0.05, 0.1))[:-1]
    ]
    expected = fold_scores(rows, fits)
    packed_row_counts = []

    def spy_binned_blocks(train_df, features, num_rows, *args):
        packed_row_counts.append(num_rows)
        return binned_rows.binned_blocks(train_df, features, num_rows, *args)

    force_packed_fits(monkeypatch)
    monkeypatch.setattr(learners, "binned_blocks", spy_binned_blocks)
    actual = fold_scores(rows, fits)
    assert packed_row_counts == [NUM_ROWS - expected[0].validation_rows]
    assert [score[:3] for score in actual] == [score[:3] for score in expected] and len(
        actual
    ) == 7
    assert [score.auc_roc for score in actual] == pytest.approx(
        [score.auc_roc for score in expected], abs=1e-12
    )


def test_large_grid_reports_every_point_for_empty_fold(rows, monkeypatch):
    force_packed_fits(monkeypatch)
    grid = tuning.build_param_grid([1], [1], (0.1, 0.2, 0.3, 0.4, 0.5))
    assert fold_scores(rows, [(point, 2) for point in grid]) == [
        (point, 2, 0, None) for point in grid
    ]


@pytest.mark.parametrize(("parallelism", "expected"), [(3, [2, 2, 2]), (2, [3, 3, 6])])
def test_cores_are_divided_among_concurrent_folds(
    rows, parallelism, expected, monkeypatch
):
    original_grow_boosted = tree_growing.grow_boosted
    partition_counts = []
    fold_scores = []

    def spy_grow_boosted(spark, blocks, *args, **kwargs):
        partition_counts.append(blocks.getNumPartitions())
        return original_grow_boosted(spark, blocks, *args, **kwargs)

    force_packed_fits(monkeypatch)
    monkeypatch.setattr(learners, "MIN_BOOSTED_ROWS_PER_TASK", 1)
    monkeypatch.setattr(binned_rows, "core_count", lambda _: 6)
    monkeypatch.setattr(tree_growing, "grow_boosted", spy_grow_boosted)
    folds_df = rows.withColumn("fold", pmod(F.hash(FEATURES[-1]), lit(3)))
    fits = [(tuning.GridPoint(1, 1, 0.1), fold) for fold in range(3)]
    tuning.cross_validate_grid(
        folds_df, FEATURES, fits, fold_scores.append, parallelism
    )
    assert sorted(partition_counts) == expected
    assert sum(score.validation_rows for score in fold_scores) == NUM_ROWS
