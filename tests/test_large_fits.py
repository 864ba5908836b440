"""Tests that large-scale training stays within cluster memory and disk limits. All data is synthetic."""

from threading import Barrier

import numpy as np
import pandas as pd
import pytest

from signalsift.cluster import core_count
from signalsift.operators import holdout, learners, sampling, tuning
from signalsift.plans import training
from signalsift.plans import tuning as searches
from signalsift.schema import FEATURES, KEY
from signalsift.sources.saved_models import (
    load_model,
    save_model,
    build_tree_node_table,
)
from signalsift.sources.tables import get_table_path
from signalsift.sources.workspace import Workspace
from tests.support import get_executed_plan, create_df, pairwise_auc


@pytest.fixture(scope="module")
def rows(spark):
    rng, num_rows = np.random.default_rng(3), 1_000
    features = pd.DataFrame(
        rng.normal(size=(num_rows, len(FEATURES))), columns=FEATURES
    )
    label = (
        features[FEATURES[0]] + features[FEATURES[1]] + rng.normal(size=num_rows) > 0
    ).astype(float)
    return create_df(
        spark, features.assign(label=label, **{KEY: range(num_rows)})
    ).coalesce(2)


def test_large_forest_is_trained_in_batches_and_merged(
    spark, rows, tmp_path, monkeypatch
):
    original_fit = learners._fit
    batches = []
    path = str(tmp_path / "forest")

    def fit_spy(classifier, train, features):
        batches.append(
            (classifier.getNumTrees(), classifier.getCacheNodeIds(), train.count())
        )
        return original_fit(classifier, train, features)

    monkeypatch.setattr(learners, "_fit", fit_spy)
    monkeypatch.setattr(learners, "BOOTSTRAP_COUNTS_PER_CORE", 1)
    model = learners.fit_random_forest(rows, trees=41, max_depth=3)
    assert batches == [(13, False, 1_000), (14, False, 1_000), (14, False, 1_000)]
    assert model.stages[-1].getNumTrees == 41

    save_model(spark, model, path)
    nodes = build_tree_node_table(spark, "forest", model, path).toPandas()
    assert nodes.groupby("tree_no").leaf_value.sum().nunique() == 41
    scored = learners.score(model, rows).toPandas()
    assert scored.equals(learners.score(load_model(spark, path), rows).toPandas())
    assert np.allclose(scored.probability, scored.raw_score / 41, rtol=0, atol=1e-12)
    assert pairwise_auc(scored.label, scored.raw_score) > 0.85


def test_repartition_shuffle_is_cleaned_up_before_training(spark, rows):
    tracker = spark._jsc.sc().env().mapOutputTracker()

    def get_shuffle_ids():
        return set(tracker.shuffleStatuses().keySet().mkString(" ").split())

    initial_shuffle_ids = get_shuffle_ids()
    with sampling.materialized(rows, 3, KEY) as materialized_df:
        assert get_shuffle_ids() <= initial_shuffle_ids
        assert sorted(row[KEY] for row in materialized_df.collect()) == list(
            range(1_000)
        )


def test_fit_parallelism_decreases_as_cached_data_grows(spark):
    sizes = (0, 50_000, 400_000, 900_000, 10**9)
    assert [
        holdout.choose_fit_parallelism(spark, size * core_count(spark))
        for size in sizes
    ] == [12, 4, 2, 1, 1]


@pytest.mark.parametrize("rows_per_core", [1_000_000, 6_000_000, 10**9])
def test_rows_per_partition_stay_bounded(spark, rows_per_core):
    num_rows = rows_per_core * core_count(spark)
    assert (
        200_000 < num_rows / holdout.choose_num_partitions(spark, num_rows) <= 400_000
    )


def test_gbt_staged_scoring_udf_count_is_independent_of_tree_count(rows):
    model = learners.fit_gbt(rows, max_iter=6, max_depth=1)
    early_scores, late_scores = (
        tuning.compute_staged_scores(model, rows, iterations)
        for iterations in ([1, 2], [5, 6])
    )
    assert get_executed_plan(early_scores).count("UDF(") == get_executed_plan(
        late_scores
    ).count("UDF(")
    assert list(late_scores.where("max_iter = 6").toPandas().score) == list(
        learners.score(model, rows).toPandas().raw_score
    )


def test_packed_rows_allow_higher_gbt_parallelism(spark):
    sizes = (400_000, 900_000, 10**9)
    assert [
        holdout.choose_gbt_parallelism(spark, size * core_count(spark), 2)
        for size in sizes
    ] == [7, 3, 1]
    assert holdout.choose_gbt_parallelism(
        spark, 300_000, 2
    ) == holdout.choose_fit_parallelism(spark, 300_000)


def test_cross_validation_does_not_recompute_fold_assignments(spark, rows, tmp_path):
    plans = []

    def fit_spy(train, features):
        plans.append(get_executed_plan(train))
        return learners.fit_logreg(train, features, max_iter=2)

    rows.write.parquet(get_table_path(tmp_path, "collisions"))
    result = training.cross_validate_models(
        spark, str(tmp_path), 2, {"watched": fit_spy}
    ).toPandas()
    assert result.validation_rows.sum() == 1_000
    assert ["md5" in plan for plan in plans] == [False, False]


def test_grid_search_assigns_folds_once_and_preserves_fingerprint(
    rows, tmp_path, monkeypatch
):
    table = holdout.build_training_table(rows)
    workspace = Workspace(str(tmp_path), "r1")
    search = tuning.PRESETS["full"]
    captured_folds = []
    monkeypatch.setattr(
        searches,
        "cross_validate_grid",
        lambda df, *_: captured_folds.append(df.select(KEY, "fold")),
    )
    with holdout.cache_holdout(table, search.sample_fraction) as base_holdout:
        expected = (
            sampling.assign_folds(base_holdout.train, 3, key=KEY)
            .select(KEY, "fold")
            .collect()
        )
        assert base_holdout.folded(3).select(KEY, "fold").collect() == expected
    with searches.cache_search_holdout(table, workspace, search) as search_holdout:
        searches.run_pending_fits(search_holdout, workspace, search)
        assert "md5" not in get_executed_plan(captured_folds[0])
        assert (
            captured_folds[0].collect() == expected
            and search_holdout.fingerprint == base_holdout.fingerprint
        )


def test_packed_fits_run_concurrently_while_other_fits_run_sequentially(spark):
    barrier, finished = Barrier(3, timeout=30), []

    def fit(name):
        if name == "linear_svm":
            assert "logreg" in finished
        else:
            barrier.wait()
        finished.append(name)
        return name

    assert holdout.run_parallel_fits(
        spark, fit, learners.CLASSIFIERS, 10**12
    ) == list(learners.CLASSIFIERS)
    assert holdout.run_parallel_fits(spark, fit, {}, 10**12) == []
