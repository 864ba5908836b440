"""Tests for individual model fits with full hyperparameters, evaluated on the test split."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from signalsift.functions.draws import assign_split
from signalsift.functions.scores import logistic_loss
from signalsift.operators import learners
from signalsift.operators.holdout import build_training_table
from signalsift.plans import training
from signalsift.plans.inputs import load_collisions, load_valid_collisions
from signalsift.schema import FEATURES, KEY
from signalsift.sources.saved_models import linear_model_to_row, load_model, save_model
from tests.support import FAST_MODELS, pairwise_auc, is_within_sampling_error


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


@pytest.fixture(scope="module")
def usable(spark, medium_data):
    return (
        load_valid_collisions(spark, medium_data).toPandas().set_index(KEY).sort_index()
    )


def design_matrix(pdf, ddof=1):
    values = pdf[list(FEATURES)]
    return np.column_stack([values / values.std(ddof=ddof), np.ones(len(pdf))])


def fit_reference_logistic_weights(design, labels, reg_param):
    """Fit L2-regularised logistic regression by Newton's method. The intercept is last and unpenalised."""
    penalty = np.diag([reg_param] * len(FEATURES) + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) / len(labels) + penalty @ weights
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(labels) + penalty, gradient
        )
    return weights


@pytest.mark.parametrize(
    ("plan", "least_auc", "probability_of"),
    [
        (training.train_logreg, 0.80, sigmoid),
        (training.train_linear_svm, 0.79, None),
        (training.train_random_forest, 0.82, lambda votes: votes / 80),
        (training.train_gbt, 0.83, lambda margin: sigmoid(2 * margin)),
        (training.train_baseline_logreg, 0.81, None),
        (training.train_baseline_forest, 0.82, None),
    ],
    ids=[
        "logreg",
        "linear_svm",
        "random_forest",
        "gbt",
        "baseline_logreg",
        "baseline_forest",
    ],
)
def test_model_scores_all_valid_rows_and_reaches_expected_test_auc(
    spark, medium_data, usable, plan, least_auc, probability_of
):
    scored = plan(spark, medium_data).toPandas().set_index(KEY).sort_index()
    assert scored.label.equals(usable.label) and not scored.isna().any(axis=None)
    score_col = "raw_score" if "raw_score" in scored else "probability"
    test_pdf = scored[scored.split == "test"]
    assert is_within_sampling_error(len(test_pdf), len(usable), 0.2)
    assert least_auc < pairwise_auc(test_pdf.label, test_pdf[score_col]) < 0.92
    assert (
        scored.prediction
        == (
            scored.probability > 0.5
            if "probability" in scored
            else scored.raw_score > 0
        )
    ).all()
    assert (
        scored[score_col].groupby([usable[name] for name in FEATURES]).nunique() == 1
    ).all()
    if probability_of:
        assert np.allclose(
            scored.probability, probability_of(scored.raw_score), rtol=0, atol=1e-12
        )


def test_holdout_rows_do_not_leak_into_training(spark, small_data):
    collisions_df = load_collisions(spark, small_data)
    is_test = assign_split(KEY) == "test"
    corrupted_df = collisions_df.withColumns(
        {
            "label": when(is_test, 1 - col("label")).otherwise(col("label")),
            "m_r": when(is_test, 1_000 * col("m_r")).otherwise(col("m_r")),
        }
    )
    expected, actual = (
        training.fit_and_score(build_training_table(df), learners.fit_logreg)
        .where("split = 'train'")
        .sort(KEY)
        .toPandas()
        for df in (collisions_df, corrupted_df)
    )
    assert np.allclose(expected.raw_score, actual.raw_score, rtol=0, atol=1e-9)


def test_baseline_logreg_matches_reference_optimum(spark, medium_data, usable):
    scored = (
        training.train_baseline_logreg(spark, medium_data)
        .where("split = 'train'")
        .toPandas()
        .set_index(KEY)
    )
    design = design_matrix(usable.loc[scored.index], ddof=0)
    labels = scored.label.to_numpy()
    expected = sigmoid(
        design @ fit_reference_logistic_weights(design, labels, 1 / len(labels))
    )
    assert np.abs(scored.probability - expected).mean() < 0.001
    assert scored.probability.mean() == pytest.approx(labels.mean(), abs=0.001)


def test_baseline_logreg_converges_quickly_and_saves_weights_in_unrotated_feature_space(
    spark, medium_data, usable, tmp_path
):
    model = learners.fit_baseline_logreg(load_valid_collisions(spark, medium_data))
    assert model.stages[-1].summary.totalIterations <= 20
    save_model(spark, model, str(tmp_path / "model"))
    saved = linear_model_to_row(load_model(spark, str(tmp_path / "model")))
    expected = fit_reference_logistic_weights(
        design_matrix(usable, ddof=0), usable.label.to_numpy(), 1 / len(usable)
    )
    assert [*saved["coefficients"], saved["intercept"]] == pytest.approx(
        expected, abs=0.001
    )


@pytest.mark.parametrize("labels", [[0.0], [1.0], [0.0] * 30, [0.0, 1.0, 1.0]])
def test_baseline_logreg_matches_label_mean_on_tiny_or_single_class_input(
    spark, usable, labels
):
    df = spark.createDataFrame(
        usable[list(FEATURES)].head(len(labels)).assign(label=labels)
    ).coalesce(1)
    scored = learners.score(learners.fit_baseline_logreg(df), df).toPandas()
    assert scored.probability.mean() == pytest.approx(np.mean(labels), abs=0.001)


def test_baseline_logreg_converges_with_collinear_features(spark, small_data):
    df = load_valid_collisions(spark, small_data).withColumn(
        FEATURES[0], col(FEATURES[3])
    )
    scored = learners.score(learners.fit_baseline_logreg(df), df, FEATURES).toPandas()
    design = design_matrix(scored, ddof=0)
    expected = sigmoid(
        design
        @ fit_reference_logistic_weights(
            design, scored.label.to_numpy(), 1 / len(scored)
        )
    )
    assert np.abs(scored.probability - expected).mean() < 0.001


def get_coefficients_and_objective(plan, spark, data_dir, valid_pdf):
    coef_pdf = plan(spark, data_dir).toPandas()
    assert (
        list(coef_pdf.term) == [*FEATURES, "intercept"]
        and (coef_pdf.row_count == len(valid_pdf)).all()
    )
    assert np.allclose(
        coef_pdf.feature_std, [*valid_pdf[list(FEATURES)].std(), np.nan], equal_nan=True
    )
    (objective,) = set(coef_pdf.objective)
    return coef_pdf.coefficient.to_numpy(), objective


def test_logreg_coefficients_are_optimal(spark, medium_data, usable):
    design = design_matrix(usable)
    labels = usable.label.to_numpy()

    def objective(weights):
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).mean()
            + 0.005 * weights[:-1] @ weights[:-1]
        )

    weights, reported = get_coefficients_and_objective(
        training.logreg_coefficients, spark, medium_data, usable
    )
    assert reported == pytest.approx(objective(weights), rel=1e-9)
    assert reported == pytest.approx(
        objective(fit_reference_logistic_weights(design, labels, 0.01)), rel=1e-5
    )


def test_svm_coefficients_are_optimal(spark, medium_data, usable):
    signed_design = design_matrix(usable) * (2 * usable.label.to_numpy() - 1)[:, None]

    def objective(weights):
        return (
            np.maximum(0, 1 - signed_design @ weights).mean()
            + 0.05 * weights[:-1] @ weights[:-1]
        )

    weights, reported = get_coefficients_and_objective(
        training.linear_svm_coefficients, spark, medium_data, usable
    )
    assert reported == pytest.approx(objective(weights), rel=1e-9)
    # The objective is convex, so subgradient descent would reduce it unless the weights are already optimal.
    for step in range(1, 1_000):
        subgradient = 0.1 * np.append(weights[:-1], 0) - (
            signed_design @ weights < 1
        ) @ signed_design / len(signed_design)
        weights = weights - subgradient / step**0.5
        assert objective(weights) > reported * 0.9995


def test_single_class_input_returns_no_coefficients(spark, small_data):
    table = build_training_table(load_collisions(spark, small_data).where("label = 1"))
    assert (
        training.fit_linear_coefficients(
            table, learners.fit_logreg, logistic_loss, 0.01
        ).count()
        == 0
    )


def test_reloaded_models_produce_identical_scores(spark, awkward_data, tmp_path):
    scored = training.save_and_reload_models(
        spark, awkward_data, str(tmp_path), "r1", FAST_MODELS
    ).toPandas()
    assert {path.name for path in (tmp_path / "models").iterdir()} == {
        f"{name}_r1" for name in FAST_MODELS
    }
    assert (
        len(scored)
        == len(FAST_MODELS) * load_valid_collisions(spark, awkward_data).count()
    )
    assert (scored.score_before == scored.score_after).all()
    assert (scored.prediction_before == scored.prediction_after).all()


def test_all_models_are_validated_on_the_same_folds(spark, medium_data, usable):
    results = training.cross_validate_models(
        spark, medium_data, models=FAST_MODELS
    ).toPandas()
    fold_sizes = results.pivot(index="model", columns="fold", values="validation_rows")
    assert (
        fold_sizes.shape == (4, 3)
        and (fold_sizes.nunique() == 1).all()
        and (fold_sizes.sum(axis=1) == len(usable)).all()
    )
    assert results.auc_roc.between(0.7, 0.92).all()
    assert np.allclose(
        results.mean_auc_roc, results.groupby("model").auc_roc.transform("mean")
    )


@pytest.mark.parametrize(
    ("plan", "outputs"),
    [
        (training.train_logreg, ["raw_score", "probability"]),
        (training.train_linear_svm, ["raw_score"]),
        (training.train_random_forest, ["raw_score", "probability"]),
        (training.train_gbt, ["raw_score", "probability"]),
        (training.train_baseline_logreg, ["probability"]),
        (training.train_baseline_forest, ["probability"]),
    ],
)
def test_empty_input_returns_no_scores(spark, empty_data, plan, outputs):
    scored = plan(spark, empty_data)
    assert (
        scored.columns == ["collision_id", "label", "split", *outputs, "prediction"]
        and scored.collect() == []
    )


def test_baseline_forest_has_200_trees_with_max_depth_10(spark, small_data):
    df = spark.read.parquet(f"{small_data}/collisions.parquet")
    forest = learners.fit_baseline_forest(
        build_training_table(df).rows.limit(300)
    ).stages[-1]
    assert forest.getNumTrees == 200 and max(tree.depth for tree in forest.trees) == 10
