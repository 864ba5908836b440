import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from signalsift.functions import measures
from signalsift.operators import curves, metrics
from signalsift.operators.columns import apply_threshold, with_positive_score
from signalsift.plans import evaluation, evaluation_sql
from signalsift.sources.tables import create_results_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    pairwise_auc,
    precision_recall_areas,
    run_duckdb_sql,
)

TIED_SCORES = {
    "label": [1, 0, 1, 1, 0, 0, 1, 0],
    "score": [0.9, 0.8, 0.8, 0.6, 0.4, 0.4, 0.3, 0.1],
}


def make_edge_case_scores(num_rows):
    """Generate score distributions that are hard to bin or range-partition, one per model."""
    rng = np.random.default_rng(1)
    labels = (rng.random(num_rows) < 0.45).astype(int)
    imbalanced_labels = (rng.random(num_rows) < 0.01).astype(int)
    scores = rng.normal(labels, 1)
    cases = {
        "smooth": (labels, scores),
        "narrow": (labels, 1e6 + scores * 1e-6),
        "long_tailed": (labels, np.sign(scores) * np.exp(40 * np.abs(scores))),
        "coarse": (labels, np.trunc(scores)),
        "heavy_tie": (labels, np.where((scores > 0.5) & (scores < 3.5), 0.5, scores)),
        "constant": (labels, np.zeros(num_rows)),
        "rare_signal": (imbalanced_labels, rng.normal(3 * imbalanced_labels, 1)),
        None: (labels, -scores),
    }
    return cases, pd.concat(
        pd.DataFrame({"model": name, "label": y, "score": s})
        for name, (y, s) in cases.items()
    )


@pytest.mark.parametrize("bins", [0, 1000])
def test_auc_with_tied_scores_matches_known_values(spark, bins):
    (row,) = metrics.compute_curve_areas(
        create_df(spark, TIED_SCORES), bins=bins
    ).collect()
    assert tuple(row) == pytest.approx((4, 4, 0.71875, 0.7693452381, 0.7470238095))
    assert metrics.auc_roc(create_df(spark, TIED_SCORES), bins=bins).collect() == [
        (4, 4, 0.71875)
    ]


def test_evaluates_predictions_without_grouping_keys(spark):
    scored = apply_threshold(create_df(spark, TIED_SCORES))
    record = metrics.evaluate_predictions(scored).first()
    assert tuple(record) == pytest.approx((0.71875, 0.7693452381, 0.75, 3, 1, 1, 3))
    assert metrics.confusion_matrix(scored).first().matrix == [[3, 1], [1, 3]]


def test_exact_auc_matches_brute_force(spark):
    cases, scores_pdf = make_edge_case_scores(2_000)
    scored = create_df(spark, scores_pdf).repartition(5)
    actual = {
        row.model: row
        for row in metrics.compute_curve_areas(scored, ["model"]).collect()
    }
    auc_roc_by_model = dict(
        metrics.auc_roc(scored, ["model"]).select("model", "auc_roc").collect()
    )
    assert actual.keys() == cases.keys()
    for name, (labels, scores) in cases.items():
        expected = pairwise_auc(labels, scores), *precision_recall_areas(labels, scores)
        assert tuple(actual[name][3:]) == pytest.approx(expected, abs=1e-12), name
        assert auc_roc_by_model[name] == pytest.approx(expected[0], abs=1e-12), name


def test_metrics_match_mllib(spark):
    _, scores_pdf = make_edge_case_scores(1_000)
    scored = apply_threshold(
        create_df(spark, scores_pdf[scores_pdf.model == "heavy_tie"])
    )
    scored = scored.withColumn("prediction", col("prediction").cast("double"))
    binary_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    )
    multiclass_evaluator = MulticlassClassificationEvaluator()
    row = metrics.evaluate_predictions(scored).first()
    assert row.auc_roc == pytest.approx(binary_evaluator.evaluate(scored))
    assert row.auc_pr == pytest.approx(
        binary_evaluator.setMetricName("areaUnderPR").evaluate(scored)
    )
    assert row.f1 == pytest.approx(multiclass_evaluator.evaluate(scored))
    positive_f1 = (
        multiclass_evaluator.setMetricName("fMeasureByLabel")
        .setMetricLabel(1.0)
        .evaluate(scored)
    )
    assert metrics.compute_binary_f1(scored).first().positive_f1 == pytest.approx(
        positive_f1
    )


def test_binned_curves_have_bounded_size_and_approximate_exact_auc(spark):
    scored = create_df(spark, make_edge_case_scores(40_000)[1]).repartition(4).cache()
    lengths = dict(
        curves.binned_curve(scored, ["model"], 1000).groupBy("model").count().collect()
    )
    assert (
        max(lengths.values())
        == lengths["smooth"]
        == lengths["narrow"]
        == lengths[None]
        == 1001
    )
    exact, binned = (
        {
            row.model: row
            for row in metrics.compute_curve_areas(scored, ["model"], bins).collect()
        }
        for bins in (0, 1000)
    )
    for name, row in exact.items():
        assert binned[name][:3] == row[:3]
        assert binned[name].auc_roc == pytest.approx(row.auc_roc, abs=0.001), name
        assert binned[name].auc_pr == pytest.approx(row.auc_pr, abs=0.002), name
    scored.unpersist()


def test_salted_fallback_matches_broadcast_binned_curves(spark, monkeypatch):
    scored = create_df(spark, make_edge_case_scores(300)[1]).coalesce(1)
    broadcast = curves.binned_curve(scored, ["model"], 10).toArrow()
    monkeypatch.setattr(curves, "MAX_BROADCAST_EDGE_BYTES", 0)
    salted = curves.binned_curve(scored, ["model"], 10)
    assert_same_rows(salted.toArrow(), broadcast)
    assert "Broadcast" not in get_executed_plan(salted)


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data", "empty_data"])
def test_binned_auc_of_stored_predictions_approximates_duckdb(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"FROM ({evaluation_sql.ROC_AUC}) NATURAL JOIN ({evaluation_sql.PR_AUC})"
    exact = {
        (row["run_id"], row["model"]): row
        for row in run_duckdb_sql(sql, data_dir).to_pylist()
    }
    binned = evaluation.binned_curve_areas(spark, data_dir).collect()
    assert len(binned) == len(exact)
    for row in binned:
        assert row.asDict() == pytest.approx(exact[row[:2]], abs=0.002)


def test_exact_curve_distributes_hot_key_across_partitions(spark):
    scored = spark.range(200_000).selectExpr(
        "'hot' AS model", "id % 2 AS label", "1e6 + id * 1e-9 AS score"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_stats = (
            curves.exact_curve(scored, ["model"])
            .groupBy(spark_partition_id())
            .agg(count("*"), F.max("tp"))
        )
        _, row_counts, max_tps = zip(*partition_stats.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (sum(row_counts), max(max_tps)) == (200_000, 100_000)
    assert max(row_counts) < 200_000 / 3


def test_auc_does_not_overflow_when_count_products_exceed_int64(spark):
    counts = [3 * 10**12, 10**12]
    histogram = create_df(
        spark,
        {"model": "m", "score": [2.0, 1.0], "new_tp": counts, "new_fp": counts[::-1]},
    )
    areas = curves.curve_areas(
        curves.curve_from_histogram(histogram, ["model"]), ["model"]
    )
    assert areas.first().auc_roc == pytest.approx(0.75)


@pytest.mark.parametrize(
    ("counts", "weighted", "of_signal"),
    [
        ((141537, 21431, 39680, 97568), 0.7945913149, 0.7615152568),
        ((142375, 20593, 43163, 94085), 0.7849966170, 0.7469256845),
        ((145039, 17929, 47468, 89780), 0.7780834214, 0.7330266128),
        ((149615, 13353, 57475, 79773), 0.7555486779, 0.6925521109),
        ((28722, 3828, 8996, 18454), 0.7830211256, 0.7421378589),
        ((28626, 3924, 8373, 19077), 0.7925685384, 0.7562585479),
        ((5, 0, 0, 0), 1, 0),
        ((0, 0, 0, 0), 0, 0),
    ],
)
def test_weighted_and_positive_class_f1_match_known_values(
    spark, counts, weighted, of_signal
):
    confusion_df = create_results_table(
        spark,
        [dict(zip(measures.CONFUSION_CELLS, counts))],
        "tn bigint, fp bigint, fn bigint, tp bigint",
    )
    actual = confusion_df.select(measures.weighted_f1(), measures.class_f1()).first()
    assert tuple(actual) == pytest.approx((weighted, of_signal), abs=1e-10)


def test_extracts_positive_score_from_vectors_and_applies_inclusive_threshold(spark):
    vectors = [
        Vectors.dense(0.5, 0.5),
        Vectors.sparse(2, {0: 1.0}),
        Vectors.dense(0.0, float("nan")),
    ]
    predictions_df = apply_threshold(
        with_positive_score(
            spark.createDataFrame([(vector,) for vector in vectors], ["probability"])
        )
    )
    assert predictions_df.select("score", "prediction").collect() == [
        (0.5, 1),
        (0.0, 0),
        (None, None),
    ]
