"""DuckDB SQL for evaluation metrics on stored holdout predictions."""

from signalsift.plans.inputs_sql import (
    F1_CLASS_0,
    F1_CLASS_1,
    F1_WEIGHTED,
    build_curve_areas_sql,
    cells,
    build_curve_sql,
)

_GROUPS = "run_id, model"
_SCORED_PREDICTIONS = "(SELECT *, raw_prediction[2] AS score FROM predictions)"
_VALID_SCORES = (
    f"(FROM {_SCORED_PREDICTIONS} WHERE label IN (0, 1) AND isfinite(score))"
)
_VALID_PREDICTIONS = "(FROM predictions WHERE label IN (0, 1) AND prediction IN (0, 1))"
_VALID_SCORED_PREDICTIONS = f"(FROM {_VALID_SCORES} WHERE prediction IN (0, 1))"

CHECK_PREDICTIONS = f"""
SELECT run_id, model, count(*) AS row_count, count(*) - count(DISTINCT collision_id) AS repeated_rows,
    count(*) FILTER ((label IN (0, 1)) IS NOT TRUE) AS bad_labels,
    count(*) FILTER ((prediction IN (0, 1)) IS NOT TRUE) AS bad_predictions,
    count(*) FILTER (isfinite(score) IS NOT TRUE) AS bad_scores,
    count(DISTINCT label) FILTER (label IN (0, 1) AND isfinite(score)) = 2 AS auc_defined
FROM {_SCORED_PREDICTIONS}
GROUP BY ALL
"""

CONFUSION_COUNTS = f"""
SELECT run_id, model, label::INT AS y, prediction::INT AS yhat, count(*) AS count FROM {_VALID_PREDICTIONS} GROUP BY ALL
"""

WEIGHTED_F1 = f"""
SELECT run_id, model, tp + fn AS positives, tn + fp AS negatives,
    {F1_CLASS_0} AS f1_class_0, {F1_CLASS_1} AS f1_class_1, {F1_WEIGHTED} AS weighted_f1
FROM {cells(_VALID_PREDICTIONS, _GROUPS)}
"""

ROC_AUC = f"SELECT run_id, model, positives, negatives, auc_roc FROM {build_curve_areas_sql(_VALID_SCORES, _GROUPS)}"

PR_AUC = f"SELECT run_id, model, positives, negatives, auc_pr FROM {build_curve_areas_sql(_VALID_SCORES, _GROUPS)}"

CURVE_POINTS = f"""
SELECT run_id, model, score AS threshold, tp, fp, tp / nullif(positives, 0) AS recall,
    fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS "precision"
FROM {build_curve_sql(_VALID_SCORES, _GROUPS)}
"""

BEST_THRESHOLD = f"""
SELECT run_id, model, score AS threshold, {F1_CLASS_1} AS positive_f1, tn, fp, fn, tp
FROM (SELECT *, negatives - fp AS tn, positives - tp AS fn FROM {build_curve_sql(_VALID_SCORES, _GROUPS)} WHERE positives > 0)
QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY positive_f1 DESC, score DESC) = 1
"""

MODEL_AGREEMENT = f"""
WITH verdicts AS (SELECT DISTINCT run_id, model, collision_id, prediction, prediction = label AS ok FROM {_VALID_PREDICTIONS})
SELECT run_id, a.model AS model_a, b.model AS model_b,
    count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
    count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right, count(*) FILTER (NOT (a.ok OR b.ok)) AS both_wrong,
    avg((a.prediction = b.prediction)::INT) AS agreement
FROM verdicts a JOIN verdicts b USING (run_id, collision_id)
WHERE a.model < b.model
GROUP BY ALL
"""

EVALUATE_PREDICTIONS = f"""
SELECT run_id, model, auc_roc, auc_pr, {F1_WEIGHTED} AS f1, confusion_matrix_counts_json
FROM {build_curve_areas_sql(_VALID_SCORED_PREDICTIONS, _GROUPS)}
JOIN {cells(_VALID_SCORED_PREDICTIONS, _GROUPS)} USING (run_id, model)
JOIN (
    SELECT run_id, model,
        to_json(list(struct_pack(y, yhat, count) ORDER BY y, yhat))::VARCHAR AS confusion_matrix_counts_json
    FROM (
        SELECT run_id, model, label::INT AS y, prediction::INT AS yhat, count(*) AS count
        FROM {_VALID_SCORED_PREDICTIONS}
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (run_id, model)
"""

THRESHOLD_PREDICTIONS = """
SELECT run_id, model, collision_id, label,
    if(isfinite(probability[2]), probability[2], NULL) AS score, (score >= 5e-1)::INT AS prediction
FROM baseline_scores
"""

_VALID_BASELINE_SCORES = (
    f"(FROM ({THRESHOLD_PREDICTIONS}) WHERE label IN (0, 1) AND score IS NOT NULL)"
)

CONFUSION_MATRIX = f"""
SELECT run_id, model, tn + fp + fn + tp AS row_count, [[tn, fp], [fn, tp]] AS matrix FROM {cells(_VALID_BASELINE_SCORES, _GROUPS)}
"""

POSITIVE_F1 = f"""
SELECT run_id, model, tp, fp, fn, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, {F1_CLASS_1} AS positive_f1
FROM {cells(_VALID_BASELINE_SCORES, _GROUPS)}
"""

AVERAGE_PRECISION = f"SELECT run_id, model, positives, negatives, average_precision FROM {build_curve_areas_sql(_VALID_BASELINE_SCORES, _GROUPS)}"

_PREDICTIONS_BY_THRESHOLD = f"""(
    SELECT run_id, model, label, threshold_percent, (score >= threshold_percent / 100)::INT AS prediction
    FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_percent FROM {_VALID_BASELINE_SCORES})
)"""
THRESHOLD_SWEEP = f"""
SELECT *, {F1_CLASS_1} AS positive_f1 FROM {cells(_PREDICTIONS_BY_THRESHOLD, "run_id, model, threshold_percent")}
"""

EVALUATE_BASELINES = f"""
SELECT run_id, model, tn + fp + fn + tp AS test_rows, auc_roc, average_precision AS auc_pr, {F1_CLASS_1} AS f1,
    [[tn, fp], [fn, tp]]::VARCHAR AS confusion_matrix
FROM {build_curve_areas_sql(_VALID_BASELINE_SCORES, _GROUPS)} JOIN {cells(_VALID_BASELINE_SCORES, _GROUPS)} USING (run_id, model)
"""

CALIBRATION_REPORT = """
SELECT run_id, model, least(floor(10 * p), 9)::INT AS bin_no, count(*) AS row_count, avg(p) AS mean_probability,
    avg(label) AS positive_share,
    sum(sum((p - label) ** 2)) OVER whole / sum(count(*)) OVER whole AS brier_score,
    sum(sum(-ln(greatest(if(label = 1, p, 1 - p), 1e-15)))) OVER whole / sum(count(*)) OVER whole AS log_loss,
    sum(abs(sum(p - label))) OVER whole / sum(count(*)) OVER whole AS calibration_error
FROM (SELECT *, probability[2] AS p FROM predictions)
WHERE label IN (0, 1) AND isfinite(p) AND p BETWEEN 0 AND 1
GROUP BY run_id, model, bin_no
WINDOW whole AS (PARTITION BY run_id, model)
"""

AUC_DIFFERENCE_TEST = f"""
WITH counted AS (SELECT DISTINCT run_id, model, collision_id, label, score FROM {_VALID_SCORES}),
shared AS (
    SELECT run_id, a.model AS model_a, b.model AS model_b, collision_id, label, a.score AS a, b.score AS b
    FROM counted a JOIN counted b USING (run_id, collision_id, label)
    WHERE a.model < b.model
), placed AS (
    SELECT x.run_id, x.model_a, x.model_b, x.collision_id, x.label,
        avg(if(x.a = y.a, 5e-1, ((x.a > y.a) = (x.label = 1))::DOUBLE)) AS a,
        avg(if(x.b = y.b, 5e-1, ((x.b > y.b) = (x.label = 1))::DOUBLE)) AS b
    FROM shared x LEFT JOIN shared y
        ON x.run_id = y.run_id AND x.model_a = y.model_a AND x.model_b = y.model_b AND x.label = 1 - y.label
    GROUP BY ALL
)
SELECT run_id, model_a, model_b, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
    sqrt(var_samp(a - b) FILTER (label = 1) / positives + var_samp(a - b) FILTER (label = 0) / negatives) AS std_error,
    abs(auc_a - auc_b) > 1.96 * std_error AS significant
FROM placed
GROUP BY run_id, model_a, model_b
"""
