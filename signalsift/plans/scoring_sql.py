"""DuckDB SQL for scoring and evaluating saved models."""

from signalsift.plans.inputs_sql import (
    F1_WEIGHTED,
    FEATURE_LIST,
    IS_COMPLETE,
    build_curve_areas_sql,
    cells,
)

_COMPLETE_COLLISIONS = (
    f"(SELECT collision_id, {FEATURE_LIST} AS x FROM collisions WHERE {IS_COMPLETE})"
)

SCORE_LINEAR_MODELS = f"""
SELECT m.model_name, collision_id,
    m.intercept + list_sum(
        [if(t[3] = 0, 0, t[1] * t[2] / t[3]) FOR t IN list_zip(m.coefficients, x, m.feature_std)]
    ) AS raw_score,
    if(m.kind = 'logreg', 1 / (1 + exp(-raw_score)), NULL) AS probability, (raw_score > 0)::DOUBLE AS prediction
FROM (SELECT *, unnest((SELECT list(linear_models) FROM linear_models)) AS m FROM {_COMPLETE_COLLISIONS})
"""


def _build_leaves_sql(model_kind: str) -> str:
    """Build a subquery for the leaf each complete collision reaches in each tree of the ``model_kind`` models."""
    return f"""(
        WITH RECURSIVE path AS (
            SELECT collision_id, unnest(
                (SELECT list(tree_nodes) FROM tree_nodes WHERE kind = '{model_kind}' AND node_no = 0), recursive := true
            )
            FROM {_COMPLETE_COLLISIONS}
            UNION ALL
            SELECT collision_id, child.*
            FROM path
            JOIN {_COMPLETE_COLLISIONS} USING (collision_id)
            JOIN tree_nodes child ON child.model_name = path.model_name AND child.tree_no = path.tree_no
                AND child.node_no = if(x[path.feature_no + 1] <= path.threshold, path.left_no, path.right_no)
            WHERE path.feature_no >= 0
        )
        FROM path WHERE feature_no = -1
    )"""


def _build_label_join_sql(scores_sql: str) -> str:
    return f"""(
        SELECT s.*, raw_score AS score, label, source_file
        FROM ({scores_sql}) s JOIN collisions USING (collision_id) WHERE label IN (0, 1)
    )"""


SCORE_RANDOM_FOREST = f"""
SELECT model_name, collision_id, list_sum(list(leaf_value ORDER BY tree_no)) AS raw_score,
    raw_score / count(*) AS probability, (probability > 5e-1)::DOUBLE AS prediction
FROM {_build_leaves_sql("random_forest")}
GROUP BY model_name, collision_id
"""

SCORE_BOOSTED_TREES = f"""
SELECT model_name, collision_id, list_sum(list(tree_weight * leaf_value ORDER BY tree_no)) AS raw_score,
    1 / (1 + exp(-2 * raw_score)) AS probability, (raw_score > 0)::DOUBLE AS prediction
FROM {_build_leaves_sql("gbt")}
GROUP BY model_name, collision_id
"""

EVALUATE_SAVED_MODELS = f"""
WITH scored AS MATERIALIZED
    {_build_label_join_sql(f"{SCORE_LINEAR_MODELS} UNION ALL {SCORE_RANDOM_FOREST} UNION ALL {SCORE_BOOSTED_TREES}")}
SELECT model_name, auc_roc, auc_pr, {F1_WEIGHTED} AS f1, tn, fp, fn, tp
FROM {build_curve_areas_sql("scored", "model_name")} JOIN {cells("scored", "model_name")} USING (model_name)
"""

EVALUATE_BY_SOURCE_FILE = f"""
WITH scored AS MATERIALIZED {_build_label_join_sql(SCORE_LINEAR_MODELS)}
SELECT model_name, source_file, auc_roc, tn, fp, fn, tp
FROM {build_curve_areas_sql("scored", "model_name, source_file")}
JOIN {cells("scored", "model_name, source_file")} USING (model_name, source_file)
"""

_STAGED_SCORES = f"""
SELECT model_name, trees, collision_id, list_sum(list(tree_weight * leaf_value ORDER BY tree_no)) AS raw_score
FROM {_build_leaves_sql("gbt")} JOIN stages USING (model_name)
WHERE tree_no < trees
GROUP BY ALL
"""
BOOSTING_STAGE_AUC = f"""
WITH stages AS (
    SELECT DISTINCT model_name, tree_no + 1 AS trees FROM tree_nodes WHERE kind = 'gbt' AND tree_no % 10 = 9
), scored AS MATERIALIZED {_build_label_join_sql(_STAGED_SCORES)}
SELECT model_name, trees, count(score) AS row_count, auc_roc, avg(ln(1 + exp(-2 * (2 * label - 1) * score))) AS log_loss
FROM stages
LEFT JOIN {build_curve_areas_sql("scored", "model_name, trees")} USING (model_name, trees)
LEFT JOIN scored USING (model_name, trees)
GROUP BY ALL
"""
