"""DuckDB SQL for class balance, data quality checks, vector assembly and feature scaling."""

from signalsift.plans.inputs_sql import (
    FEATURE_LIST,
    FEATURE_NAMES,
    VALID_COLLISIONS,
    build_curve_areas_sql,
)
from signalsift.plans.splits_sql import SPLIT_EXPR
from signalsift.schema import RAW_COLUMNS, FEATURES, LABEL

_FEATURE_VALUES = f"(SELECT label, unnest({list(FEATURES)}) AS feature, unnest({FEATURE_LIST}) AS score FROM {VALID_COLLISIONS})"

LABEL_DISTRIBUTION = """
SELECT label, count(*) AS row_count, count(*) / (SELECT count(*) FROM collisions) AS share
FROM collisions
GROUP BY label
"""

CHECK_TRAINING_TABLE = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name,
        count(*) FILTER (x IS NULL) AS null_count, count(*) FILTER (isnan(x)) AS nan_count,
        count(*) FILTER (isinf(x)) AS infinite_count, count(*) FILTER (isfinite(x)) AS finite_count,
        count(*) FILTER (({"x IN (0, 1)" if name == LABEL else "isfinite(x)"}) IS NOT TRUE) AS unusable_count,
        min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
        count(DISTINCT x) FILTER (isfinite(x)) = 1 AS is_constant
    FROM (SELECT {name} AS x FROM collisions)
    """ for name in RAW_COLUMNS)

ASSEMBLE_FEATURES = f"SELECT collision_id, label::INT AS label, {FEATURE_LIST} AS features FROM {VALID_COLLISIONS}"

FIT_SCALER = f"""
SELECT feature, feature_no, count(score) AS row_count,
    stddev_samp(score) AS std_sample, stddev_pop(score) AS std_population
FROM {FEATURE_NAMES} LEFT JOIN {_FEATURE_VALUES} USING (feature)
GROUP BY ALL
"""

_SCALED = (
    f"coalesce({name} / nullif(stddev_samp({name}) FILTER (split = 'train') OVER (), 0), 0)"
    for name in FEATURES
)
SCALE_FEATURES = f"""
SELECT collision_id, label, split, [{", ".join(_SCALED)}] AS features
FROM (SELECT *, {SPLIT_EXPR} AS split FROM {VALID_COLLISIONS})
"""

FEATURE_ROC_AUC = f"""
SELECT feature, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc_roc
FROM {FEATURE_NAMES} LEFT JOIN {build_curve_areas_sql(_FEATURE_VALUES, "feature")} USING (feature)
"""
