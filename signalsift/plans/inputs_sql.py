"""DuckDB SQL fragments shared across plans."""

from signalsift.schema import FEATURES

FEATURE_LIST = f"[{', '.join(FEATURES)}]"
FEATURE_NAMES = (
    f"(VALUES {', '.join(map(str, enumerate(FEATURES)))}) f(feature_no, feature)"
)

IS_COMPLETE = " AND ".join(f"isfinite({name})" for name in FEATURES)
VALID_COLLISIONS = f"(SELECT * FROM collisions WHERE label IN (0, 1) AND {IS_COMPLETE})"

CONFUSION_CELL_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""
F1_CLASS_0 = "coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)"
F1_CLASS_1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
F1_WEIGHTED = (
    f"((tp + fn) * {F1_CLASS_1} + (tn + fp) * {F1_CLASS_0}) / (tn + fp + fn + tp)"
)


def build_uniform_draw_sql(salt: str) -> str:
    """Build SQL that hashes ``collision_id`` with ``salt`` to a deterministic uniform value in [0, 1)."""
    return f"(('0x' || substr(md5('{salt}:42:' || collision_id), 1, 8))::BIGINT / 4294967296)"


def build_curve_sql(relation: str, group_by: str) -> str:
    """Build a subquery with cumulative and total class counts for each group and distinct score."""
    return f"""(
        SELECT {group_by}, score,
            count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n,
            (sum(count(*) FILTER (label = 1)) OVER downwards)::BIGINT AS tp,
            (sum(count(*) FILTER (label = 0)) OVER downwards)::BIGINT AS fp,
            (sum(count(*) FILTER (label = 1)) OVER whole)::BIGINT AS positives,
            (sum(count(*) FILTER (label = 0)) OVER whole)::BIGINT AS negatives
        FROM {relation}
        GROUP BY {group_by}, score
        WINDOW whole AS (PARTITION BY {group_by}), downwards AS (PARTITION BY {group_by} ORDER BY score DESC)
    )"""


def build_curve_areas_sql(relation: str, group_by: str) -> str:
    """Build a subquery with class counts, ``auc_roc``, ``auc_pr`` and ``average_precision`` per group."""
    return f"""(
        SELECT {group_by}, positives, negatives,
            if(defined, sum(p * (negatives - fp + n / 2)) / positives / negatives, NULL) AS auc_roc,
            if(defined, sum(p * (prec + prec_before) / 2) / positives, NULL) AS auc_pr,
            if(defined, sum(p * prec) / positives, NULL) AS average_precision
        FROM (
            SELECT *, least(positives, negatives) > 0 AS defined, tp / (tp + fp) AS prec,
                coalesce(lag(prec) OVER (PARTITION BY {group_by} ORDER BY score DESC), prec) AS prec_before
            FROM {build_curve_sql(relation, group_by)}
        )
        GROUP BY {group_by}, positives, negatives, defined
    )"""


def cells(relation: str, group_by: str) -> str:
    """Build a subquery with the confusion matrix counts ``tn, fp, fn, tp`` per group."""
    return f"(SELECT {group_by}, {CONFUSION_CELL_COUNTS} FROM {relation} GROUP BY {group_by})"
