"""DuckDB SQL equivalents of the keyed sampling, split and fold assignment plans."""

from signalsift.plans.inputs_sql import build_uniform_draw_sql

SPLIT_EXPR = f"if({build_uniform_draw_sql('split')} < 8e-1, 'train', 'test')"
_FRACTIONS = "[5e-2, 1e-1, 2e-1, 3e-1]"

KEYED_SAMPLE = f"""
SELECT collision_id, label, list_min([f FOR f IN {_FRACTIONS} IF u < f]) AS smallest_fraction
FROM (SELECT *, {build_uniform_draw_sql("sample")} AS u FROM collisions)
WHERE u < 3e-1
"""

KEYED_SPLIT = f"SELECT collision_id, label, {SPLIT_EXPR} AS split FROM collisions"

FIXED_SIZE_SAMPLE = f"""
SELECT collision_id, label, row_number() OVER (ORDER BY {build_uniform_draw_sql("pick")}, collision_id) AS place
FROM collisions
QUALIFY place <= 300000
"""

STRATIFIED_SPLIT = f"""
WITH classes AS (
    SELECT label, count(*) AS size, sum(count(*)) OVER () AS n, (n + 4) // 5 AS t
    FROM collisions WHERE label IN (0, 1) GROUP BY label
), quotas AS (
    SELECT label, t - sum(t * size // n) OVER () AS left_over,
        t * size // n + (row_number() OVER (ORDER BY t * size % n DESC, label) <= left_over)::INT AS quota
    FROM classes
)
SELECT collision_id, label::INT AS label,
    if(row_number() OVER in_class <= quota, 'test', 'train') AS split
FROM collisions JOIN quotas USING (label)
WINDOW in_class AS (PARTITION BY label ORDER BY {build_uniform_draw_sql("stratify")}, collision_id)
"""

ASSIGN_FOLDS = f"""
SELECT collision_id, label, floor(3 * {build_uniform_draw_sql("fold")})::INT AS fold_of_3, floor(2 * {build_uniform_draw_sql("fold")})::INT AS fold_of_2
FROM collisions
WHERE {SPLIT_EXPR} = 'train'
"""

SPLIT_SIZES = f"""
SELECT sample_fraction, split, count(collision_id) AS row_count,
    count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
FROM (SELECT unnest({_FRACTIONS}) AS sample_fraction, split FROM (VALUES ('train'), ('test')) s(split))
LEFT JOIN collisions ON {build_uniform_draw_sql("sample")} < sample_fraction AND {SPLIT_EXPR} = split
GROUP BY ALL
"""
