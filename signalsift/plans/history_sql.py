"""DuckDB SQL for run history reports."""

from signalsift.plans.inputs_sql import F1_CLASS_1, F1_WEIGHTED

PARSED_RECORDS = """(
    SELECT file_path, written_at, object IS NOT NULL AS readable,
        object ->> 'run_id' AS run_id, object ->> 'model' AS model,
        (object ->> 'sample_fraction')::DOUBLE AS sample_fraction, (object ->> 'auc_roc')::DOUBLE AS auc_roc,
        (object ->> 'auc_pr')::DOUBLE AS auc_pr, (object ->> 'f1')::DOUBLE AS f1,
        (object -> 'confusion_matrix_counts')::STRUCT(y INT, yhat INT, count BIGINT)[] AS confusion_matrix_counts
    FROM (
        SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS object
        FROM metric_files
    )
    WHERE file_path LIKE '%.json' AND file_path NOT LIKE '%/%'
)"""

READ_METRIC_RECORDS = f"SELECT * EXCLUDE (written_at) FROM {PARSED_RECORDS}"

NEWEST_RECORDS = f"""
SELECT run_id, model, file_path, written_at, sample_fraction, auc_roc, auc_pr, f1
FROM {PARSED_RECORDS}
WHERE run_id IS NOT NULL AND model IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY written_at DESC, file_path DESC) = 1
"""

MODEL_LEADERBOARD = f"""
SELECT run_id, model, auc_roc, (row_number() OVER (PARTITION BY run_id ORDER BY auc_roc DESC, model))::INT AS place,
    max(auc_roc) OVER (PARTITION BY run_id) - auc_roc AS gap_to_best
FROM ({NEWEST_RECORDS})
WHERE auc_roc IS NOT NULL
"""

AUDIT_RECORDED_F1 = f"""
WITH counts AS (
    SELECT file_path, f1 AS recorded_f1,
        sum(if(y = 0 AND yhat = 0, count, 0))::BIGINT AS tn, sum(if(y = 0 AND yhat = 1, count, 0))::BIGINT AS fp,
        sum(if(y = 1 AND yhat = 0, count, 0))::BIGINT AS fn, sum(if(y = 1 AND yhat = 1, count, 0))::BIGINT AS tp
    FROM (SELECT file_path, f1, unnest(confusion_matrix_counts, recursive := true) FROM {PARSED_RECORDS})
    GROUP BY ALL
)
SELECT file_path, tn + fp + fn + tp AS test_rows, recorded_f1,
    {F1_CLASS_1} AS positive_f1, {F1_WEIGHTED} AS weighted_f1,
    CASE WHEN abs(recorded_f1 - weighted_f1) <= 1e-9 THEN 'weighted'
         WHEN abs(recorded_f1 - positive_f1) <= 1e-9 THEN 'positive' ELSE 'neither' END AS f1_kind
FROM counts
WHERE test_rows > 0
"""

_FOLD_SCORES = (
    "(SELECT * REPLACE (coalesce(step_size, 1e-1) AS step_size) FROM fold_scores)"
)

RANK_SEARCH_RESULTS = f"""
WITH results AS (
    SELECT DISTINCT ON (run_id, sample_fraction, num_folds, max_depth, max_iter, step_size, fold) *
    FROM {_FOLD_SCORES}
    WHERE isfinite(auc_roc) AND fold BETWEEN 0 AND num_folds - 1
    ORDER BY finished_at DESC, auc_roc DESC
), means AS (
    SELECT run_id, sample_fraction, num_folds, max_depth, max_iter, step_size, avg(auc_roc) AS metric_auc_roc_mean
    FROM results GROUP BY ALL HAVING count(*) = num_folds
)
SELECT *, (row_number() OVER (
    PARTITION BY run_id, sample_fraction, num_folds
    ORDER BY round(metric_auc_roc_mean, 9) DESC, max_depth, max_iter, step_size
))::INT AS place
FROM means
"""

PENDING_GRID_FITS = f"""
WITH grids(num_folds, depths, lengths, steps) AS (
    VALUES (3, [4, 5], [30, 50], [5e-2, 1e-1]), (2, [4, 5], [20, 30], [1e-1])
), needed AS (
    SELECT run_id, num_folds, max_depth, max_iter, step_size, fold::INT AS fold
    FROM (SELECT DISTINCT run_id, num_folds FROM fold_scores) JOIN grids USING (num_folds),
        unnest(depths) d(max_depth), unnest(lengths) l(max_iter), unnest(steps) s(step_size), range(num_folds) f(fold)
)
SELECT needed.*, if(count(finished_at) > 0, 'failed', 'not_started') AS state
FROM needed LEFT JOIN {_FOLD_SCORES} USING (run_id, num_folds, max_depth, max_iter, step_size, fold)
GROUP BY ALL
HAVING count(*) FILTER (isfinite(auc_roc)) = 0
"""

_VALID_TRIALS = "(FROM scaling_trials WHERE isfinite(fit_seconds) AND fit_seconds > 0)"

STRONG_SCALING_SPEEDUP = rf"""
SELECT *, min(cores) OVER series AS base_cores,
    arg_min(mean_fit_seconds, cores) OVER series / mean_fit_seconds AS speedup,
    speedup * base_cores / cores AS efficiency
FROM (
    SELECT run_id, sample_fraction, shuffle_partitions, master[7:-2]::INT AS cores,
        count(*) AS trials, avg(fit_seconds) AS mean_fit_seconds
    FROM {_VALID_TRIALS}
    WHERE regexp_full_match(master, 'local\[[1-9][0-9]{{0,5}}\]')
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY run_id, sample_fraction, shuffle_partitions)
"""

WEAK_SCALING_EFFICIENCY = f"""
WITH means AS (
    SELECT run_id, cores, sample_fraction, count(*) AS trials, avg(fit_seconds) AS mean_fit_seconds
    FROM {_VALID_TRIALS}
    JOIN (VALUES ('local[2]', 5e-2, 2), ('local[4]', 1e-1, 4), ('local[6]', 2e-1, 6)) s(master, sample_fraction, cores)
        USING (master, sample_fraction)
    WHERE shuffle_partitions = 32
    GROUP BY ALL
)
SELECT m.*,
    m.sample_fraction / (m.cores * m.mean_fit_seconds)
        / (b.sample_fraction / (b.cores * b.mean_fit_seconds)) AS efficiency
FROM means m LEFT JOIN means b ON b.run_id = m.run_id AND b.cores = 2
"""

PARTITION_OVERHEAD = f"""
SELECT *, arg_min(shuffle_partitions, (mean_fit_seconds, shuffle_partitions)) OVER series AS best_partitions,
    mean_fit_seconds / min(mean_fit_seconds) OVER series AS slowdown
FROM (
    SELECT run_id, master, sample_fraction, shuffle_partitions, count(*) AS trials, avg(fit_seconds) AS mean_fit_seconds
    FROM {_VALID_TRIALS}
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY run_id, master, sample_fraction)
"""
