"""Helpers for comparing Spark results with DuckDB, and brute-force reference implementations of the metrics."""

import hashlib
import math
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from signalsift.operators import learners

# Lightweight versions of all four model types, for tests that check pipeline logic rather than model quality.
FAST_MODELS = {
    "logreg": partial(learners.fit_logreg, max_iter=5),
    "random_forest": partial(learners.fit_random_forest, trees=5, max_depth=4),
    "gbt": partial(learners.fit_gbt, max_iter=3, max_depth=3),
    "linear_svm": partial(learners.fit_linear_svm, max_iter=5),
}


def create_df(spark, data):
    """Create a Spark DataFrame from a dict of columns or a pandas DataFrame, converting NaN to null."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.DataFrame(data), preserve_index=False)
    )


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list):
        return str(
            [
                _sort_key(item)
                for item in sorted(value, key=lambda item: isinstance(item, float))
            ]
        )
    if isinstance(value, float):
        return f"{value + 0.0:.6e}"
    return str(value.timestamp()) if isinstance(value, datetime) else repr(value)


def _values_equal(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_equal(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(
        sorted(actual.to_pylist(), key=_sort_key),
        sorted(expected.to_pylist(), key=_sort_key),
    ):
        assert _values_equal(left, right), f"{left} != {right}"


def assert_matches_sql(df, sql, data_dir):
    assert_same_rows(df.toArrow(), run_duckdb_sql(sql, data_dir))


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_plan_metrics(df, metric):
    """Return a metric's values from the executed plan nodes that report it. Reused nodes are counted once."""
    df.collect()
    values = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return values


def reference_draw(salt, key):
    """Return the expected deterministic uniform value in [0, 1) for a salt and row key."""
    return int(hashlib.md5(f"{salt}:42:{key}".encode()).hexdigest()[:8], 16) / 2**32


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing the scores of all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


def precision_recall_areas(labels, scores):
    """Compute trapezoidal PR AUC and average precision by reclassifying all rows at every threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    labels_by_threshold = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    precision = np.array([selected.mean() for selected in labels_by_threshold])
    recall = np.array(
        [0, *(selected.sum() / labels.sum() for selected in labels_by_threshold)]
    )
    return float(np.trapezoid([precision[0], *precision], recall)), float(
        np.diff(recall) @ precision
    )


def weighted_f1(tn, fp, fn, tp):
    positive_f1 = 2 * tp / (2 * tp + fp + fn) if tp else 0
    negative_f1 = 2 * tn / (2 * tn + fp + fn) if tn else 0
    return ((tp + fn) * positive_f1 + (tn + fp) * negative_f1) / (tn + fp + fn + tp)


def is_within_sampling_error(count, trials, probability):
    """Return whether a count is within five standard deviations (plus one) of the binomial mean."""
    return abs(count - trials * probability) <= 1 + 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def get_single_csv(directory):
    (path,) = Path(directory).glob("*.csv")
    return path
