"""Tests for the correctness and shuffle behaviour of DeLong's test. All data is synthetic."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from signalsift.operators import diagnostics, joins
from signalsift.schema import KEY
from tests.support import create_df, get_plan_metrics


def make_predictions(num_rows, models="ab", run_id="r"):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(
        {
            "run_id": run_id,
            KEY: range(num_rows),
            "label": rng.choice([-0.0, 0.0, 1.0], num_rows),
        }
    )
    return pd.concat(
        [pdf.assign(model=model, score=rng.normal(pdf.label)) for model in models],
        ignore_index=True,
    )


def reference_delong(predictions_a, predictions_b):
    """Compute class counts, both AUCs and the standard error of their difference from all positive-negative pairs."""
    joined = predictions_a.merge(predictions_b, on=[KEY, "label"])
    positives = joined[joined.label == 1]
    negatives = joined[joined.label == 0]
    a, b = (
        (1 + np.sign(positives[name].to_numpy()[:, None] - negatives[name].to_numpy()))
        / 2
        for name in ("score_x", "score_y")
    )
    variance = sum(
        diffs.var(ddof=1) / len(diffs)
        for diffs in ((a - b).mean(axis=0), (a - b).mean(axis=1))
    )
    return len(positives), len(negatives), a.mean(), b.mean(), np.sqrt(variance)


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_matches_reference_with_ties_duplicates_missing_values_and_null_keys(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pdf = pd.concat(
        [make_predictions(600, "abc"), make_predictions(100, run_id=None)],
        ignore_index=True,
    )
    pdf["score"] = pdf.score.round(2) * (pdf.index % 7 < 4)
    pdf.loc[::11, "score"] = np.nan
    pdf.loc[::13, "label"] = np.nan
    result = diagnostics.compute_auc_differences(
        create_df(spark, pd.concat([pdf, pdf[::5]]))
    )
    actual = {row[:3]: row[3:8] for row in result.collect()}

    valid_pdf = pdf.dropna(subset=["label", "score"])
    expected = {}
    for run_id, run_pdf in {
        "r": valid_pdf.dropna(),
        None: valid_pdf[valid_pdf.run_id.isna()],
    }.items():
        for (a, predictions_a), (b, predictions_b) in combinations(
            run_pdf.groupby("model"), 2
        ):
            expected[run_id, a, b] = pytest.approx(
                reference_delong(predictions_a, predictions_b), abs=1e-12
            )
    assert actual == expected


def test_returns_no_model_pairs_without_shared_rows(spark):
    for df in (
        create_df(spark, make_predictions(5, "a")),
        create_df(spark, make_predictions(5)).limit(0),
    ):
        assert diagnostics.compute_auc_differences(df).collect() == []


def test_placement_join_uses_one_shuffle_per_model(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    num_rows = 2_000
    result = diagnostics.compute_auc_differences(
        create_df(spark, make_predictions(num_rows))
    )
    assert sum(get_plan_metrics(result, "shuffleRecordsWritten")) < 4.1 * num_rows


def test_tied_scores_do_not_skew_join_keys(spark, monkeypatch):
    num_rows, max_key_counts = 4_000, []

    def lookup_spy(df, table, key, *args):
        if not table.is_small:
            max_key_counts.append(
                df.groupBy(key).count().agg(F.max("count")).first()[0]
            )
        return joins.lookup(df, table, key, *args)

    monkeypatch.setattr(diagnostics, "lookup", lookup_spy)
    (row,) = diagnostics.compute_auc_differences(
        create_df(spark, make_predictions(num_rows).assign(score=1.5))
    ).collect()
    assert (row.positives + row.negatives, row.auc_a, row.auc_b, row.std_error) == (
        num_rows,
        0.5,
        0.5,
        0,
    )
    assert max(max_key_counts) < num_rows / 30
