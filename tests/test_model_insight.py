"""Tests for correlations, permutation importance and model promotion against pandas and NumPy references."""

import json
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from signalsift.operators import joins
from signalsift.operators.learners import score
from signalsift.plans import features
from signalsift.plans.inputs import load_collisions, load_valid_collisions
from signalsift.plans.promotion import CUT_OFF, retrain_and_promote_model
from signalsift.schema import FEATURES, KEY
from signalsift.sources.saved_models import load_model
from tests.support import FAST_MODELS, pairwise_auc


@pytest.mark.parametrize(
    ("tables", "broadcast_bytes"),
    [("small_data", 0), ("awkward_data", 2**30), ("empty_data", 0)],
)
def test_correlations_match_pandas(
    spark, request, monkeypatch, tables, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    data_dir = request.getfixturevalue(tables)
    valid_pdf = load_valid_collisions(spark, data_dir).toPandas()
    actual = features.feature_correlations(spark, data_dir).toPandas()
    assert (
        len(actual) == len(actual.groupby(["label", "feature_a", "feature_b"])) == 306
    )
    for label, pairs in actual.groupby("label"):
        values = valid_pdf.loc[valid_pdf.label == label, list(FEATURES)]
        assert set(pairs.row_count) == {len(values)}
        for method, matrix in {
            "pearson": values.corr(),
            "spearman": values.rank().corr(),
        }.items():
            expected = [matrix[a][b] for a, b in zip(pairs.feature_a, pairs.feature_b)]
            assert np.allclose(
                pairs[method].astype(float), expected, rtol=0, atol=1e-9, equal_nan=True
            )


def test_promotes_model_with_best_out_of_time_auc(spark, small_data, tmp_path):
    train_ids = []

    def spy_learner(train_df, feature_cols):
        train_ids.extend(row[KEY] for row in train_df.collect())
        return FAST_MODELS["gbt"](train_df, feature_cols)

    results = retrain_and_promote_model(
        spark, small_data, str(tmp_path), "r1", learner=spy_learner
    ).toPandas()
    valid_df = load_collisions(spark, small_data).join(
        load_valid_collisions(spark, small_data), KEY, "semi"
    )
    pre_cutoff_df = valid_df.where(valid_df.recorded_at < CUT_OFF)
    post_cutoff_df = valid_df.where(valid_df.recorded_at >= CUT_OFF)
    assert sorted(train_ids) == sorted(row[KEY] for row in pre_cutoff_df.collect())
    assert set(zip(results.train_rows, results.test_rows)) == {
        (len(train_ids), post_cutoff_df.count())
    }
    scored = score(
        load_model(spark, str(tmp_path / "models" / "gbt_r1")), post_cutoff_df
    ).toPandas()
    (challenger_auc,) = results.auc_roc[results.role == "challenger"]
    assert challenger_auc == pytest.approx(pairwise_auc(scored.label, scored.raw_score))
    record = json.loads((tmp_path / "promotions" / "r1.json").read_text())
    assert list(results.model_name[results.promoted]) == [
        record["promoted"]["model_name"]
    ]
    assert record["promoted"]["auc_roc"] == results.auc_roc.max() and len(results) == 8


def test_empty_input_skips_challenger_and_promotion(spark, empty_data, tmp_path):
    rows = retrain_and_promote_model(
        spark, empty_data, str(tmp_path), "r1", datetime(2025, 1, 1, tzinfo=UTC)
    ).collect()
    assert len(rows) == 6 and {(row.role, *row[2:]) for row in rows} == {
        ("saved", 0, 0, None, False)
    }
