"""Test reports on small synthetic tables against hand-calculated results."""

import json
import math
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signalsift.plans import features, splits
from signalsift.schema import FEATURES
from tests.awkward_tables import SCHEMAS
from tests.support import reference_draw

FIRST, SECOND = FEATURES[:2]
BASE_TIMESTAMP = datetime(2025, 1, 1, 12, tzinfo=UTC)


def make_collision(collision_id, source_file, label, first_feature):
    values = dict.fromkeys(FEATURES, 1.0) | {FIRST: first_feature}
    return {
        "collision_id": collision_id,
        "source_file": source_file,
        "label": label,
        **values,
    }


def prediction(model, collision_id, label, score):
    scores = {"prediction": float(score > 0), "raw_prediction": [-score, score]}
    return {
        "run_id": "r",
        "model": model,
        "collision_id": collision_id,
        "label": label,
        **scores,
    }


def make_metric_file(model, **metrics):
    cells = [
        {"y": y, "yhat": yhat, "count": count}
        for y, yhat, count in [(0, 0, 5), (0, 1, 1), (1, 0, 1), (1, 1, 3)]
    ]
    body = json.dumps(
        {"run_id": "r", "model": model, "confusion_matrix_counts": cells, **metrics}
    )
    return {"file_path": f"{model}.json", "written_at": BASE_TIMESTAMP, "body": body}


def make_decision_stump(tree_no):
    """Return the node rows of a stump that contributes 0.1 to the score if the first feature exceeds 2, else -0.1."""
    nodes = [
        (0, 0, 2.0, 1, 2, 0.0),
        (1, -1, 0.0, -1, -1, -1.0),
        (2, -1, 0.0, -1, -1, 1.0),
    ]
    return [
        dict(zip(SCHEMAS["tree_nodes"], ("stumps", "gbt", tree_no, 0.1, *node)))
        for node in nodes
    ]


TABLES = {
    "collisions": [
        make_collision(1, "a", 0.0, 1.0),
        make_collision(2, "a", 1.0, 2.0),
        make_collision(3, "b", 0.0, 3.0),
        make_collision(4, "b", 1.0, 3.0),
        make_collision(5, "b", 1.0, 6.0),
        make_collision(6, "b", 0.5, math.nan),
        make_collision(7, "b", None, math.inf),
    ],
    "predictions": [
        *(
            prediction("a", *row)
            for row in [(1, 1.0, 2.0), (2, 0.0, 1.0), (3, 1.0, 1.0), (4, 0.0, -1.0)]
        ),
        *(
            prediction("b", *row)
            for row in [(1, 1.0, -1.0), (1, 1.0, -1.0), (2, 0.0, -2.0), (3, 1.0, 1.0)]
        ),
        prediction("b", 5, 2.0, math.nan),
    ],
    "baseline_scores": [
        {
            "run_id": "r",
            "model": "m",
            "collision_id": collision_id,
            "label": label,
            "probability": [1 - prob, prob],
        }
        for collision_id, (label, prob) in enumerate(
            [(0, 0.1), (1, 0.5), (0, 0.52), (1, 1.0)]
        )
    ],
    "metric_files": [
        make_metric_file("gbt", auc_roc=0.75, f1=0.8),
        make_metric_file("svm", auc_roc=0.5, f1=0.75),
        make_metric_file("forest", auc_roc=0.75, f1=0.1),
    ],
    "scaling_trials": [
        dict(zip(SCHEMAS["scaling_trials"], ("r", f"local[{cores}]", *trial)))
        for cores, *trial in [
            (2, 16, 0.1, 55.61),
            (4, 16, 0.1, 32.27),
            (6, 16, 0.1, 30.26),
            (4, 32, 0.1, 48.02),
            (4, 32, 0.1, 49.10),
            (2, 32, 0.05, 50.99),
            (6, 32, 0.2, 67.57),
        ]
    ],
    "linear_models": [
        {
            "model_name": "line",
            "kind": "logreg",
            "intercept": -2.5,
            "coefficients": [2.0] + [0.0] * 17,
            "feature_std": [2.0] * 18,
        }
    ],
    "tree_nodes": [
        node for tree_no in range(10) for node in make_decision_stump(tree_no)
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def test_feature_scaling_uses_training_statistics_only(spark, data_dir):
    values = {row["collision_id"]: row[FIRST] for row in TABLES["collisions"][:5]}
    train = [
        value
        for collision_id, value in values.items()
        if reference_draw("split", collision_id) < 0.8
    ]
    stddev = math.sqrt(
        sum((value - sum(train) / len(train)) ** 2 for value in train)
        / (len(train) - 1)
    )
    scaled = {
        row.collision_id: row.features[:2]
        for row in features.scale_features(spark, data_dir).collect()
    }
    assert scaled == {
        collision_id: pytest.approx([value / stddev, 0])
        for collision_id, value in values.items()
    }


def test_split_sizes_match_reference_draws(spark, small_data):
    rows = pq.read_table(
        f"{small_data}/collisions.parquet", columns=["collision_id", "label"]
    ).to_pylist()
    sizes = splits.split_sizes(spark, small_data).collect()
    assert len(sizes) == 8
    for fraction, split, *counts in sizes:
        sample = (
            row
            for row in rows
            if reference_draw("sample", row["collision_id"]) < fraction
        )
        is_train = split == "train"
        labels = [
            row["label"]
            for row in sample
            if (reference_draw("split", row["collision_id"]) < 0.8) == is_train
        ]
        assert counts == [len(labels), labels.count(1), labels.count(0)]
