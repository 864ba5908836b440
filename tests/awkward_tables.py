"""Small edge-case tables. All rows, including malformed lines and records, are synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from signalsift.schema import RAW_COLUMNS, FEATURES

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_DOUBLE_LIST = pa.list_(_DOUBLE)
_SCORE_KEY_FIELDS = {"run_id": _TEXT, "model": _TEXT, "collision_id": _LONG}
_MODEL_FIELDS = {"model_name": _TEXT, "kind": _TEXT}

SCHEMAS = {
    "collisions": {
        "collision_id": _LONG,
        "source_file": _TEXT,
        "recorded_at": _TIME,
        **dict.fromkeys(RAW_COLUMNS, _DOUBLE),
    },
    "raw_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "delivered_at": _TIME,
        "line_text": _TEXT,
    },
    "predictions": {
        **_SCORE_KEY_FIELDS,
        "label": _DOUBLE,
        "prediction": _DOUBLE,
        "raw_prediction": _DOUBLE_LIST,
        "probability": _DOUBLE_LIST,
    },
    "baseline_scores": {
        **_SCORE_KEY_FIELDS,
        "label": _INT,
        "probability": _DOUBLE_LIST,
    },
    "metric_files": {"file_path": _TEXT, "written_at": _TIME, "body": _TEXT},
    "fold_scores": {
        "run_id": _TEXT,
        "sample_fraction": _DOUBLE,
        "num_folds": _INT,
        "max_depth": _INT,
        "max_iter": _INT,
        "step_size": _DOUBLE,
        "fold": _INT,
        "auc_roc": _DOUBLE,
        "finished_at": _TIME,
    },
    "scaling_trials": {
        "run_id": _TEXT,
        "master": _TEXT,
        "shuffle_partitions": _INT,
        **dict.fromkeys(
            ["sample_fraction", "fit_seconds", "eval_seconds", "auc_roc"], _DOUBLE
        ),
    },
    "linear_models": {
        **_MODEL_FIELDS,
        "intercept": _DOUBLE,
        "coefficients": _DOUBLE_LIST,
        "feature_std": _DOUBLE_LIST,
    },
    "tree_nodes": {
        **_MODEL_FIELDS,
        "tree_no": _INT,
        "tree_weight": _DOUBLE,
        "node_no": _INT,
        "feature_no": _INT,
        "threshold": _DOUBLE,
        "left_no": _INT,
        "right_no": _INT,
        "leaf_value": _DOUBLE,
    },
}

BASE_TIMESTAMP = datetime(2025, 6, 30, 23, 59, 59, tzinfo=UTC)
EDGE_CASE_NAMES = [
    "gbt",
    "GBT",
    " gbt ",
    'a, "wide"',
    "β",
    "😀",
    "ｚ",
    "",
    "two\r\nlines",
    "back\\slash",
    "null",
]
EDGE_CASE_LABELS = [None, nan, -1.0, 0.5, 2.0, -0.0, inf, 1e10]
EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "NaN",
        "Inf",
        "-Inf",
        " NaN",
        "nan",
        "+Inf",
        "Infinity",
        "NA",
        "−1.5",
        "١",
        "1d",
        "2f",
        "0x1p3",
    ),
    *(
        "1_000",
        "1 2",
        "1e",
        ".",
        "-",
        "e5",
        "--1",
        "1.2.3",
        "+1",
        ".5",
        "5.",
        "\t1.5 ",
        "1E+2",
        "-0",
        "1e-400",
        "\f1",
    ),
]


def _random_label(rng):
    return (
        rng.choice(EDGE_CASE_LABELS)
        if rng.random() < 0.1
        else float(rng.random() < 0.45)
    )


def _random_timestamp(rng):
    return BASE_TIMESTAMP + timedelta(seconds=rng.choice([-86_400, 0, 1, 1, 50_000]))


def _generate_collisions(rng):
    for index in range(400):
        values = [rng.randint(-8, 8) / 4 for _ in FEATURES[:-1]] + [0.1]
        if rng.random() < 0.1:
            values[rng.randrange(len(values))] = rng.choice([None, nan, inf, -inf])
        if rng.random() < 0.3:
            values = [-0.0] * (len(FEATURES) - 1) + [0.1]
        recorded_at = rng.choice(
            [
                None,
                datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
                _random_timestamp(rng),
                _random_timestamp(rng),
            ]
        )
        yield (index - 3) * 2**33, rng.choice(
            EDGE_CASE_NAMES
        ), recorded_at, _random_label(rng), *values
    yield 1, "one_class.csv", None, 1.0, *[0.1] * len(FEATURES)


def _generate_raw_lines(rng):
    file_names = [
        "a.csv",
        "A.csv",
        "b.csv.gz",
        "with space+%20.csv",
        "_hidden.csv",
        ".dot.csv.gz",
        "x=1:[β]*.csv",
    ]
    for line_id in range(600):
        fields = [rng.choice(["0", "1", "1.0E+00"])] + [
            f"{rng.gauss(0, 1):.4f}" for _ in FEATURES
        ]
        if rng.random() < 0.5:
            fields[rng.choice([0, 1, 9, 18])] = rng.choice(EDGE_CASE_FIELDS)
        fields = rng.choice(
            [fields] * 8
            + [fields[:7], [*fields, ""], fields * 2, [""], [" \t"], RAW_COLUMNS]
        )
        file_name = rng.choice(file_names)
        yield line_id, file_name, BASE_TIMESTAMP + timedelta(
            seconds=file_names.index(file_name) - rng.choice([0, 3])
        ), ",".join(fields)
    yield 600, "all_blank.csv", BASE_TIMESTAMP, " "
    yield 601, "run_together.csv", BASE_TIMESTAMP, "1," * 30_000


def _random_class_scores(rng, score):
    edge_cases = [
        None,
        [],
        [score],
        [0.0, 0.0, 9.0],
        *(
            [0.0, positive_score]
            for positive_score in (None, nan, inf, -0.0, -3.0, 1e300)
        ),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.15 else [1 - score, score]


def _generate_predictions(rng):
    for run_id in ("1", "01", "constant", "one_class"):
        for model in EDGE_CASE_NAMES:
            for collision_id in rng.sample(range(40), rng.choice([1, 3, 30])):
                score = (
                    0.25
                    if run_id == "constant"
                    else rng.choice([rng.randint(0, 20) / 20, rng.random()])
                )
                label = 0.0 if run_id == "one_class" else _random_label(rng)
                row = (
                    run_id,
                    model,
                    collision_id,
                    label,
                    _random_label(rng),
                    _random_class_scores(rng, score),
                    None,
                )
                yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_baseline_scores(rng):
    for run_id, model, collision_id, label, _, scores, _ in _generate_predictions(rng):
        yield run_id, model, collision_id, (
            int(label) if label in (0, 1, 2) else None
        ), scores


def _generate_metric_files(rng):
    for index in range(300):
        confusion_cells = [
            {
                "count": rng.choice([0, 5, 2**40]),
                "y": rng.choice([0, 1, 2]),
                "yhat": rng.choice([0, 1]),
            }
            for _ in range(rng.randrange(6))
        ]
        record = {
            "run_id": rng.choice(["1", "01", "2025_1"]),
            "model": rng.choice(EDGE_CASE_NAMES),
            "sample_fraction": rng.choice([0.3, 1]),
            "auc_roc": rng.choice([0.5, 0.75, rng.random()]),
            "auc_pr": 1e-7,
            "f1": rng.choice([0, 1, 2 / 3]),
            "confusion_matrix_counts": confusion_cells,
            "notes": {"model": "nested", "text": "}]"},
        }
        record[rng.choice(list(record))] = None
        del record[rng.choice(list(record))]
        body = json.dumps(
            record, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )
        malformed_bodies = [
            body[: rng.randrange(len(body))],
            "",
            "null",
            "[]",
            f"[{body}]",
            body * 2,
            f"{body} and more",
            "7",
        ]
        path_template = rng.choice(
            ["{}.json"] * 8
            + ["_{} β.json", "archive/{}.json", "{}.JSON", "{}.json.tmp"]
        )
        yield path_template.format(index), _random_timestamp(rng), (
            rng.choice(malformed_bodies) if rng.random() < 0.2 else f" {body}\n"
        )


def _generate_fold_scores(rng):
    for _ in range(900):
        num_folds = rng.choice([0, 1, 2, 2, 3, 3, 3])
        yield (
            rng.choice(["1", "01"]),
            rng.choice([0.3] * 6 + [nan]),
            num_folds,
            rng.choice([4, 5, 5, 6]),
            rng.choice([20, 30, 50]),
            rng.choice([None, 0.1, 0.05]),
            rng.randint(-1, num_folds),
            rng.choice([None, nan, inf, 0.7, 0.8, 0.8, 0.8 + 1e-12]),
            _random_timestamp(rng),
        )


def _generate_scaling_trials(rng):
    edge_case_masters = [
        "LOCAL[2]",
        "local[2] ",
        "local[2]\n",
        *(f"local[{cores}]" for cores in ("*", "02", 0, 999_999, 1_234_567)),
    ]
    for _ in range(500):
        master = rng.choice(
            edge_case_masters
            if rng.random() < 0.3
            else ["local[2]", "local[4]", "local[6]", "yarn"]
        )
        fit_seconds = rng.choice(
            [None, nan, inf, 0.0, -1.0, 20.0, 10 * rng.random(), 100 * rng.random()]
        )
        yield str(rng.randrange(6)), master, rng.choice([16, 32, 32]), rng.choice(
            [0.05, 0.1, 0.2]
        ), fit_seconds, None, None


def _generate_linear_models(rng):
    for name, kind in [
        ("logreg_1", "logreg"),
        ("logreg_β", "logreg"),
        ("svm", "linear_svm"),
    ]:
        yield name, kind, 0.0, [rng.gauss(0, 1) for _ in FEATURES], [
            rng.choice([0.0, 0.7, 2.0]) for _ in FEATURES
        ]


def _generate_unbalanced_tree(rng, depth):
    """Yield the nodes of a tree with one long branch and non-contiguous, unordered node IDs."""
    node_ids = iter(rng.sample(range(1, 1000), 2 * depth))
    node_id = 0
    for level in range(depth):
        leaf_id, next_id = next(node_ids), next(node_ids)
        children = (leaf_id, next_id) if level else (next_id, leaf_id)
        yield node_id, rng.randrange(len(FEATURES)), (
            -2.0 if level else 0.0
        ), *children, 0.0
        yield leaf_id, -1, 0.0, -1, -1, rng.random()
        node_id = next_id
    yield node_id, -1, 0.0, -1, -1, rng.random()


def _generate_tree_nodes(rng):
    for name, kind, num_trees in [
        ("forest", "random_forest", 4),
        ("long", "gbt", 23),
        ("short", "gbt", 3),
    ]:
        for tree_no in range(num_trees):
            weight = rng.choice([1.0, -0.5])
            for node in _generate_unbalanced_tree(rng, [0, 1, 40, 3][tree_no % 4]):
                yield name, kind, tree_no, weight, *node


_MODEL_ROW_GENERATORS = {
    "linear_models": _generate_linear_models,
    "tree_nodes": _generate_tree_nodes,
}
_DATA_ROW_GENERATORS = {
    "collisions": _generate_collisions,
    "raw_lines": _generate_raw_lines,
    "predictions": _generate_predictions,
    "baseline_scores": _generate_baseline_scores,
    "metric_files": _generate_metric_files,
    "fold_scores": _generate_fold_scores,
    "scaling_trials": _generate_scaling_trials,
}


def _write_tables(output_dir, row_generators):
    for name, column_types in SCHEMAS.items():
        rows = (
            row_generators[name](random.Random(name)) if name in row_generators else []
        )
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row, strict=True)) for row in rows],
            pa.schema(column_types),
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir):
    return _write_tables(output_dir, _MODEL_ROW_GENERATORS | _DATA_ROW_GENERATORS)


def write_empty_tables(output_dir):
    """Write empty data tables alongside populated model tables."""
    return _write_tables(output_dir, _MODEL_ROW_GENERATORS)
