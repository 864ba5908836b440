import os
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest

from signalsift.cli import QUERIES, main
from signalsift.schema import RAW_COLUMNS
from tests.support import get_single_csv


@pytest.fixture
def source(small_data, tmp_path):
    (tmp_path / "in").mkdir()
    pdf = pd.read_parquet(f"{small_data}/collisions.parquet", columns=list(RAW_COLUMNS))
    pdf.to_csv(tmp_path / "in" / "delivery.csv.gz", header=False, index=False)
    return tmp_path / "in"


def run(*args):
    main([str(arg) for arg in args])


def test_individual_stages_match_full_pipeline(spark, source, tmp_path, capsys):
    options = ["--run-id", "r1", "--models", "logreg"]
    pipeline_dir = tmp_path / "whole"
    staged_dir = tmp_path / "staged"
    run("run-all", source, pipeline_dir, *options)
    assert "|1200 " in capsys.readouterr().out

    run("ingest", source, staged_dir / "table")
    run("compare", staged_dir / "table", staged_dir, *options)
    run("summarize", staged_dir / "metrics", staged_dir / "report")
    pipeline_report = pd.read_csv(get_single_csv(pipeline_dir / "reports" / "all_runs"))
    pd.testing.assert_frame_equal(
        pd.read_csv(get_single_csv(staged_dir / "report")), pipeline_report
    )
    assert (
        list(pipeline_report.model) == ["logreg"] and pipeline_report.auc_roc[0] > 0.7
    )

    run("publish", staged_dir, tmp_path / "data", *options)
    assert list(
        pd.read_parquet(tmp_path / "data" / "linear_models.parquet").model_name
    ) == ["logreg_r1"]


def test_pipeline_writes_nothing_when_input_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("run-all", tmp_path / "nowhere", tmp_path / "root")
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("command", [["ingest-new"], ["stream", "ingest"]])
def test_incremental_ingest_is_idempotent_and_supports_training(
    spark, source, tmp_path, command
):
    for _ in range(2):
        run(*command, source, tmp_path / "root")
    assert spark.read.parquet(str(tmp_path / "root" / "table")).count() == 1200
    run(
        "compare",
        tmp_path / "root" / "table",
        tmp_path / "runs",
        "--run-id",
        "r1",
        "--models",
        "logreg",
    )
    assert (tmp_path / "runs" / "metrics" / "logreg_r1.json").exists()


def test_query_result_can_be_saved(spark, small_data, tmp_path):
    assert {
        "roc_auc",
        "keyed_split",
        "train_gbt",
        "model_leaderboard",
    } <= QUERIES.keys()
    run("query", "label_distribution", small_data, "--save", tmp_path / "saved")
    assert pd.read_parquet(tmp_path / "saved").row_count.sum() == 1200


def test_scaling_trials_run_sequentially_on_each_master(small_data, tmp_path):
    options = "--run-id r1 --masters local[1] local[2] --fractions 0.2 0.4 --partitions 2 --trees 1".split()
    command = [
        sys.executable,
        "-m",
        "signalsift",
        "scaling",
        f"{small_data}/collisions.parquet",
        tmp_path,
        *options,
    ]
    submit_args = f"--conf spark.ui.enabled=false --conf spark.checkpoint.dir={tmp_path / 'shared'} pyspark-shell"
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": submit_args}
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        env=env,
        check=True,
        timeout=600,
        capture_output=True,
    )
    report = pd.read_csv(get_single_csv(tmp_path / "reports" / "scaling_results_r1"))
    assert report[["experiment", "master", "sample_fraction"]].values.tolist() == [
        ["strong", "local[1]", 0.1],
        ["strong", "local[2]", 0.1],
        ["weak", "local[1]", 0.2],
        ["weak", "local[2]", 0.4],
    ]
