"""Tests for streaming jobs, including restarts between deliveries and micro-batch replay. All data is synthetic."""

import gzip
import json
import os
import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from signalsift import schema
from signalsift.sources import deliveries
from signalsift.sources.snapshots import SnapshotTable
from signalsift.streaming import jobs
from signalsift.streaming.inboxes import (
    watch_deliveries,
    watch_metric_folder,
    read_parquet_stream,
)
from signalsift.streaming.sinks import StreamOutput
from tests.support import pairwise_auc


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return StreamOutput(str(tmp_path / "output"))


def simulate_crash_before_commit(output, batch_id):
    """Delete the batch's commit log entry to simulate a crash after its output was written."""
    for path in Path(output.progress, "commits").iterdir():
        if path.name in (str(batch_id), f".{batch_id}.crc"):
            path.unlink()


def read_current_snapshot(spark, output):
    return sorted(
        map(tuple, SnapshotTable(spark, output.table).read().collect()), key=str
    )


def test_ingests_lines_exactly_once_including_late_files(spark, inbox, output):
    def run_ingestion():
        jobs.ingest_lines(
            watch_deliveries(spark, str(inbox), files_per_batch=1), output
        ).awaitTermination()
        return sorted(
            map(tuple, jobs.get_ingested_counts(spark, output).collect()), key=str
        )

    valid_line = "1" + ",0.5" * 18
    (inbox / "a.csv").write_text(f"{valid_line}\n{valid_line}\n\n0,1\n-0,1\n0,1\n")
    (inbox / "b.csv.gz").write_bytes(gzip.compress(b"junk\n"))
    initial_counts = [
        ("a.csv", 0.0, 3, 0),
        ("a.csv", 1.0, 2, 2),
        ("b.csv.gz", None, 1, 0),
    ]
    assert run_ingestion() == initial_counts

    simulate_crash_before_commit(output, 1)
    (inbox / "late.csv").write_text(valid_line)
    os.utime(inbox / "late.csv", (10**9, 10**9))
    assert (
        run_ingestion() == run_ingestion() == [*initial_counts, ("late.csv", 1.0, 1, 1)]
    )
    assert Path(output.table, "label=1.0").is_dir()


def test_large_gzip_input_is_written_in_parallel(spark, inbox, output, monkeypatch):
    monkeypatch.setattr(deliveries, "SMALL_GZIP_BYTES", 200)
    (inbox / "large.csv.gz").write_bytes(
        gzip.compress("".join(f"1,{i}\n" for i in range(500)).encode())
    )
    (inbox / "small.csv.gz").write_bytes(gzip.compress(b"0,1\n0,2\n"))
    jobs.ingest_lines(watch_deliveries(spark, str(inbox)), output).awaitTermination()
    counts = sorted(map(tuple, jobs.get_ingested_counts(spark, output).collect()))
    assert counts == [("large.csv.gz", 1.0, 500, 0), ("small.csv.gz", 0.0, 2, 0)]
    file_counts = [
        len(list(Path(output.table, f"label={label}").glob("*.parquet")))
        for label in (0.0, 1.0)
    ]
    assert file_counts == [1, spark.sparkContext.defaultParallelism]


@pytest.mark.parametrize(
    ("watch", "name"),
    [
        (watch_deliveries, "_b.csv"),
        (watch_deliveries, "12:30.csv"),
        (watch_metric_folder, ".c.json"),
    ],
)
def test_unsupported_filename_is_reported_in_error(spark, inbox, watch, name):
    (inbox / name).write_text("1")
    with pytest.raises(ValueError, match=name):
        watch(spark, str(inbox))


def test_late_rows_are_aggregated_by_utc_event_date(spark, inbox, output):
    def process_batch(filename, timestamps, labels):
        pdf = pd.DataFrame(
            {"recorded_at": pd.to_datetime(timestamps, utc=True), "label": labels}
        )
        pdf.to_parquet(inbox / filename, coerce_timestamps="us")
        jobs.track_class_balance(
            read_parquet_stream(spark, str(inbox), schema.COLLISION_SCHEMA), output
        ).awaitTermination()
        return read_current_snapshot(spark, output)

    december_row = (date(2025, 12, 1), 1, 0, 0, 1, None)
    first_snapshot = process_batch(
        "0", ["2025-01-01 23:59", "2025-12-01 00:00"], [1.0, 0.5]
    )
    assert first_snapshot == [(date(2025, 1, 1), 1, 1, 0, 0, 1.0), december_row]
    simulate_crash_before_commit(output, 0)
    assert process_batch("1", ["2025-01-01 00:00", None], [0.0, 0.0]) == [
        (None, 1, 0, 1, 0, 0.0),
        (date(2025, 1, 1), 2, 1, 1, 0, 0.5),
        december_row,
    ]


def test_f1_updates_incrementally_while_stream_runs(spark, inbox, tmp_path):
    output = StreamOutput(str(tmp_path / "output"), interval="100 milliseconds")
    query = jobs.track_f1(
        read_parquet_stream(spark, str(inbox), schema.PREDICTION_SCHEMA), output
    )

    def process_batch(filename, labels, predictions):
        pdf = pd.DataFrame(
            {"run_id": "r", "model": "m", "label": labels, "prediction": predictions}
        )
        pdf.to_parquet(tmp_path / filename)
        shutil.move(tmp_path / filename, inbox)
        query.processAllAvailable()
        return read_current_snapshot(spark, output)

    try:
        assert process_batch("0", [0.0, 0.5], [0.0, 1.0]) == [
            ("r", "m", 1, 0, 0, 0, 0.0, 1.0)
        ]
        assert process_batch("1", [0.0, 1.0, 1.0, 1.0], [1.0, 0.0, 1.0, None]) == [
            ("r", "m", 1, 1, 1, 1, 0.5, 0.5)
        ]
    finally:
        query.stop()


def test_streaming_auc_approximates_exact_auc_with_bounded_state(spark, inbox, output):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 6_000, dtype="int32")
    scores = np.clip(rng.normal(0.4 + 0.2 * labels, 0.25), 0, 1)
    pdf = pd.DataFrame(
        {
            "run_id": "r",
            "model": "m",
            "label": labels,
            "probability": [[1 - s, s] for s in scores],
        }
    )
    out_of_range = pdf[:3].assign(probability=[[0.0, 1.5], [0.0, -0.1], []])
    for batch_id, batch_pdf in enumerate(
        [pdf[:2_000], pd.concat([pdf[2_000:], out_of_range])]
    ):
        batch_pdf.to_parquet(inbox / str(batch_id), index=False)
        jobs.track_roc_auc(
            read_parquet_stream(spark, str(inbox), schema.BASELINE_SCORE_SCHEMA), output
        ).awaitTermination()

    ((_, _, positives, negatives, auc_roc),) = read_current_snapshot(spark, output)
    assert (positives, negatives) == (labels.sum(), len(labels) - labels.sum())
    assert auc_roc == pytest.approx(pairwise_auc(labels, scores), abs=2e-4)
    assert auc_roc == pytest.approx(
        pairwise_auc(labels, np.floor(scores * jobs.PROBABILITY_BINS)), abs=1e-12
    )
    assert spark.read.format("statestore").load(output.progress).count() == 1


def test_auc_state_updates_only_for_models_in_batch(spark, inbox, output):
    def process_batch(filename, models, labels, scores):
        data = {
            "model": models,
            "label": np.int32(labels),
            "probability": [[1 - score, score] for score in scores],
        }
        pd.DataFrame(data).to_parquet(inbox / filename)
        query = jobs.track_roc_auc(
            read_parquet_stream(spark, str(inbox), schema.BASELINE_SCORE_SCHEMA), output
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    assert (
        process_batch("0", ["a", "a", "b", "b"], [0, 1, 0, 1], [0.2, 0.7, 0.2, 0.7])
        == 2
    )
    simulate_crash_before_commit(output, 0)
    assert process_batch("1", ["b"], [0], [0.9]) == 1
    assert read_current_snapshot(spark, output) == [
        (None, "a", 1, 1, 1.0),
        (None, "b", 1, 2, 0.5),
    ]


def test_tracks_best_runs_and_skips_malformed_metric_files(spark, inbox, output):
    def process_batch(**records):
        for run_id, (model, auc_roc) in records.items():
            (inbox / f"{run_id}.json").write_text(
                json.dumps({"run_id": run_id, "model": model, "auc_roc": auc_roc})
            )
        jobs.track_best_runs(
            watch_metric_folder(spark, str(inbox)), output
        ).awaitTermination()
        return read_current_snapshot(spark, output)

    (inbox / "cut.json").write_text('{"run_id": "x", "model": "gbt", "auc_roc": 1.0')
    (inbox / "archive").mkdir()
    (inbox / "archive" / "old.json").write_text(
        '{"run_id": "x", "model": "gbt", "auc_roc": 1.0}'
    )
    assert process_batch(c=("gbt", 0.8), d=("gbt", None)) == [
        ("gbt", 1, 0.8, "c", "c.json")
    ]
    assert process_batch(a=("GBT", 0.1), b=("gbt", 0.8), e=("gbt", 0.7)) == [
        ("GBT", 1, 0.1, "a", "a.json"),
        ("gbt", 3, 0.8, "b", "b.json"),
    ]
