"""Command-line interface with one subcommand per job. Configure cluster size and memory through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from signalsift import schema
from signalsift.cluster import CHECKPOINT_DIR_CONF
from signalsift.operators.holdout import TrainingTable, read_training_table
from signalsift.operators.learners import CLASSIFIERS, Learner
from signalsift.operators.sampling import SAMPLE_SIZE
from signalsift.operators.tuning import PRESETS
from signalsift.plans import (
    baseline,
    comparison,
    evaluation,
    features,
    history,
    incremental_ingest,
    ingest,
    promotion,
    publishing,
    scaling,
    scoring,
    splits,
    training,
    tuning,
)
from signalsift.sources.deliveries import read_lines
from signalsift.sources.workspace import Workspace, new_run_id
from signalsift.streaming import jobs
from signalsift.streaming.inboxes import (
    watch_deliveries,
    watch_metric_folder,
    read_parquet_stream,
)
from signalsift.streaming.sinks import StreamOutput

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 40
INBOX_POLL_SECONDS = 600

# All plans whose only required input is a data directory.
QUERIES = {
    name: plan
    for module in (evaluation, features, history, ingest, scoring, splits, training)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(plan).parameters
}

_FILE_STREAMS = {
    "ingest": (jobs.ingest_lines, watch_deliveries),
    "best-runs": (jobs.track_best_runs, watch_metric_folder),
}
_TRACKERS = {
    "class-balance": (jobs.track_class_balance, schema.COLLISION_SCHEMA),
    "f1": (jobs.track_f1, schema.PREDICTION_SCHEMA),
    "roc-auc": (jobs.track_roc_auc, schema.BASELINE_SCORE_SCHEMA),
}


def _connect(args: Arguments, master: str | None = None) -> SparkSession:
    """Return the active session, or create one on ``master`` or the configured cluster."""
    builder = SparkSession.builder.appName("signalsift")
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if args.checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR_CONF, args.checkpoint_dir)
    return (builder.master(master) if master else builder).getOrCreate()


def _get_workspace(args: Arguments) -> Workspace:
    return Workspace(args.root, args.run_id or new_run_id())


def _load_training_table(args: Arguments) -> TrainingTable:
    return read_training_table(_connect(args), args.table)


def _select_models(args: Arguments) -> dict[str, Learner]:
    return {name: CLASSIFIERS[name] for name in args.models}


def _ingest(args: Arguments) -> DataFrame:
    """Overwrite a label-partitioned table with CSV deliveries."""
    if args.quarantine:
        return ingest.validate_and_ingest(
            read_lines(_connect(args), args.source), args.table, args.quarantine
        )
    return ingest.ingest(_connect(args), args.source, args.table)


def _ingest_new(args: Arguments) -> DataFrame:
    """Ingest the deliveries that have not been loaded yet."""
    table = incremental_ingest.GrowingTable(_connect(args), args.root)
    load_no = table.load(args.inbox)
    return incremental_ingest.summarize_loads(table).filter(f"load_no = {load_no}")


def _compare(args: Arguments) -> DataFrame:
    """Train, save and compare classifiers on one split."""
    return comparison.compare_models(
        _load_training_table(args),
        _get_workspace(args),
        _select_models(args),
        args.fraction,
        args.partitions,
    )


def _summarize(args: Arguments) -> DataFrame:
    """Flatten a directory of metric records into one CSV report."""
    return history.summarize_runs(
        _connect(args), args.metrics, args.report, args.run_id, not args.json_lines
    )


def _run_all(args: Arguments) -> DataFrame:
    """Run ingest, compare and summarize end to end."""
    return comparison.files_to_summary(
        _connect(args),
        args.source,
        _get_workspace(args),
        _select_models(args),
        args.fraction,
    )


def _baseline(args: Arguments) -> DataFrame:
    """Fit and evaluate the two baselines on a fixed-size sample."""
    return baseline.compare_baselines(
        _load_training_table(args), _get_workspace(args), args.size
    )


def _tune(args: Arguments) -> DataFrame:
    """Run a cross-validated grid search over boosted-tree hyperparameters."""
    return tuning.tune_gbt(
        _load_training_table(args),
        _get_workspace(args),
        PRESETS[args.preset],
        args.checkpoint_dir,
        args.partitions,
    )


def _scaling(args: Arguments) -> DataFrame:
    """Benchmark boosted-tree training time across partition counts and data sizes."""
    sweep_args = _get_workspace(args), args.partitions, args.fractions, args.trees
    if args.masters:
        return scaling.sweep_clusters(
            partial(_connect, args), args.masters, args.table, *sweep_args
        )
    return scaling.sweep_partitions_and_size(_load_training_table(args), *sweep_args)


def _publish(args: Arguments) -> None:
    """Export a run's saved models to the linear_models and tree_nodes tables."""
    publishing.publish_models(
        _connect(args), _get_workspace(args), args.data_dir, args.models
    )


def _promote(args: Arguments) -> DataFrame:
    """Retrain on a time-based split and record the model that performs best on the test set."""
    cutoff = args.cut_off if args.cut_off.tzinfo else args.cut_off.replace(tzinfo=UTC)
    return promotion.retrain_and_promote_model(
        _connect(args), args.data_dir, args.root, args.run_id, cutoff
    )


def _query(args: Arguments) -> DataFrame:
    """Run one plan on the tables in a data directory."""
    result = QUERIES[args.name](_connect(args), args.data_dir)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return _connect(args).read.parquet(args.save)


def _stream(args: Arguments) -> None:
    """Run a streaming job on an input directory, resuming from its checkpoint."""
    spark = _connect(args)
    output = StreamOutput(args.root, args.interval)
    job, read_stream = _FILE_STREAMS.get(args.name, (None, None))
    if job:
        query = job(read_stream(spark, args.inbox, args.files_per_batch), output)
        # Recreating the source raises if an unsupported file has arrived since the last check.
        while not query.awaitTermination(INBOX_POLL_SECONDS):
            read_stream(spark, args.inbox)
    elif args.name == "score":
        if not args.linear_models:
            raise SystemExit("the score stream needs --linear-models")
        stream_df = read_parquet_stream(
            spark, args.inbox, schema.COLLISION_SCHEMA, args.files_per_batch
        )
        query = jobs.score_collisions(
            stream_df, spark.read.parquet(args.linear_models), output
        )
    else:
        tracker, table_schema = _TRACKERS[args.name]
        query = tracker(
            read_parquet_stream(spark, args.inbox, table_schema, args.files_per_batch),
            output,
        )
    query.awaitTermination()


_PATHS = {
    "source": "a CSV file, a glob pattern or a folder of deliveries",
    "inbox": "the folder in which files arrive",
    "table": "the labelled Parquet table",
    "root": "the folder that takes the job's output",
    "metrics": "the folder of JSON metric records",
    "report": "the folder that takes the CSV report",
    "data_dir": "the folder of the <table>.parquet tables",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="signalsift", description="Tell signal from background, on Spark."
    )
    parser.add_argument(
        "--checkpoint-dir",
        help=f"a folder that all executors share (default: {CHECKPOINT_DIR_CONF})",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *paths: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        if names:
            sub.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for path in paths:
            sub.add_argument(path, help=_PATHS[path])
        return sub

    def add_training_command(
        name: str, handler: Callable, source: str = "table"
    ) -> argparse.ArgumentParser:
        sub = add_command(name, handler, source, "root")
        sub.add_argument(
            "--run-id",
            help="names the outputs (default: the time); compare and tune resume a known id",
        )
        return sub

    sub = add_command("ingest", _ingest, "source", "table")
    sub.add_argument(
        "--quarantine",
        help="load only lines that are fit for training, and put the others here",
    )
    add_command("ingest-new", _ingest_new, "inbox", "root")

    compare_parser = add_training_command("compare", _compare)
    for sub in (compare_parser, add_training_command("run-all", _run_all, "source")):
        sub.add_argument(
            "--fraction",
            type=float,
            default=comparison.SAMPLE_FRACTION,
            help="the share of rows used",
        )
        sub.add_argument(
            "--models", nargs="+", choices=CLASSIFIERS, default=list(CLASSIFIERS)
        )

    sub = add_command("summarize", _summarize, "metrics", "report")
    sub.add_argument("--run-id", help="report on this run only")
    sub.add_argument(
        "--json-lines", action="store_true", help="each line is a record, not each file"
    )

    add_training_command("baseline", _baseline).add_argument(
        "--size", type=int, default=SAMPLE_SIZE, help="rows to sample"
    )
    tune_parser = add_training_command("tune", _tune)
    tune_parser.add_argument("--preset", choices=PRESETS, default="light")
    for sub in (compare_parser, tune_parser):
        sub.add_argument(
            "--partitions",
            type=int,
            help="to fit on (default: by size, or as when the run began)",
        )

    sub = add_training_command("scaling", _scaling)
    sub.add_argument(
        "--partitions", nargs="+", type=int, default=scaling.PARTITION_COUNTS
    )
    sub.add_argument(
        "--fractions", nargs="+", type=float, default=scaling.SWEEP_FRACTIONS
    )
    sub.add_argument(
        "--masters",
        nargs="+",
        help="repeat the trials on these clusters, one per fraction",
    )
    sub.add_argument(
        "--trees", type=int, default=scaling.TRIAL_TREES, help="trees per fit"
    )

    sub = add_command("publish", _publish, "root", "data_dir")
    sub.add_argument(
        "--run-id", required=True, help="the run whose models are published"
    )
    sub.add_argument("--models", nargs="+", default=list(CLASSIFIERS))

    sub = add_training_command("promote", _promote, "data_dir")
    sub.add_argument(
        "--cut-off",
        type=datetime.fromisoformat,
        required=True,
        help="when the test rows begin, in UTC",
    )

    sub = add_command("query", _query, "data_dir", names=sorted(QUERIES))
    sub.add_argument(
        "--save", help="also write the whole result to this new Parquet folder"
    )

    sub = add_command(
        "stream", _stream, "inbox", "root", names=[*_FILE_STREAMS, "score", *_TRACKERS]
    )
    sub.add_argument(
        "--interval",
        help="such as '1 minute'; without it, work off what has arrived and end",
    )
    sub.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    sub.add_argument(
        "--linear-models", help="the linear model table of the score stream"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("signalsift").setLevel(logging.INFO)
    result = args.run(args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
