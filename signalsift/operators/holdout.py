"""Load a stored table and prepare cached train and test sets. Shared by all training jobs."""

import logging
import math
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    xxhash64,
)

from signalsift.cluster import Result, checkpoint, core_count, map_concurrently
from signalsift.functions.validity import is_valid_training_row
from signalsift.operators.columns import cast_label, get_feature_names
from signalsift.operators.learners import PACKED_FROM_ROWS, Learner, uses_packed_rows
from signalsift.operators.sampling import (
    assign_folds,
    materialized,
    sample_fraction,
    get_train_test_sets,
    with_split,
)
from signalsift.schema import KEY, LABEL, SEED
from signalsift.sources.metric_records import read_record, write_record
from signalsift.sources.tables import read_labelled_table

log = logging.getLogger(__name__)

# Every training iteration has per-partition overhead, so small datasets get few partitions. Large ones get enough
# to keep each partition's cached rows, including a tree learner's copies, at a few hundred megabytes.
MIN_ROWS_PER_PARTITION = 8_000
MAX_ROWS_PER_PARTITION = 400_000

# Below this many rows per core, a fit leaves cores idle between its jobs, which concurrent fits can use.
# Above it, additional fits would only cache more copies of the data.
TARGET_ROWS_PER_CORE = 200_000
MIN_CONCURRENT_FITS = 2
MAX_CONCURRENT_FITS = 12
# Each fit caches its input at a few hundred bytes per row. Above this many total rows per core, fits would evict each
# other's cached rows to disk and reread them on every iteration, so concurrency is limited.
CACHED_ROWS_PER_CORE = 1_000_000
# Scanning this many packed rows reads as much data as scanning a single row cached by MLlib.
PACKING_RATIO = 15

_FOLD_COL_TEMPLATE = "fold_of_{}"


@dataclass(frozen=True)
class TrainingTable:
    """The valid rows of a table: key, label of 0 or 1, and finite features."""

    rows: DataFrame
    features: tuple[str, ...]
    key: str
    usable_rows: int
    unusable_rows: int

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying DataFrame."""
        return self.rows.sparkSession


@dataclass(frozen=True)
class Holdout:
    """Cached ``rows`` and their train/test split. Equal ``fingerprint`` means the same rows, split and partitioning."""

    rows: DataFrame
    train: DataFrame
    test: DataFrame
    features: tuple[str, ...]
    key: str
    train_rows: int
    test_rows: int
    fingerprint: str

    def folded(self, folds: int) -> DataFrame:
        """Return the training set with a ``fold`` column, which is recomputed on every read unless it was cached."""
        if (fold_col := _FOLD_COL_TEMPLATE.format(folds)) in set(
            self.train.columns
        ) - set(self.features):
            return self.train.withColumn("fold", col(fold_col))
        return assign_folds(self.train, folds, key=self.key)


def build_training_table(
    df: DataFrame, features: Sequence[str] | None = None, key: str = KEY
) -> TrainingTable:
    """Filter out rows that are invalid for training, and log how many were dropped.

    The features default to all columns except the label, the key and the metadata columns. If the key
    column is missing, a surrogate key is generated and the table is checkpointed first.
    """
    if key not in df.columns:
        df = checkpoint(df.withColumn(key, monotonically_increasing_id()))
    features = tuple(
        features or (name for name in get_feature_names(df) if name != key)
    )
    is_valid = is_valid_training_row(features)
    total_count, valid_count = df.agg(count("*"), count_if(is_valid)).first()
    invalid_count = total_count - valid_count
    log.log(
        logging.WARNING if invalid_count else logging.INFO,
        "left out %d of %d rows for a label other than 0 or 1 or a feature that is not finite",
        invalid_count,
        total_count,
    )
    valid_df = cast_label(df.filter(is_valid).select(key, LABEL, *features))
    return TrainingTable(valid_df, features, key, valid_count, invalid_count)


def read_training_table(
    spark: SparkSession, path: str, features: Sequence[str] | None = None
) -> TrainingTable:
    """Read a stored table and keep the rows that are valid for training.

    Without a ``collision_id`` column, rows are keyed by a hash of their values and their row index in the file.
    Unlike Spark's seeded sampling, this gives the same split when a run resumes on another cluster.
    """
    df = read_labelled_table(spark, path)
    if KEY not in df.columns:
        df = df.withColumn(KEY, xxhash64(*df.columns, "_metadata.row_index"))
    return build_training_table(df, features, KEY)


def choose_num_partitions(spark: SparkSession, rows: float) -> int:
    """Choose the partition count for training on the given number of rows."""
    cores = core_count(spark)
    full_wave_partitions = cores * math.ceil(rows / (cores * MAX_ROWS_PER_PARTITION))
    return max(1, min(full_wave_partitions, math.ceil(rows / MIN_ROWS_PER_PARTITION)))


def get_or_record_num_partitions(
    table: TrainingTable,
    fraction: float,
    record_path: str,
    partitions: int | None = None,
) -> int:
    """Return a run's partition count, saved at ``record_path`` so it is reused if the run resumes on another cluster.

    Tree models depend on the partitioning. Falls back to ``choose_num_partitions`` if no count is given or saved.
    """
    sample_metadata = {"usable_rows": table.usable_rows, "sample_fraction": fraction}
    saved_record = read_record(table.spark, record_path) or {}
    if sample_metadata.items() <= saved_record.items() and partitions in (
        None,
        saved_record["partitions"],
    ):
        return saved_record["partitions"]
    partitions = partitions or choose_num_partitions(
        table.spark, table.usable_rows * fraction
    )
    write_record(
        table.spark, record_path, {**sample_metadata, "partitions": partitions}
    )
    return partitions


def choose_fit_parallelism(spark: SparkSession, rows: int) -> int:
    """Choose how many fits to run concurrently for the given number of rows."""
    cores, rows = core_count(spark), max(rows, 1)
    target_fits = max(TARGET_ROWS_PER_CORE * cores // rows, MIN_CONCURRENT_FITS)
    max_cached_fits = max(CACHED_ROWS_PER_CORE * cores // rows, 1)
    return min(target_fits, max_cached_fits, MAX_CONCURRENT_FITS)


def choose_gbt_parallelism(spark: SparkSession, rows: int, folds: int) -> int:
    """Choose how many GBT fits to run concurrently when each trains on all but one fold of the rows."""
    is_packed = rows * (folds - 1) / folds >= PACKED_FROM_ROWS
    return choose_fit_parallelism(spark, rows // PACKING_RATIO if is_packed else rows)


def run_parallel_fits(
    spark: SparkSession,
    fit_fn: Callable[[str], Result],
    learners: Mapping[str, Learner],
    rows: int,
) -> list[Result]:
    """Call ``fit_fn`` with each learner's name, as concurrently as the row count allows, and return results in order.

    Packed fits cache little data, so they bypass the concurrency limit and their short scans use the idle time
    between other fits' jobs.
    """
    packed_names = [
        name for name, learner in learners.items() if uses_packed_rows(learner, rows)
    ]
    batches = [
        *([name] for name in packed_names),
        [name for name in learners if name not in packed_names],
    ]

    def run_batch(batch: list[str]) -> dict[str, Result]:
        return dict(
            zip(
                batch,
                map_concurrently(
                    spark, fit_fn, batch, choose_fit_parallelism(spark, rows)
                ),
            )
        )

    results = ChainMap(*map_concurrently(spark, run_batch, batches, len(batches)))
    return [results[name] for name in learners]


@contextmanager
def cached_holdout(
    rows: DataFrame,
    features: tuple[str, ...],
    key: str,
    partitions: int,
    folds: int | None = None,
) -> Iterator[Holdout]:
    """Cache and count rows that have a ``split`` column. Raises ``ValueError`` if the training set is empty."""
    prepared_df = (
        assign_folds(rows, folds, key=key, out=_FOLD_COL_TEMPLATE.format(folds))
        if folds
        else rows
    )
    with materialized(prepared_df, partitions, key) as cached_df:
        total_count, train_count, digest = cached_df.agg(
            count("*"),
            count_if(col("split") == "train"),
            F.hex(bit_xor(xxhash64(*rows.columns))),
        ).first()
        if not train_count:
            raise ValueError("there are no usable training rows")
        train_df, test_df = get_train_test_sets(cached_df)
        fingerprint = f"{total_count}:{digest}:{partitions}"
        yield Holdout(
            cached_df,
            train_df,
            test_df,
            features,
            key,
            train_count,
            total_count - train_count,
            fingerprint,
        )


def cache_holdout(
    table: TrainingTable,
    fraction: float = 1.0,
    seed: int = SEED,
    partitions: int | None = None,
    folds: int | None = None,
) -> AbstractContextManager[Holdout]:
    """Sample the table, split the sample 80/20, and keep both sets cached inside a ``with`` block.

    ``partitions`` defaults to a count based on the sample size. The sets cannot be read after the block exits.
    If ``folds`` is given, fold assignments are computed once and cached with the rows.
    """
    sample_df = sample_fraction(table.rows, fraction, seed, table.key)
    partitions = partitions or choose_num_partitions(
        table.spark, table.usable_rows * fraction
    )
    return cached_holdout(
        with_split(sample_df, seed=seed, key=table.key),
        table.features,
        table.key,
        partitions,
        folds,
    )


def cache_full_table(table: TrainingTable) -> AbstractContextManager[DataFrame]:
    """Cache all valid rows for training inside a ``with`` block."""
    return materialized(
        table.rows, choose_num_partitions(table.spark, table.usable_rows), table.key
    )
