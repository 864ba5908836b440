"""Spark session utilities: config overrides, checkpointing, repartitioning and concurrent job submission."""

import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from signalsift.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
CHECKPOINT_DIR_ENV_VAR = "SIGNALSIFT_CHECKPOINT_DIR"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A separate key is needed because Spark's own checkpoint config cannot be changed in a running session.
_RESOLVED_CHECKPOINT_DIR_CONF = "signalsift.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily override the shuffle partition count, restoring it on exit."""
    return _override_conf(spark, SHUFFLE_PARTITIONS_CONF, str(num_partitions))


def override_arrow_batch_size(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily override the maximum number of rows per Arrow batch, restoring it on exit."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows)
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``; checkpoints go there from now on.

    Where none is named, a cluster gets an error, because a folder on one machine is lost with that machine. A
    single-machine session takes the environment variable ``SIGNALSIFT_CHECKPOINT_DIR``, or else its warehouse.
    """
    sc = spark.sparkContext
    # Spark writes checkpoints to a subdirectory of the configured directory.
    current_dir = posixpath.dirname(sc.getCheckpointDir() or "")
    checkpoint_dir = (
        spark.conf.get(_RESOLVED_CHECKPOINT_DIR_CONF, None)
        or spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or current_dir
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = (
            os.environ.get(CHECKPOINT_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
    if not current_dir or current_dir != files.qualify_path(spark, checkpoint_dir):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@contextmanager
def checkpoints_in(spark: SparkSession, folder: str | None) -> Iterator[None]:
    """Temporarily use ``folder``, if given, as the checkpoint directory. The override affects the whole session."""
    previous_dir = spark.sparkContext.getCheckpointDir()
    try:
        with _override_conf(
            spark, _RESOLVED_CHECKPOINT_DIR_CONF, folder or ensure_checkpoint_dir(spark)
        ):
            ensure_checkpoint_dir(spark)
            yield
    finally:
        if folder and previous_dir:
            spark.sparkContext.setCheckpointDir(posixpath.dirname(previous_dir))


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for output with no explicit destination."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and delete its shuffle files, which would otherwise remain until garbage collection."""
    checkpointed_df = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


@contextmanager
def checkpointed_for_now(
    rows: DataFrame, keep_shuffles: bool = True
) -> Iterator[DataFrame]:
    """Yield a checkpointed DataFrame. The checkpoint is deleted on exit and must not be read afterwards."""
    checkpointed_df = (
        checkpoint(rows) if keep_shuffles else checkpoint_with_shuffle_cleanup(rows)
    )
    try:
        yield checkpointed_df
    finally:
        files.delete_scratch_folder(
            rows.sparkSession,
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get(),
        )


@contextmanager
def staged(
    rows: DataFrame, rows_per_file: int | None = None, keep_shuffles: bool = True
) -> Iterator[DataFrame]:
    """Yield the DataFrame materialized as compressed Parquet in a scratch directory that is deleted on exit."""
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "staged")
    try:
        with (
            nullcontext()
            if keep_shuffles
            else _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")
        ):
            (
                rows.write.option("maxRecordsPerFile", rows_per_file)
                if rows_per_file
                else rows.write
            ).parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        files.delete_scratch_folder(spark, staging_dir)


def repartition_small_scan(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a scan of a few small files by a unique key, so that expensive per-row work uses all cores.

    A scan with enough files or splits to keep the cluster busy is returned unchanged, avoiding a shuffle.
    """
    num_cores = core_count(df.sparkSession)
    if df.rdd.getNumPartitions() > num_cores or len(df.inputFiles()) >= num_cores:
        return df
    return df.repartition(num_cores, key_col)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Fitting a model runs many short Spark jobs in sequence, leaving cores idle unless another fit runs concurrently.
    On failure, items that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
