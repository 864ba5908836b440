"""Binned training data for tree models, stored at one byte per feature and cached in blocks.

A *block* is a key and a byte matrix with one column per training row: each feature's bin index, then the label.
Functions that run in tasks reference nothing else in this package, so executors need only NumPy and Arrow.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalsift.cluster import core_count
from signalsift.functions.literals import quoted
from signalsift.schema import LABEL

# Small enough for a block's working arrays to fit in the CPU cache.
ROWS_PER_BLOCK = 40_000
MAX_ROWS_PER_TASK = 6_000_000
# Matches MLlib's sample size for computing bin edges. The edges are then applied to all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000


def _select_as_doubles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*(col(quoted(name)).cast("double") for name in columns))


def _compute_bin_edges(values: np.ndarray, expected_rows: int, bins: int) -> np.ndarray:
    """Return midpoints that give roughly equal-frequency bins, padding non-zero values to ``expected_rows`` with zeros."""
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    if (num_zeros := expected_rows - counts.sum()) > 0:
        zero_idx = np.searchsorted(distinct, 0.0)
        distinct = np.insert(distinct, zero_idx, 0.0)
        counts = np.insert(counts, zero_idx, num_zeros)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    cumulative_counts = np.cumsum(counts).tolist()
    if len(midpoints) < bins:
        return midpoints
    edges = []
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(edges) + 1) * expected_rows / bins
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return np.array(edges)


def split_thresholds(
    train: DataFrame, features: Sequence[str], rows: int, bins: int, seed: int
) -> list[np.ndarray]:
    """Return each feature's bin edges, matching MLlib's tree learners for this seed. ``rows`` is the row count."""
    spark, sample_df = train.sparkSession, _select_as_doubles(train, features)
    expected_rows = min(max(bins * bins, BIN_EDGE_SAMPLE_ROWS), rows)
    if expected_rows < rows:
        # DataFrame.sample would select different rows than MLlib does, which would change the edges.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_rdd = sample_df._jdf.rdd().sample(
            False, expected_rows / rows, sample_seed
        )
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, sample_df._jdf.schema()),
            spark,
        )
    return [
        _compute_bin_edges(column.to_numpy(), expected_rows, bins)
        for column in sample_df.toArrow().columns
    ]


@contextmanager
def binned_blocks(
    train: DataFrame,
    features: Sequence[str],
    rows: int,
    edges: list[np.ndarray],
    min_task_rows: int = ROWS_PER_BLOCK,
    side_by_side: int = 1,
) -> Iterator[RDD]:
    """Yield all ``rows`` training rows as a cached RDD of blocks in deterministic order, and unpersist it on exit.

    ``side_by_side`` is the number of such RDDs processed concurrently; each is partitioned for its share of the cores.
    """

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        *columns, label = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        if not (np.isfinite(columns).all() and np.isin(label, (0, 1)).all()):
            raise ValueError("training rows need a label of 0 or 1 and finite features")
        bins = [
            (column > splits[:, None]).view(np.uint8).sum(0, np.uint8)
            for column, splits in zip(columns, edges)
        ]
        return np.array([*bins, label.astype(np.uint8)])

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = []
        for batch in batches:
            buffer.append(bin_batch(batch))
            if sum(chunk.shape[1] for chunk in buffer) >= ROWS_PER_BLOCK:
                yield np.hstack(buffer)
                buffer = []
        if buffer:
            yield np.hstack(buffer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_idx, block in enumerate(build_blocks(batches)):
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "number": [block_idx],
                    "cells": [block.tobytes()],
                }
            )

    cores = math.ceil(core_count(train.sparkSession) / side_by_side)
    block_height = len(features) + 1
    target_partitions = cores * math.ceil(rows / (cores * MAX_ROWS_PER_TASK))
    num_partitions = max(2, min(target_partitions, math.ceil(rows / min_task_rows)))
    packed = _select_as_doubles(train, [*features, LABEL]).mapInArrow(
        pack, "part bigint, number bigint, cells binary"
    )
    keyed_rdd = packed.rdd.map(
        lambda row: (
            row[:2],
            np.frombuffer(row.cells, np.uint8).reshape(block_height, -1),
        )
    )
    blocks = keyed_rdd.repartitionAndSortWithinPartitions(num_partitions, sum)
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist().cleanShuffleDependencies()
