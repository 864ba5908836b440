"""Compute exact quantiles and global row numbers without a single-partition bottleneck."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    lit,
    pmod,
    row_number,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from signalsift.cluster import checkpoint, get_shuffle_partitions
from signalsift.functions.literals import typed_literal
from signalsift.llm.arrays import partition_point
from signalsift.llm.frames import with_column_once
from signalsift.operators.joins import make_unique_column_name

# Number of hash bits appended to a sort key as a salt, so a skewed key can be spread across tasks.
SCATTER_BITS = 20


class RangeBoundary(NamedTuple):
    """The lower boundary of a quantile bucket in a sorted column."""

    part: int
    first_value: Any
    rows_before: int


def compute_quantile_boundaries(
    df: DataFrame, value: Column, num_buckets: int
) -> tuple[list[RangeBoundary], int]:
    """Return the boundaries of roughly equal-frequency buckets of the non-null values, and the non-null count.

    Values may be of any sortable type. Each is assigned to the bucket containing its middle row, so buckets next to
    a frequent value stay empty and have no boundary. Collects only one row per bucket and one per shuffle partition.
    """
    value_counts = (
        df.groupBy(value.alias("value")).count().filter(col("value").isNotNull())
    )
    partitioned = checkpoint(
        value_counts.repartitionByRange("value").withColumn(
            "range", spark_partition_id()
        )
    )
    partition_sizes = dict(partitioned.groupBy("range").agg(F.sum("count")).collect())
    if not partition_sizes:
        return [], 0
    *offsets, row_count = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes) + 1)), initial=0
    )
    running_count = F.sum("count").over(
        Window.partitionBy("range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    boundaries = (
        partitioned.withColumn(
            "before",
            get(typed_literal(offsets, "array<long>"), "range")
            + running_count
            - col("count"),
        )
        .groupBy(floor((col("before") + col("count") / 2) * num_buckets / row_count))
        .agg(F.min("value"), F.min("before"))
    )
    return sorted(RangeBoundary(*row) for row in boundaries.collect()), row_count


def with_rank(
    df: DataFrame,
    output_col: str,
    sort_key: Column,
    tiebreakers: Sequence[Column],
    final_tiebreakers: Sequence[Column] = (),
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number ordered by ``sort_key``, and return the result with its row count.

    ``sort_key`` must be non-negative and below 2**43. Ties are ordered by a hash of ``tiebreakers``, then by their
    values, then by ``final_tiebreakers``, which may be large since they are not read when computing boundaries. Rows
    are shuffled once, into equal-sized ranges with known offsets. The result is independent of input partitioning.
    """
    salted_key_col = make_unique_column_name(df, "position")
    partition_col = make_unique_column_name(df, "part")
    salt = pmod(xxhash64(*tiebreakers), lit(1 << SCATTER_BITS))
    salted = with_column_once(
        df, salted_key_col, shiftleft(sort_key.cast("long"), SCATTER_BITS) + salt
    )
    boundaries, row_count = compute_quantile_boundaries(
        salted, col(salted_key_col), get_shuffle_partitions(df.sparkSession)
    )
    edges = typed_literal(
        [boundary.first_value for boundary in boundaries[1:]], "array<long>"
    )
    offsets = typed_literal(
        [boundary.rows_before for boundary in boundaries], "array<long>"
    )
    local_rank = (
        row_number().over(
            Window.partitionBy(partition_col).orderBy(
                salted_key_col, *tiebreakers, *final_tiebreakers
            )
        )
        - 1
    )
    ranked = (
        salted.withColumn(
            partition_col,
            partition_point(edges, lambda edge: edge <= col(salted_key_col)),
        )
        .repartitionById(max(len(boundaries), 1), col(partition_col))
        .withColumn(output_col, get(offsets, partition_col) + local_rank)
    )
    return ranked.drop(salted_key_col, partition_col), row_count
