"""Sampling, train/test splits and cross-validation folds.

Every operator takes an optional ``key``, a unique, non-null column. With a key, each row's assignment
depends on its key alone, so results are reproducible across clusters and file layouts. Without one,
Spark's seeded random number generator is used.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from signalsift.cluster import checkpoint, checkpointed_for_now, core_count
from signalsift.functions.draws import (
    RANDOM_RANGE,
    random_draw,
    assign_fold,
    assign_split,
)
from signalsift.functions.validity import is_binary
from signalsift.schema import LABEL, SEED, TRAIN_FRACTION
from signalsift.sources.tables import create_results_table

SAMPLE_FRACTIONS = (0.05, 0.1, 0.2, 0.3)
SAMPLE_SIZE = 300_000
SPLITS = ("train", "test")

# Target number of rows sorted per task when assigning row numbers to a sample.
ROWS_PER_SORT = 500_000
# The search for each class's test cutoff narrows by this factor per pass, until few enough rows remain to collect.
BUCKETS_PER_PASS = 4096
FEW_ROWS = 10_000


def sample_fraction(
    rows: DataFrame, fraction: float, seed: int = SEED, key: str | None = None
) -> DataFrame:
    """Sample each row with probability ``fraction``. Smaller samples are subsets of larger ones."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sample fraction lies between 0 and 1, not at {fraction}")
    return (
        rows
        if fraction == 1
        else rows.filter(random_draw("sample", key, seed) < fraction)
    )


def draw_nested_samples(
    rows: DataFrame,
    fractions: Sequence[float] = SAMPLE_FRACTIONS,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Return the largest sample, tagging each row with the ``smallest_fraction`` whose sample includes it."""
    smallest_fraction = coalesce(
        *(when(col("draw") < fraction, fraction) for fraction in sorted(fractions))
    )
    sampled_df = rows.withColumn("draw", random_draw("sample", key, seed)).filter(
        col("draw") < max(fractions)
    )
    return sampled_df.withColumn("smallest_fraction", smallest_fraction).drop("draw")


def _materialize_if_keyless(rows: DataFrame, key: str | None) -> DataFrame:
    """Checkpoint the rows if there is no key, since random values could otherwise change on recomputation."""
    return rows if key else checkpoint(rows)


def with_split(
    rows: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Add a ``split`` column (``'train'`` or ``'test'``) that is stable across repeated reads."""
    return _materialize_if_keyless(
        rows.withColumn("split", assign_split(key, train_fraction, seed)), key
    )


def get_train_test_sets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets defined by the ``split`` column."""
    train, test = (rows.filter(col("split") == name).drop("split") for name in SPLITS)
    return train, test


def split(
    rows: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into training and test sets; every row is in exactly one of the two."""
    return get_train_test_sets(with_split(rows, train_fraction, seed, key))


def assign_folds(
    rows: DataFrame,
    folds: int,
    seed: int = SEED,
    key: str | None = None,
    out: str = "fold",
) -> DataFrame:
    """Assign each row to one of ``folds`` unstratified folds, numbered from 0."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    return _materialize_if_keyless(
        rows.withColumn(out, assign_fold(key, folds, seed)), key
    )


def compute_split_sizes(
    rows: DataFrame,
    fractions: Sequence[float] = SAMPLE_FRACTIONS,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Compute row and class counts for the training and test sets at each sample fraction in a single scan."""
    label = col(LABEL)
    counts_df = (
        draw_nested_samples(rows, fractions, seed, key)
        .withColumn("split", assign_split(key, seed=seed))
        .groupBy("smallest_fraction", "split")
        .agg(
            count("*").alias("row_count"),
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
        )
    )
    combinations = (
        {"sample_fraction": fraction, "split": name}
        for fraction in fractions
        for name in SPLITS
    )
    in_sample = col("smallest_fraction") <= col("sample_fraction")
    return (
        create_results_table(
            rows.sparkSession, combinations, "sample_fraction double, split string"
        )
        .join(counts_df, "split", "left")
        .groupBy("sample_fraction", "split")
        .agg(
            *(
                F.sum(when(in_sample, col(name)).otherwise(0)).alias(name)
                for name in counts_df.columns[2:]
            )
        )
    )


def sample_n(
    rows: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED, key: str | None = None
) -> DataFrame:
    """Uniformly sample exactly ``min(n, row_count)`` rows, adding their rank by random draw as ``place``.

    A global sort and limit would end in a single task. Since draws are uniform, an upper bound on the ``n``
    lowest can be estimated in advance, and equal-width slices below that bound can be ranked independently.
    """
    spark = rows.sparkSession
    num_slices = max(core_count(spark), math.ceil(n / ROWS_PER_SORT))
    draws_df = rows.withColumn("draw", random_draw("pick", key, seed))
    # Oversample by six standard deviations. If that still yields too few rows, retry with a higher bound.
    bound = min(1.0, (n + 6 * math.sqrt(n) + 1) / max(rows.count(), 1))
    while True:
        filtered_df = draws_df.filter(col("draw") < bound)
        candidates_df = checkpoint(
            filtered_df.withColumn("slice", floor(col("draw") * (num_slices / bound)))
        )
        sizes = dict(sorted(candidates_df.groupBy("slice").count().collect()))
        if sum(sizes.values()) >= n or bound == 1:
            break
        bound = min(1.0, 2 * bound)

    offsets = (
        {"slice": index, "before": offset}
        for index, offset in zip(sizes, accumulate(sizes.values(), initial=0))
    )
    slice_window = Window.partitionBy("slice").orderBy("draw", *([key] if key else []))
    return (
        candidates_df.join(
            broadcast(
                create_results_table(spark, offsets, "slice bigint, before bigint")
            ),
            "slice",
        )
        .select(
            *rows.columns,
            (col("before") + row_number().over(slice_window)).alias("place"),
        )
        .filter(col("place") <= n)
    )


def allocate_class_quotas(
    class_sizes: Mapping[int, int], test_size: float
) -> dict[int, int]:
    """Allocate ``ceil(test_size * row_count)`` test rows to classes by largest remainder, breaking ties by label."""
    row_count = sum(class_sizes.values())
    test_count = math.ceil(Fraction(str(test_size)) * row_count)
    quotas = {
        label: test_count * size // row_count for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(test_count * class_sizes[label] % row_count), label),
    )
    for label in labels_by_remainder[: test_count - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _build_class_condition(conditions: Mapping[int, Column]) -> Column:
    """Build a predicate that applies the condition for each row's class, and is false for unlisted classes."""
    return coalesce(
        *(when(col(LABEL) == label, expr) for label, expr in conditions.items()),
        lit(False),
    )


def _find_test_cutoffs(
    draws_df: DataFrame, key: str, test_size: float
) -> dict[int, tuple]:
    """Find the ``(draw, key)`` cutoff that fills each class's test quota, using successively finer histograms."""
    num_buckets, remaining_quotas = 1, None
    while True:
        num_buckets *= BUCKETS_PER_PASS
        bucket = floor(col("draw") * num_buckets)
        bucket_counts = sorted(draws_df.groupBy(LABEL, bucket).count().collect())
        if remaining_quotas is None:
            class_sizes = Counter()
            for label, _, size in bucket_counts:
                class_sizes[label] += size
            remaining_quotas = allocate_class_quotas(class_sizes, test_size)

        bucket_filters, candidate_count = {}, 0
        for label, bucket_id, size in bucket_counts:
            if label in bucket_filters or not remaining_quotas[label]:
                continue
            if size < remaining_quotas[label]:
                remaining_quotas[label] -= size
            else:
                bucket_filters[label] = bucket == bucket_id
                candidate_count += size
        draws_df = draws_df.filter(_build_class_condition(bucket_filters))
        if candidate_count <= FEW_ROWS or num_buckets >= RANDOM_RANGE:
            break

    candidates = sorted(draws_df.select(LABEL, "draw", key).collect())
    return {
        label: [row[1:] for row in candidates if row[0] == label][
            remaining_quotas[label] - 1
        ]
        for label in bucket_filters
    }


def stratified_split(
    rows: DataFrame, test_size: float = 0.2, seed: int = SEED, key: str | None = None
) -> DataFrame:
    """Add a ``split`` column with exactly ``ceil(test_size * row_count)`` test rows, stratified by label.

    Rows whose label is not 0 or 1 are dropped. In each class, the rows with the lowest random draws go to the
    test set. Only the cutoff is computed, so the full dataset is neither sorted nor shuffled.
    """
    valid_df = rows.filter(is_binary(LABEL))
    if key is None:
        key = "row_number"
        valid_df = checkpoint(valid_df.withColumn(key, monotonically_increasing_id()))
    draws_df = valid_df.withColumn("draw", random_draw("stratify", key, seed))
    draw = col("draw")
    test_conditions = {
        label: (draw < cutoff_draw) | ((draw == cutoff_draw) & (col(key) <= cutoff_key))
        for label, (cutoff_draw, cutoff_key) in _find_test_cutoffs(
            draws_df, key, test_size
        ).items()
    }
    return draws_df.select(
        *rows.columns,
        when(_build_class_condition(test_conditions), "test")
        .otherwise("train")
        .alias("split"),
    )


@contextmanager
def materialized(
    rows: DataFrame, partitions: int, key: str | None = None
) -> Iterator[DataFrame]:
    """Repartition the rows evenly into ``partitions`` partitions and cache them for the duration of the context.

    The cache is backed by a checkpoint, so recovering from a lost executor takes one read instead of another
    shuffle and preserves row order, which bootstrap samples and boosting residuals depend on.
    The cache and checkpoint are released on exit, so all actions on the rows must run inside the context.
    """
    repartitioned_df = (
        rows.repartition(partitions, key).sortWithinPartitions(key)
        if key
        else rows.repartition(partitions)
    )
    with checkpointed_for_now(
        repartitioned_df, keep_shuffles=False
    ) as checkpoint_df, cached(checkpoint_df) as cached_df:
        yield cached_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows without repartitioning, and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
