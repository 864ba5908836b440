"""Training scalability metrics computed from benchmark trials."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    regexp_extract,
    try_divide,
    when,
)

from signalsift.functions.validity import is_finite

# Weak-scaling configuration: the sample fraction for each core count, and a fixed partition count.
WEAK_SCALING_FRACTIONS: Mapping[int, float] = {2: 0.05, 4: 0.1, 6: 0.2}
WEAK_SCALING_PARTITIONS = 32

_LOCAL_MASTER_PATTERN = r"\Alocal\[([1-9][0-9]{0,5})\]\z"


def with_cores(trials: DataFrame) -> DataFrame:
    """Filter to trials whose ``master`` is ``local[N]`` and add N as ``cores``."""
    cores = regexp_extract("master", _LOCAL_MASTER_PATTERN, 1).try_cast("int")
    return trials.withColumn("cores", cores).filter(col("cores").isNotNull())


def compute_mean_fit_times(trials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``trials`` and ``mean_fit_seconds`` per group, using only finite, positive fit times."""
    valid_trials = trials.filter(is_finite("fit_seconds") & (col("fit_seconds") > 0))
    return valid_trials.groupBy(*group_cols).agg(
        count("*").alias("trials"), avg("fit_seconds").alias("mean_fit_seconds")
    )


def throughput_per_core(seconds_col: str) -> Column:
    """Return the fraction of the table processed per core per second of training."""
    return col("sample_fraction") / (col("cores") * col(seconds_col))


def compute_strong_scaling(trials: DataFrame) -> DataFrame:
    """Compute ``speedup`` and ``efficiency`` per core count, relative to the lowest count for the same workload."""
    group_cols = ["run_id", "sample_fraction", "shuffle_partitions"]
    cores_window = Window.partitionBy(*group_cols).orderBy("cores")
    return (
        compute_mean_fit_times(with_cores(trials), [*group_cols, "cores"])
        .withColumn("base_cores", first("cores").over(cores_window))
        .withColumn(
            "speedup",
            first("mean_fit_seconds").over(cores_window) / col("mean_fit_seconds"),
        )
        .withColumn("efficiency", col("speedup") * col("base_cores") / col("cores"))
    )


def compute_weak_scaling(
    trials: DataFrame,
    fractions: Mapping[int, float] = WEAK_SCALING_FRACTIONS,
    num_partitions: int = WEAK_SCALING_PARTITIONS,
) -> DataFrame:
    """Compute weak-scaling ``efficiency``: per-core throughput relative to the smallest configuration.

    Compares throughput rather than time, because the data size may grow faster than the core count.
    """
    expected_fraction = coalesce(
        *(
            when(col("cores") == cores, fraction)
            for cores, fraction in fractions.items()
        )
    )
    matches_config = (col("shuffle_partitions") == num_partitions) & (
        col("sample_fraction") == expected_fraction
    )
    throughput = throughput_per_core("mean_fit_seconds")
    base_throughput = F.max(when(col("cores") == min(fractions), throughput)).over(
        Window.partitionBy("run_id")
    )
    means = compute_mean_fit_times(
        with_cores(trials).filter(matches_config),
        ["run_id", "cores", "sample_fraction"],
    )
    return means.withColumn("efficiency", try_divide(throughput, base_throughput))


def compute_partition_overhead(trials: DataFrame) -> DataFrame:
    """Compute ``slowdown`` per partition count, relative to ``best_partitions`` for the same cluster and data."""
    group_cols = ["run_id", "master", "sample_fraction"]
    fit_time_window = Window.partitionBy(*group_cols).orderBy(
        "mean_fit_seconds", "shuffle_partitions"
    )
    return compute_mean_fit_times(
        trials, [*group_cols, "shuffle_partitions"]
    ).withColumns(
        {
            "best_partitions": first("shuffle_partitions").over(fit_time_window),
            "slowdown": col("mean_fit_seconds")
            / first("mean_fit_seconds").over(fit_time_window),
        }
    )
