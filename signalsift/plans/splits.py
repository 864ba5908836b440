"""Sampling, train/test split and fold assignment plans. All but the first are keyed by ``collision_id``."""

from pyspark.sql import DataFrame, SparkSession

from signalsift.operators import sampling
from signalsift.operators.columns import cast_label
from signalsift.plans.inputs import load_collisions
from signalsift.schema import KEY, LABEL


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_collisions(spark, data_dir).select(KEY, LABEL)


def seeded_sample_and_split(
    spark: SparkSession, data_dir: str, fraction: float = 0.3
) -> DataFrame:
    """Draw a seeded sample and split it 80/20, using a method that does not require a key column."""
    df = load_collisions(spark, data_dir).select(KEY, "source_file", LABEL)
    return sampling.with_split(sampling.sample_fraction(df, fraction))


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a 30% sample and tag each row with the smallest nested sample (5%, 10%, 20% or 30%) containing it."""
    return sampling.draw_nested_samples(_load_labels(spark, data_dir), key=KEY)


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to an 80/20 train/test split that stays stable as the table grows."""
    return sampling.with_split(_load_labels(spark, data_dir), key=KEY)


def fixed_size_sample(
    spark: SparkSession, data_dir: str, size: int = sampling.SAMPLE_SIZE
) -> DataFrame:
    """Draw a uniform sample of exactly ``size`` rows. Filtering on ``place <= n`` gives the sample of size n."""
    return sampling.sample_n(_load_labels(spark, data_dir), size, key=KEY)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows, holding out exactly 20% stratified by label."""
    return cast_label(
        sampling.stratified_split(_load_labels(spark, data_dir), key=KEY), "int"
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a fold for both three-fold and two-fold cross-validation."""
    train_df, _ = sampling.split(_load_labels(spark, data_dir), key=KEY)
    for num_folds in (3, 2):
        train_df = sampling.assign_folds(
            train_df, num_folds, key=KEY, out=f"fold_of_{num_folds}"
        )
    return train_df


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train/test sizes and class balance per sample fraction, for review before running expensive fits."""
    return sampling.compute_split_sizes(_load_labels(spark, data_dir), key=KEY)
