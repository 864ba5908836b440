"""Feature profiling and preparation: class balance, data quality checks, vector assembly and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from signalsift.cluster import repartition_small_scan
from signalsift.operators import dependence, profiling, sampling
from signalsift.operators.columns import cast_label
from signalsift.operators.features import (
    compute_feature_stddevs,
    build_scaled_array,
    compute_scaling_divisors,
)
from signalsift.plans.inputs import (
    load_collisions,
    load_training_collisions,
    load_valid_collisions,
)
from signalsift.schema import FEATURES, KEY, LABEL


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of rows for each label value."""
    return profiling.label_distribution(load_collisions(spark, data_dir))


def check_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column for null, non-finite and constant values that would break or degrade training."""
    return profiling.profile_columns(load_collisions(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an integer label and a feature array for each valid collision, and log the invalid row count."""
    table = load_training_collisions(spark, data_dir)
    return cast_label(table.rows, "int").select(
        KEY, LABEL, array(*table.features).alias("features")
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's standard deviation: sample for the main models, population for the baseline."""
    return compute_feature_stddevs(load_valid_collisions(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale training and test features by standard deviations computed on the training set only."""
    split_df = sampling.with_split(load_valid_collisions(spark, data_dir), key=KEY)
    train_df, _ = sampling.get_train_test_sets(split_df)
    return split_df.select(
        KEY,
        LABEL,
        "split",
        build_scaled_array(FEATURES, compute_scaling_divisors(train_df)).alias(
            "features"
        ),
    )


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 quantile bins per feature, matching the bin count of the tree models."""
    return profiling.compute_bin_edges(
        repartition_small_scan(load_valid_collisions(spark, data_dir), KEY)
    )


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC, as a baseline for the models and a check for target leakage."""
    return profiling.compute_feature_auc(
        repartition_small_scan(load_valid_collisions(spark, data_dir), KEY)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations within each class to find redundant features."""
    return dependence.correlations(
        repartition_small_scan(load_valid_collisions(spark, data_dir), KEY)
    )
