"""Input table loaders shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from signalsift.functions.validity import is_valid_training_row
from signalsift.operators.holdout import TrainingTable, read_training_table
from signalsift.schema import FEATURES, KEY, LABEL
from signalsift.sources.tables import load_table, get_table_path


def load_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all collisions, including invalid rows."""
    return load_table(spark, data_dir, "collisions")


def load_valid_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key, label and features of collisions that are valid for training."""
    return (
        load_collisions(spark, data_dir)
        .filter(is_valid_training_row())
        .select(KEY, LABEL, *FEATURES)
    )


def load_training_collisions(spark: SparkSession, data_dir: str) -> TrainingTable:
    """Load valid collisions and their count as a ``TrainingTable``, and log the invalid row count."""
    return read_training_table(spark, get_table_path(data_dir, "collisions"), FEATURES)


def load_saved_model_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``linear_models`` and ``tree_nodes`` tables."""
    return load_table(spark, data_dir, "linear_models"), load_table(
        spark, data_dir, "tree_nodes"
    )
