"""Helpers for reading and writing Parquet tables and creating small result DataFrames."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from signalsift.schema import LABEL
from signalsift.sources import files


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table ``name`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def to_nullable_schema(schema: StructType) -> StructType:
    """Return a read schema with the same names and types, all fields nullable and no metadata."""
    return StructType([StructField(field.name, field.dataType) for field in schema])


def normalize_partition_label(df: DataFrame) -> DataFrame:
    """Normalize -0.0 labels to 0.0. They compare equal but would produce different partition directories."""
    return df.withColumn(LABEL, col(LABEL) + 0.0)


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Snappy-compressed Parquet table partitioned by label.

    Rows are not repartitioned by label, since that would limit the write to two tasks. Each task writes
    its own rows to the partition directories.
    """
    writer = normalize_partition_label(df).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode=mode, partitionBy=LABEL, compression="snappy")


def read_labelled_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a labelled Parquet table, with the label as a double even when it is a partition column.

    Passing ``schema`` skips schema inference and is required to read an empty table.
    """
    files.require_path(spark, path)
    if schema is None:
        return spark.read.parquet(path).withColumn(LABEL, col(LABEL).cast("double"))
    return (
        spark.read.schema(to_nullable_schema(schema))
        .parquet(path)
        .select(*schema.names)
    )


def create_results_table(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from records. Keys not in the schema are dropped; missing keys become null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Arrow data is embedded in the query plan, whereas a list of rows would launch Python tasks on each use.
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
