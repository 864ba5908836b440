"""Single-file CSV reports that round-trip through spreadsheets, pandas and databases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalsift.sources.tables import to_nullable_schema

# Follow RFC 4180. By default, Spark escapes quotes with a backslash and trims values on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(
    df: DataFrame, path: str, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Overwrite the directory ``path`` with a single sorted CSV file and return the report read back from it.

    Intended for aggregated results only. Unlike ``coalesce(1)``, ``repartition(1)`` adds a shuffle,
    which keeps the stages before the final write parallel.
    """
    df.repartition(1).sortWithinPartitions(*sort_cols).write.csv(
        path, mode="overwrite", **_CSV_OPTIONS
    )
    return read_report(df.sparkSession, path, df.schema)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV report written by ``write_report``."""
    # Set nullValue to an unused sentinel so that quoted empty strings stay distinct from nulls.
    return spark.read.csv(
        path,
        schema=to_nullable_schema(schema),
        multiLine=True,
        nullValue="\0",
        **_CSV_OPTIONS
    )
