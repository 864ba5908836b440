"""Streaming file sources that watch directories for new files. Files must appear atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from signalsift.sources import files
from signalsift.sources.deliveries import (
    file_name,
    is_input_file,
    list_input_files,
    to_file_lines,
)
from signalsift.sources.folders import is_spark_unsafe_name
from signalsift.sources.metric_records import (
    JSON_READ_OPTIONS,
    as_metric_files,
    list_metric_files,
)

# By default, Spark skips late-arriving files with a timestamp more than a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def _create_stream_reader(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataStreamReader:
    files.require_path(spark, folder)
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files in ``folder`` and its subdirectories."""
    return (
        _create_stream_reader(spark, folder, files_per_batch)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def _validate_file_names(files_df: DataFrame) -> None:
    """Fail on file names that a streaming source cannot read, rather than silently skipping the files."""
    invalid_count, example_path = (
        files_df.filter(is_spark_unsafe_name(col("file_name")))
        .agg(count("*"), F.min("file_path"))
        .first()
    )
    if invalid_count:
        raise ValueError(
            f"a stream cannot take names that begin with _ or . or hold a colon; rename {invalid_count} files such as {example_path}"
        )


def watch_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name, line_text`` from ``.csv`` and ``.csv.gz`` files in ``folder`` and its subdirectories.

    Raises ``ValueError`` if an existing input file has a name that only the batch jobs support.
    """
    _validate_file_names(list_input_files(spark, folder))
    text_df = _create_stream_reader(spark, folder, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return to_file_lines(text_df.filter(is_input_file(file_name())))


def watch_metric_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_path, written_at, body`` from JSON files in a metrics directory.

    Raises ``ValueError`` if an existing metric file has a name that only the batch jobs support.
    """
    _validate_file_names(
        list_metric_files(spark, folder).filter(~col("file_path").contains("/"))
    )
    reader = _create_stream_reader(spark, folder, files_per_batch)
    return as_metric_files(
        reader.text(folder, wholetext=True, **JSON_READ_OPTIONS), folder
    )
