"""Read headerless CSV input files, plain or gzipped. Each line holds a label followed by the features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from signalsift.cluster import core_count
from signalsift.functions.fields import is_blank, parse_numeric_fields
from signalsift.functions.literals import quoted
from signalsift.functions.paths import percent_decode
from signalsift.functions.validity import all_finite, is_binary
from signalsift.schema import RAW_COLUMNS
from signalsift.sources import files
from signalsift.sources.folders import (
    is_spark_unsafe_name,
    get_basename,
    list_files,
    read_listed_lines,
)

ACCEPTED = "ok"

# Up to this size, parsing a gzip file in a single task is faster than repartitioning its lines.
SMALL_GZIP_BYTES = 8 * 2**20


def file_name() -> Column:
    """Return the base name of each row's source file."""
    return percent_decode(col("_metadata.file_name"))


def is_input_file(name: Column) -> Column:
    """Check whether a file is a CSV input, based only on its extension."""
    return name.rlike(r"(?i:\.csv)(\.gz)?\z")


def _is_large_gzip(name: Column, size: Column, bytes_per_core: int) -> Column:
    """Check whether a file is gzipped and large enough to repartition before parsing, as gzip is not splittable."""
    return name.endswith(".gz") & (size > max(bytes_per_core, SMALL_GZIP_BYTES))


def to_file_lines(text: DataFrame, bytes_per_core: int = 0) -> DataFrame:
    """Convert a batch or streaming text source to ``file_name, line_text``, repartitioning large gzip files.

    All other files, including gzip files of at most ``bytes_per_core`` bytes, are not shuffled.
    """
    is_oversized = _is_large_gzip(
        file_name(), col("_metadata.file_size"), bytes_per_core
    )
    regular_df, oversized_df = (
        text.filter(condition).select(
            file_name().alias("file_name"), col("value").alias("line_text")
        )
        for condition in (~is_oversized, is_oversized)
    )
    rebalanced_df = (
        oversized_df.repartition(core_count(text.sparkSession))
        if text.isStreaming
        else oversized_df.hint("rebalance")
    )
    return regular_df.union(rebalanced_df)


def list_input_files(spark: SparkSession, path: str) -> DataFrame:
    """List a single file, or the ``.csv`` and ``.csv.gz`` files under a directory or glob, adding ``file_name``."""
    listing_df = list_files(spark, path).withColumn(
        "file_name", get_basename("file_path")
    )
    return (
        listing_df
        if files.is_file(spark, path)
        else listing_df.filter(is_input_file(col("file_name")))
    )


def read_input_files(listing_df: DataFrame) -> DataFrame:
    """Read the listed files as ``file_name, line_text``, regardless of their names. No other files are opened."""
    total_bytes = listing_df.agg(F.sum("size")).first()[0] or 0
    is_oversized = _is_large_gzip(
        col("file_name"),
        col("size"),
        total_bytes // core_count(listing_df.sparkSession),
    )
    lines_df = read_listed_lines(listing_df.filter(~is_oversized), total_bytes)
    if not listing_df.filter(is_oversized).isEmpty():
        lines_df = lines_df.union(
            read_listed_lines(listing_df.filter(is_oversized), total_bytes).hint(
                "rebalance"
            )
        )
    return lines_df.select(get_basename("file_path").alias("file_name"), "line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files from ``list_input_files`` as ``file_name, line_text``, including those Spark would skip.

    Raises ``FileNotFoundError`` if there are no input files, so that a wrong path cannot empty a table.
    """
    listing_df = list_input_files(spark, path)
    has_unsafe_name = is_spark_unsafe_name(col("file_name"))
    file_count, unsafe_count, total_bytes = listing_df.agg(
        count("*"), count_if(has_unsafe_name), F.sum("size")
    ).first()
    if not file_count:
        raise FileNotFoundError(f"no .csv or .csv.gz files found at {path}")
    if unsafe_count == file_count:
        return read_input_files(listing_df)
    text = spark.read.text(path, recursiveFileLookup=True).filter(
        ~is_spark_unsafe_name(file_name())
    )
    text = (
        text if files.is_file(spark, path) else text.filter(is_input_file(file_name()))
    )
    lines_df = to_file_lines(text, total_bytes // core_count(spark))
    return (
        lines_df.union(read_input_files(listing_df.filter(has_unsafe_name)))
        if unsafe_count
        else lines_df
    )


def _with_parsed_columns(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields_df = lines_df.withColumn(
        "fields", parse_numeric_fields("line_text", len(columns))
    )
    return fields_df.selectExpr(
        "*",
        *(
            f"get(fields, {index}) AS {quoted(name)}"
            for index, name in enumerate(columns)
        ),
    )


def parse_lines(lines_df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Replace ``line_text`` with one nullable double per column, skipping blank lines.

    Parsing is permissive: missing or malformed fields become null and extra fields are dropped.
    """
    return _with_parsed_columns(lines_df.filter(~is_blank("line_text")), columns).drop(
        "line_text", "fields"
    )


def validate_lines(
    lines_df: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Add the parsed columns and a ``verdict``: ``ok`` if valid for training, otherwise the first rejection reason."""
    label, *features = columns
    verdict = (
        when(is_blank("line_text"), "blank")
        .when(F.size("fields") != len(columns), "field_count")
        .when(is_binary(label) & all_finite(features), ACCEPTED)
        .when(is_binary(label), "bad_feature")
        .otherwise("bad_label")
    )
    return (
        _with_parsed_columns(lines_df, columns)
        .withColumn("verdict", verdict)
        .drop("fields")
    )


def read_labeled_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Read each non-blank line as ``file_name`` plus one nullable double per column."""
    return parse_lines(read_lines(spark, path), columns)
