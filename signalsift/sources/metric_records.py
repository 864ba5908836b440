"""Metric records: one JSON object per model and run, with nested confusion counts."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    md5,
    regexp_extract_all,
    size,
    when,
)

from signalsift.functions.paths import relative_path, percent_decode
from signalsift.sources import files
from signalsift.sources.folders import (
    is_spark_unsafe_name,
    get_basename,
    list_files,
    read_listed_contents,
)
from signalsift.sources.tables import to_nullable_schema

CONFUSION_COUNTS_FIELD = "confusion_matrix_counts"
CONFUSION_COUNTS_TYPE = "array<struct<y int, yhat int, count bigint>>"
RECORD_SCHEMA = (
    "run_id string, model string, sample_fraction double, auc_roc double, auc_pr double, f1 double, "
    f"{CONFUSION_COUNTS_FIELD} {CONFUSION_COUNTS_TYPE}"
)

# Recursive lookup disables partition discovery for subdirectories such as ``year=2024``.
JSON_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}


def write_record(spark: SparkSession, path: str, record: Mapping) -> None:
    """Write one record as an indented JSON file."""
    files.write_text(spark, path, json.dumps(record, indent=2) + "\n")


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Read one record, returning ``None`` if the file is missing, truncated or malformed."""
    try:
        return json.loads(files.read_text(spark, path) or "")
    except ValueError:
        return None


def write_metrics(metrics_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with the records as JSON Lines and return a DataFrame that reads them back."""
    metrics_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return metrics_df.sparkSession.read.json(
        path, schema=to_nullable_schema(metrics_df.schema)
    )


def as_metric_files(text_df: DataFrame, metrics_dir: str) -> DataFrame:
    """Convert a batch or streaming text scan of a directory to ``file_path, written_at, body``."""
    return text_df.select(
        relative_path(
            "_metadata.file_path", files.depth(text_df.sparkSession, metrics_dir)
        ).alias("file_path"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("value").alias("body"),
    )


def _scan_json_files(
    spark: SparkSession, metrics_dir: str, whole_files: bool
) -> DataFrame:
    """Scan the JSON files that Spark's text source can read, returning one row per file or per line."""
    text_df = spark.read.text(metrics_dir, wholetext=whole_files, **JSON_READ_OPTIONS)
    return as_metric_files(
        text_df.filter(
            ~is_spark_unsafe_name(percent_decode(col("_metadata.file_name")))
        ),
        metrics_dir,
    )


def list_metric_files(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """List the ``*.json`` files under a directory, adding ``file_name``."""
    listing_df = list_files(spark, metrics_dir).withColumn(
        "file_name", get_basename("file_path")
    )
    return listing_df.filter(col("file_name").endswith(".json"))


def read_metric_folder(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """Read all ``*.json`` files under a directory as ``file_path, written_at, body``, with paths relative to it."""
    # Spark also skips empty files, which a crash can leave behind.
    skipped_df = list_metric_files(spark, metrics_dir).filter(
        is_spark_unsafe_name(col("file_name")) | (col("size") == 0)
    )
    return _scan_json_files(spark, metrics_dir, whole_files=True).union(
        read_listed_contents(skipped_df)
    )


def parse_metric_files(files_df: DataFrame) -> DataFrame:
    """Parse the top-level ``*.json`` files in a batch or stream of ``file_path, written_at, body`` into typed columns.

    ``readable`` indicates whether the body is one complete JSON object; if not, the record's fields are null.
    """
    path = col("file_path")
    # Spark's parser stops after the first value and returns partial results for malformed JSON. Wrap the body in an
    # array: truncation or trailing text then corrupts the array, changes its length, or fails the digest check.
    digest = md5("body")
    parsed = from_json(
        concat(lit('{"items": ['), "body", lit(', null], "end": "'), digest, lit('"}')),
        f"items array<struct<{RECORD_SCHEMA}>>, end string, damaged string",
        {
            "columnNameOfCorruptRecord": "damaged",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    is_valid = (
        col("damaged").isNull() & (size("items") == 2) & (col("end") == col("digest"))
    )
    record = when(is_valid, get("items", 0))
    return (
        files_df.filter(path.endswith(".json") & ~path.contains("/"))
        .select(
            "file_path", "written_at", digest.alias("digest"), inline(array(parsed))
        )
        .withColumn("record", record)
        .select(
            "file_path",
            "written_at",
            col("record").isNotNull().alias("readable"),
            "record.*",
        )
    )


def read_metrics(
    spark: SparkSession, metrics_dir: str, multiline: bool = True
) -> DataFrame:
    """Read a metrics directory into a typed DataFrame. The schema is fixed, so empty directories are supported.

    Expects one record per file, or with ``multiline=False`` one per line, as written by ``write_metrics``.
    """
    if multiline:
        return parse_metric_files(read_metric_folder(spark, metrics_dir))
    skipped_df = read_listed_contents(
        list_metric_files(spark, metrics_dir).filter(
            is_spark_unsafe_name(col("file_name"))
        )
    )
    lines_df = skipped_df.withColumn(
        "body", explode(regexp_extract_all("body", lit(r"[^\r\n]+"), 0))
    )
    return parse_metric_files(
        _scan_json_files(spark, metrics_dir, whole_files=False).union(lines_df)
    )
