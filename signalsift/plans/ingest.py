"""Ingestion of CSV files into the label-partitioned training table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.types import DoubleType, StructField, StructType

from signalsift.cluster import new_scratch_path, repartition_small_scan, staged
from signalsift.functions.literals import quoted
from signalsift.plans.inputs import load_collisions
from signalsift.schema import FEATURES, KEY, LABEL
from signalsift.sources import files
from signalsift.sources.deliveries import ACCEPTED, validate_lines, read_labeled_csv
from signalsift.sources.tables import load_table, read_labelled_table, write_partitioned

log = logging.getLogger(__name__)


def compute_control_totals(
    stored: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the row count, null feature count and sum of finite absolute feature values per label."""
    columns = [quoted(name) for name in features]
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in columns)
    abs_sum_expr = " + ".join(
        f"if(abs({column}) < double('inf'), abs({column}), 0d)" for column in columns
    )
    return stored.groupBy(LABEL).agg(
        count("*").alias("row_count"),
        F.sum(expr(null_count_expr)).alias("null_values"),
        F.sum(expr(abs_sum_expr)).alias("abs_sum"),
    )


def compute_table_totals(
    spark: SparkSession, table: str, features: Sequence[str] = FEATURES
) -> dict:
    """Return a table's current ``row_count, positives, null_values, abs_sum``, or zeros if it does not exist."""
    if not files.glob_paths(spark, table):
        return {"row_count": 0, "positives": 0, "null_values": 0, "abs_sum": 0.0}
    schema = StructType(
        [StructField(name, DoubleType()) for name in (LABEL, *features)]
    )
    per_label_df = compute_control_totals(
        read_labelled_table(spark, table, schema), features
    )
    totals_df = per_label_df.withColumn(
        "positives", when(col(LABEL) == 1, col("row_count"))
    ).drop(LABEL)
    return (
        totals_df.agg(*(F.sum(name).alias(name) for name in totals_df.columns))
        .fillna(0)
        .first()
        .asDict()
    )


def ingest(
    spark: SparkSession, source: str, table: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Overwrite ``table`` with the CSV files at ``source``, and return row counts and control totals per label.

    All files are parsed and staged before the write, so a corrupt file raises an error and leaves the table
    unchanged. Totals are computed from the written table, so the source files are decompressed only once.
    """
    source_df = read_labeled_csv(spark, source, (LABEL, *features)).drop("file_name")
    log.info("loading %s with the schema\n%s", source, source_df.schema.treeString())
    with staged(source_df) as staged_df:
        write_partitioned(staged_df, table)
    return compute_control_totals(
        read_labelled_table(spark, table, source_df.schema), features
    )


def validate_and_ingest(
    lines_df: DataFrame, table: str, quarantine: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Overwrite ``table`` with valid rows, and ``quarantine`` with rejected lines and their rejection reasons.

    Expects ``file_name, line_text`` columns and returns the number of lines written per file and ``verdict``.
    """
    spark = lines_df.sparkSession
    is_accepted = col("verdict") == ACCEPTED
    validated_df = validate_lines(lines_df, (LABEL, *features)).withColumn(
        "line_text", when(~is_accepted, col("line_text"))
    )
    # Stage the input so it is parsed only once and neither output is written unless parsing succeeds.
    with staged(validated_df) as staged_df:
        valid_df = staged_df.filter(is_accepted).select("file_name", LABEL, *features)
        write_partitioned(valid_df, table)
        staged_df.filter(~is_accepted).select(
            "file_name", "line_text", "verdict"
        ).write.parquet(quarantine, mode="overwrite")
    ingested_df = read_labelled_table(spark, table, valid_df.schema).select(
        "file_name", lit(ACCEPTED).alias("verdict")
    )
    quarantined_df = spark.read.schema("file_name string, verdict string").parquet(
        quarantine
    )
    return (
        ingested_df.union(quarantined_df)
        .groupBy("file_name", "verdict")
        .agg(count("*").alias("line_count"))
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate ``raw_lines``, routing valid rows to ``<output>/table`` and the rest to ``<output>/quarantine``."""
    output = output or new_scratch_path(spark, "clean-ingest")
    lines_df = repartition_small_scan(
        load_table(spark, data_dir, "raw_lines"), "line_id"
    ).select("file_name", "line_text")
    return validate_and_ingest(lines_df, f"{output}/table", f"{output}/quarantine")


def store_by_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the collisions partitioned by label, then read back and return the table."""
    output = output or new_scratch_path(spark, "by-label")
    collisions_df = load_collisions(spark, data_dir)
    write_partitioned(repartition_small_scan(collisions_df, KEY), output)
    return read_labelled_table(spark, output, collisions_df.schema)
