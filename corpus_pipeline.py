"""Corpus pipeline: language identification, near-deduplication, decontamination, secret redaction and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. Every stage except the last preserves its input columns. See each stage's operator for how it
handles nulls, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from signalsift.cluster import new_scratch_path
from signalsift.llm.credentials import redact_secrets
from signalsift.llm.decontamination import decontaminate
from signalsift.llm.frames import named
from signalsift.llm.language_id import identify_languages
from signalsift.llm.packing import pack_batches
from signalsift.llm.simhash import drop_near_duplicates
from signalsift.sources.tables import load_table


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", coalesce(length("text"), lit(0)).cast("long"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no identifiable language, and set ``lang`` to the detected language."""
    input_df = docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        struct(*map(named, docs.columns)).alias("document"),
    )
    identified_df = identify_languages(input_df).filter("kept")
    return identified_df.select(
        col("document").withField("lang", col("language")).alias("document")
    ).select("document.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and recompute ``n_chars``.

    Documents that contain most of a benchmark item, or little other text, are dropped.
    """
    return _with_char_count(decontaminate(docs, load_table(spark, sf_dir, "benchmark")))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and linked credential parts, and recompute ``n_chars``. No documents are dropped."""
    return _with_char_count(redact_secrets(docs))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its document, length bucket, batch and slot."""
    return pack_batches(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_class),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scans", remove_secrets),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the training batches.

    Each stage's output is written as Parquet under ``output_dir`` (default: a new scratch directory) and read back
    by the next stage. The text that the batches refer to is therefore in the ``secret_scans`` output table.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
