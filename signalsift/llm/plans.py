"""Query plans that apply the corpus operators to a data directory using production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html). Each plan is a function ``(spark, data_dir) -> DataFrame``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from signalsift.cluster import checkpoint
from signalsift.llm import credentials, personal_data
from signalsift.llm.decontamination import find_contamination
from signalsift.llm.fertility import COUNT_COLUMNS, evaluate_fertility
from signalsift.llm.language_id import identify_languages, markup_language
from signalsift.llm.main_text import extract_main_text
from signalsift.llm.packing import pack_batches
from signalsift.llm.sharding import assign_hilbert_shards
from signalsift.llm.simhash import find_simhash_clusters
from signalsift.llm.spans import summary_columns
from signalsift.sources.tables import load_table

NUM_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
RECORD_OVERHEAD_BYTES = 16


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards with equal row counts, Hilbert-clustered by language, source and length.

    ``size`` and ``text_crc32`` let readers verify a stored record. ``law`` names the balancing criterion. Adding a
    shard shifts every boundary, so ``grown_shard`` is always null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = load_table(spark, data_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_hilbert_shards(records, SHARD_DIMENSIONS, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong-rule match counts and digest, all reported spans, and linked credential count."""
    scanned = credentials.find_secrets(load_table(spark, data_dir, "documents"))
    summary = summary_columns(col("spans"), credentials.STRONG_RULES)
    return scanned.select(
        "doc_id", *summary, size("credentials").cast("long").alias("n_linked")
    )


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, token metrics, and results of the base rules and metric range checks."""
    evaluated = evaluate_fertility(load_table(spark, data_dir, "documents"))
    metric_cols = (
        "script",
        "n_tokens",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
        "relative_entropy",
    )
    reasons = array_join("out_of_band", ",").alias("out_of_band")
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", *metric_cols, reasons
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document sequences to 16 optimal length buckets and to batches of at most 65,536 padded tokens."""
    return pack_batches(load_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    clusters = find_simhash_clusters(load_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    contamination = find_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "item_share",
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed identifier counts and digest, plus the spans of seed and learned identifiers."""
    scanned = personal_data.find_personal_data(load_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", *summary_columns(col("spans"), personal_data.SEED_RULES)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text, declared ``lang`` and source, and flag whether to keep it."""
    return identify_languages(load_table(spark, data_dir, "documents"), keep=["doc_id"])


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its main text, its markup, and its URL's suffix, domain and host."""
    pages = extract_main_text(load_table(spark, data_dir, "pages"))
    articles = checkpoint(
        pages.select(
            "page_id", "url", "text", markup_language(col("html")).alias("declared")
        )
    )
    return identify_languages(
        articles,
        declared_col="declared",
        address_col="url",
        keep=["page_id", "url", "declared"],
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(load_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "certainty",
    )
