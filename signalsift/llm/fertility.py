"""Quality filters based on tokeniser fertility: text that is an outlier under a public vocabulary is rarely prose.

Mojibake and symbol-heavy text produce many short or byte-fallback tokens, and keyword stuffing produces few distinct
tokens. Typical values depend on the language, so tolerance bands are fitted on the whole corpus per language and
script, and also per length bucket where there are enough documents. The texts are read once and never shuffled.
"""

import unicodedata
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    percentile,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from signalsift.cluster import checkpoint
from signalsift.functions.literals import typed_literal
from signalsift.llm.frames import with_column_once, named, sanitize_text
from signalsift.llm.script_samples import SAMPLES
from signalsift.llm.vocabularies import PIECE_BPE, Tokeniser, tokeniser_loader
from signalsift.llm.words import WordBatch, split_words, make_text_udf
from signalsift.operators.joins import lookup, checkpoint_and_measure

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Entropy grows logarithmically with text length up to roughly this many tokens, then plateaus.
ENTROPY_SATURATION_TOKENS = 256
# Script label for text with no letters.
NO_SCRIPT = "None"
# Tolerance beyond a script's worst reference sample, used when there are too few texts to fit bands.
SAMPLE_MARGIN = 0.25

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_tokens", "n_fallback"))
    + ", token_entropy double, script string"
)


class ToleranceBand(NamedTuple):
    """Band settings for one metric. ``below`` and ``above`` are the minimum margins around the group median, as
    fractions of ``scale``, or of the median if ``scale`` is ``None``. ``low`` and ``high`` are the default bounds
    for a rare script with no reference samples."""

    below: float
    above: float
    scale: float | None
    low: float
    high: float


TOLERANCE_BANDS = {
    "chars_per_token": ToleranceBand(0.25, 1.0, None, 0.25, 10.0),
    "fallback_share": ToleranceBand(1.0, 0.05, 1.0, 0.0, 1.0),
    "relative_entropy": ToleranceBand(0.05, 1.0, None, 0.4, 2.0),
}


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _flag_repeated_words(words: WordBatch, word_ids: np.ndarray) -> np.ndarray:
    """Flag words in an n-gram that repeats within its text. N-gram ids use prefix doubling rather than hashing."""
    n_words, length = len(word_ids), 1
    if n_words < REPEAT_WINDOW:
        return np.zeros(n_words, bool)
    ngram_ids = _dictionary_encode(words.text_no * n_words + word_ids)
    while length < REPEAT_WINDOW:
        step = min(length, REPEAT_WINDOW - length)
        ngram_ids = _dictionary_encode(ngram_ids[:-step] * n_words + ngram_ids[step:])
        length = length + step
    # Ids are scoped to each text, so an n-gram that crosses a text boundary is never a duplicate.
    return np.convolve(
        np.bincount(ngram_ids)[ngram_ids] > 1, np.ones(REPEAT_WINDOW, bool)
    )


def _compute_token_entropies(
    tokens: pa.ListArray, text_indices: np.ndarray, n_tokens: np.ndarray
) -> np.ndarray:
    """Compute each text's token entropy in bits from the per-word token lists."""
    keys = (
        np.repeat(text_indices << 32, pc.list_value_length(tokens).to_numpy())
        | tokens.flatten().to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    probs = counts / n_tokens[keys >> 32]
    return np.bincount(keys >> 32, -probs * np.log2(probs), len(n_tokens)).astype(float)


def _detect_dominant_scripts(
    unique_words: pa.Array,
    word_ids: np.ndarray,
    word_lengths: np.ndarray,
    words: WordBatch,
) -> pa.Array:
    """Return each text's dominant script by character count, assigning each word the script of its first letter."""
    initials = (
        pc.extract_regex(unique_words, r"(?P<letter>\pL)")
        .flatten()[0]
        .fill_null(" ")
        .dictionary_encode()
    )
    letter_scripts = [
        unicodedata.name(c, "Other").split()[0].title()
        for c in initials.dictionary.to_pylist()
    ]
    scripts, script_ids = np.unique([*letter_scripts, "Space"], return_inverse=True)
    flat_indices = (
        words.text_no * len(scripts) + script_ids[initials.indices.to_numpy()][word_ids]
    )
    char_counts = np.bincount(
        flat_indices, word_lengths, (len(words.bounds) - 1) * len(scripts)
    ).reshape(-1, len(scripts))
    char_counts[:, script_ids[-1]] = 0
    return pa.array(
        np.where(
            char_counts.any(axis=1), scripts[char_counts.argmax(axis=1)], NO_SCRIPT
        ),
        pa.string(),
    )


def _measure_batch(tokeniser: Tokeniser, texts: list[bytes]) -> pa.Array:
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    unique_words = encoded.dictionary.cast(pa.large_string())
    tokens, token_counts = tokeniser.encode_all(encoded.dictionary, " ")
    tokens_by_word = pa.LargeListArray.from_arrays(
        np.concatenate([[0], token_counts.cumsum()]), tokens
    )
    fallback_counts = np.bincount(
        np.repeat(np.arange(len(token_counts)), token_counts),
        tokeniser.is_fallback[tokens],
        len(token_counts),
    )
    word_lengths = pc.utf8_length(unique_words).to_numpy()[word_ids]

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_no, word_values, len(texts)).astype(np.int64)

    lines_by_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    n_tokens = sum_per_text(token_counts[word_ids])
    columns = {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(word_lengths),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": sum_per_text(_flag_repeated_words(words, word_ids)),
        "n_tokens": n_tokens,
        "n_fallback": sum_per_text(fallback_counts[word_ids]),
        "token_entropy": _compute_token_entropies(
            tokens_by_word.take(word_ids), words.text_no, n_tokens
        ),
        "script": _detect_dominant_scripts(unique_words, word_ids, word_lengths, words),
    }
    return pa.record_batch(columns).to_struct_array()


def measure_fertility(
    docs: DataFrame,
    vocabulary: str = PIECE_BPE,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str | None = "lang",
) -> DataFrame:
    """Return each row's id, ``language``, ``text_hash``, ``script``, ``COUNT_COLUMNS`` and token metrics.

    Words are split on ASCII whitespace and each is encoded with one leading space, so formatting adds no tokens.
    The metrics are ``n_tokens``, ``chars_per_token``, ``fallback_share`` (the fraction of byte-fallback tokens),
    ``token_entropy`` in bits, and ``relative_entropy``, which is normalised for text length. Null or blank text has
    zero counts and null ratios.
    """
    load_tokeniser = tokeniser_loader(vocabulary)
    metrics_udf = make_text_udf(
        docs.sparkSession,
        _METRICS_SCHEMA,
        lambda: partial(_measure_batch, load_tokeniser()),
    )
    language = (named(language_col) if language_col else lit(None)).cast("string")
    projected = docs.select(
        named(id_col).alias("id"),
        language.alias("language"),
        sanitize_text(text_col).alias("text"),
    )
    max_entropy = log2(least("n_tokens", lit(ENTROPY_SATURATION_TOKENS)))
    return (
        with_column_once(
            projected.withColumn("text_hash", xxhash64("text")),
            "measured",
            metrics_udf("text"),
        )
        .select(col("id").alias(id_col), "language", "text_hash", "measured.*")
        .withColumn("chars_per_token", try_divide("word_chars", "n_tokens"))
        .withColumn("fallback_share", try_divide("n_fallback", "n_tokens"))
        .withColumn("relative_entropy", try_divide("token_entropy", max_entropy))
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _group_keys() -> dict[str, Column]:
    """Return the grouping keys, most specific first. Token counts are bucketed by powers of two."""

    def build_key(language: Column, length_bucket: Column) -> Column:
        return struct(
            "script",
            language.cast("string").alias("language"),
            length_bucket.cast("int").alias("length"),
        )

    return {
        "of_length": build_key(col("language"), F.length(F.bin("n_tokens"))),
        "of_language": build_key(col("language"), lit(None)),
        "of_script": build_key(lit(None), lit(None)),
    }


def fit_bands(
    metrics: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Return ``group, bands`` at each level of script, language and length bucket that has enough valid texts.

    Texts are deduplicated within each group, so duplicates count once, including towards ``min_documents``.

    A band extends ``iqr_multiplier`` interquartile ranges beyond the quartiles, with the minimum margins given by
    ``TOLERANCE_BANDS``. Quartiles are exact for values rounded to three decimals, which keeps the aggregation state
    small regardless of group size.
    """

    def build_band(name: str, tolerance: ToleranceBand) -> Column:
        q1, median, q3 = (col(name)[quartile] for quartile in range(3))
        scale = median if tolerance.scale is None else lit(tolerance.scale)
        margin = iqr_multiplier * (q3 - q1)
        low = least(q1 - margin, median - tolerance.below * scale)
        high = greatest(q3 + margin, median + tolerance.above * scale)
        return struct(low.alias("low"), high.alias("high")).alias(name)

    groups = array_distinct(array(*_group_keys().values()))
    return (
        metrics.filter(~_fails_base_rules() & (col("script") != NO_SCRIPT))
        .select(explode(groups).alias("group"), "text_hash", *TOLERANCE_BANDS)
        .distinct()
        .groupBy("group")
        .agg(
            count("*").alias("documents"),
            *(
                percentile(F.round(n, 3), [0.25, 0.5, 0.75]).alias(n)
                for n in TOLERANCE_BANDS
            ),
        )
        .filter(col("documents") >= min_documents)
        .select(
            "group",
            struct(
                *(
                    build_band(name, tolerance)
                    for name, tolerance in TOLERANCE_BANDS.items()
                )
            ).alias("bands"),
        )
    )


def _fit_reference_bands(
    tokeniser: Tokeniser,
) -> dict[str, dict[str, dict[str, float]]]:
    """Fit fallback bands for each script by measuring its reference samples with this tokeniser."""

    def fit_script_bands(samples: tuple[str, ...]) -> dict[str, dict[str, float]]:
        metrics = _measure_batch(tokeniser, [sample.encode() for sample in samples])
        names = ("n_tokens", "word_chars", "n_fallback", "token_entropy")
        n_tokens, n_chars, n_fallback, entropy = (
            metrics.field(name).to_numpy() for name in names
        )
        max_entropy = np.log2(np.minimum(n_tokens, ENTROPY_SATURATION_TOKENS))
        bands = {
            name: {"low": default.low, "high": default.high}
            for name, default in TOLERANCE_BANDS.items()
        }
        bands["chars_per_token"]["low"] = (1 - SAMPLE_MARGIN) * min(n_chars / n_tokens)
        bands["fallback_share"]["high"] = SAMPLE_MARGIN + max(n_fallback / n_tokens)
        bands["relative_entropy"]["low"] = (1 - SAMPLE_MARGIN) * min(
            entropy / max_entropy
        )
        return bands

    return {script: fit_script_bands(samples) for script, samples in SAMPLES.items()}


def evaluate_fertility(
    docs: DataFrame,
    vocabulary: str = PIECE_BPE,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str | None = "lang",
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Return the ``measure_fertility`` columns plus ``base_failed``, ``out_of_band`` (metric names) and ``kept``.

    A text fails the base rules if it is null, has fewer than ten words, or has over 20% of its words in repeated
    5-grams. Metrics are checked against the bands of the most specific group with enough documents, falling back to
    the script's reference bands and then the defaults. Rows with a null language are grouped by script and length.
    Bounds are inclusive. A text with words but no letters has ``script`` listed in ``out_of_band``. Every row is
    returned once regardless of its id, other columns are not read, and empty input returns no rows.
    """
    metrics = checkpoint(
        measure_fertility(docs, vocabulary, id_col, text_col, language_col)
    )
    bands = checkpoint_and_measure(fit_bands(metrics, iqr_multiplier, min_documents))
    joined = metrics
    for level, group_key in _group_keys().items():
        joined = lookup(
            joined.withColumn("group", group_key),
            bands.renamed("group", level),
            "group",
            named(id_col),
        )
    bands_schema = ", ".join(
        f"{name} struct<low double, high double>" for name in TOLERANCE_BANDS
    )
    reference_bands = typed_literal(
        _fit_reference_bands(tokeniser_loader(vocabulary)()),
        f"map<string,struct<{bands_schema}>>",
    )

    def flag_outlier(name: str, default: ToleranceBand) -> Column:
        band = coalesce(*_group_keys(), reference_bands[col("script")])[name]
        low = coalesce(band["low"], lit(default.low))
        high = coalesce(band["high"], lit(default.high))
        return when(~col(name).between(low, high), name)

    script_flag = when((col("script") == NO_SCRIPT) & (col("n_words") > 0), "script")
    out_of_band = array_compact(
        array(
            script_flag,
            *(flag_outlier(name, default) for name, default in TOLERANCE_BANDS.items()),
        )
    )
    return joined.select(
        *map(named, metrics.columns),
        _fails_base_rules().alias("base_failed"),
        out_of_band.alias("out_of_band"),
    ).withColumn("kept", ~col("base_failed") & (size("out_of_band") == 0))
