"""Naive Bayes model over hashed letter trigrams that scores the likelihood of a text in each language."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, pmod, xxhash64

from signalsift.functions.literals import typed_literal
from signalsift.llm.words import limit_arrow_batch_bytes, make_text_udf

UNKNOWN_LANGUAGE = "und"
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
# Longer texts are read in full but downweighted to this many letters, so that no single text dominates a language.
FULL_WEIGHT_LETTERS = 2_000
# Weight of the uniform background distribution, which accounts for names, loanwords, code and unseen topics.
FOREIGN_SHARE = 0.2
_RANDOM_RANGE = 1 << 40


class TextModel(NamedTuple):
    """Trigram log probabilities per language. The last language, ``UNKNOWN_LANGUAGE``, has a uniform distribution."""

    languages: list[str]
    log_chances: np.ndarray


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def _hash_trigrams(
    letters: np.ndarray, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter. Return the hashes and per-text offsets, ending with the total count."""
    lowered = [text.decode().lower() for text in texts]
    code_points = letters[
        np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le"), "<u4")
    ]
    hashes = (
        (code_points[:-2] * 1_000_003 + code_points[1:-1]) * 1_000_003 + code_points[2:]
    ) * np.uint32(2_654_435_761)
    letter_positions = np.flatnonzero(code_points[1:-1])
    bounds = np.searchsorted(
        letter_positions, np.cumsum([0, *(len(text) + 1 for text in lowered)])
    )
    return (hashes[letter_positions] >> (32 - FEATURE_BITS)).astype(np.intp), bounds


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = None
    for batch in batches:
        letters = _build_letter_table() if letters is None else letters
        features, bounds = _hash_trigrams(
            letters, batch["text"].cast(pa.large_binary()).to_pylist()
        )
        letter_counts = np.diff(bounds)
        offsets = np.repeat(batch["number"].to_numpy() * NUM_FEATURES, letter_counts)
        flat_indices, inverse = np.unique(offsets + features, return_inverse=True)
        weights = np.repeat(
            FULL_WEIGHT_LETTERS / np.maximum(letter_counts, FULL_WEIGHT_LETTERS),
            letter_counts,
        )
        yield pa.record_batch(
            {"cell": flat_indices, "count": np.bincount(inverse, weights).astype(float)}
        )


def fit_text_model(labelled: DataFrame, texts_per_language: int = 2000) -> TextModel:
    """Fit the model on non-null ``text`` and ``language`` labels, which may be null or occasionally wrong.

    Training uses a hash-based stratified sample: about ``texts_per_language`` distinct, untruncated texts per
    language, or all of them if there are fewer. Witten-Bell smoothing gives unseen trigrams more probability in
    languages with few examples. The model uses half a megabyte per language.
    """
    valid_rows = labelled.filter(
        col("language").isNotNull() & col("text").rlike(r"\p{L}")
    )
    text_counts = valid_rows.groupBy("language").agg(
        approx_count_distinct(xxhash64("text")).alias("texts")
    )
    language_counts = sorted(text_counts.collect())
    sampling_plans = {
        language: {
            "number": index,
            "draws": _RANDOM_RANGE
            * texts_per_language
            // max(n_texts, texts_per_language),
        }
        for index, (language, n_texts) in enumerate(language_counts)
    }
    sampling_plan = typed_literal(
        sampling_plans, "map<string,struct<number long, draws long>>"
    )[col("language")]
    sample = valid_rows.filter(
        pmod(xxhash64("text"), lit(_RANDOM_RANGE)) < sampling_plan["draws"]
    )
    limit_arrow_batch_bytes(labelled.sparkSession)
    sparse_counts = (
        sample.select(sampling_plan["number"].alias("number"), "text")
        .distinct()
        .mapInArrow(_count_trigrams, "cell long, count double")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(language_counts) + 1, NUM_FEATURES))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["count"].to_numpy()
    smoothing_mass = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    probs = (counts + smoothing_mass / NUM_FEATURES) / (
        counts.sum(axis=1, keepdims=True) + smoothing_mass
    )
    return TextModel(
        [*sampling_plans, UNKNOWN_LANGUAGE],
        np.log((1 - FOREIGN_SHARE) * probs + FOREIGN_SHARE / NUM_FEATURES),
    )


def _score_batch(
    letters: np.ndarray, log_chances: np.ndarray, texts: list[bytes]
) -> pa.Array:
    features, bounds = _hash_trigrams(letters, texts)
    has_letters = np.diff(bounds) > 0
    scores = np.zeros((len(texts), len(log_chances)))
    for language_index, log_probs in enumerate(log_chances):
        # Each letter appears in three trigrams, so divide by 3 to avoid overcounting the evidence.
        scores[has_letters, language_index] = (
            np.add.reduceat(log_probs[features], bounds[:-1][has_letters]) / 3
        )
    scores -= scores.max(axis=1, keepdims=True)
    log_likelihoods = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(log_chances), scores.ravel()
    )
    return pa.StructArray.from_arrays(
        [np.diff(bounds), log_likelihoods], ["n_letters", "log_likelihoods"]
    )


def score_languages(spark: SparkSession, model: TextModel, text: Column) -> Column:
    """Return the full text's ``n_letters`` and per-language ``log_likelihoods``, shifted so that the maximum is 0."""
    schema = "n_letters long, log_likelihoods array<double>"
    return make_text_udf(
        spark,
        schema,
        lambda: partial(_score_batch, _build_letter_table(), model.log_chances),
    )(text)
