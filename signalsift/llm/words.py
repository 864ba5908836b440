"""Arrow UDF helpers for running NumPy code on batches of texts, and vectorised word splitting."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

WHITE_SPACE = b" \t\n\v\f\r"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays use about 50 times as much memory as the input text.
BATCH_BYTES = 1 << 20


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 1 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))


def make_text_udf(
    spark: SparkSession,
    result_type: str,
    make_batch_fn: Callable[[], Callable[[list[bytes]], pa.Array]],
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for a non-null text column.

    Each task calls ``make_batch_fn`` once and applies the returned function to each batch of UTF-8 texts.
    """
    limit_arrow_batch_bytes(spark)

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            yield batch_fn(batch.cast(pa.large_binary()).to_pylist())

    return process_batches


def _concat_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Join texts with a newline around each. Return the buffer and the start offsets, followed by the total length."""
    return b"\n".join([b"", *texts, b""]), np.cumsum(
        [1, *(len(text) + 1 for text in texts)]
    )


def _slice_by_offsets(data: bytes, boundaries: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    offsets = boundaries.astype(np.int64) if len(boundaries) else np.zeros(1, np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class WordBatch(NamedTuple):
    """The words of a batch, in order. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray
    text_no: np.ndarray
    byte_starts: np.ndarray


def split_words(texts: list[bytes], separators: bytes = WHITE_SPACE) -> WordBatch:
    """Split texts on the ASCII ``separators``, recording each word's text index and byte offset within that text."""
    data, offsets = _concat_texts(texts)
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    text_bounds = np.searchsorted(word_boundaries[::2], offsets)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(text_bounds))
    values = _slice_by_offsets(data, word_boundaries).take(
        np.arange(0, len(word_boundaries), 2)
    )
    return WordBatch(
        values, text_bounds, text_idx, word_boundaries[::2] - offsets[text_idx]
    )
