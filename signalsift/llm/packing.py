"""Build training batches from length buckets whose boundaries minimise total padding across the corpus.

Finding the exact optimal boundaries only requires collecting the length histogram, which has at most one row per
possible length. ``pack_batches`` computes the batch layout and shuffles only token counts. ``write_batches`` writes
the tokens using the same layout.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
)

from signalsift.cluster import checkpoint, staged
from signalsift.functions.literals import typed_literal
from signalsift.llm.arrays import partition_point
from signalsift.llm.frames import with_column_once, named, sanitize_text
from signalsift.llm.ranks import with_rank
from signalsift.llm.vocabularies import BYTE_BPE, Tokeniser, tokeniser_loader
from signalsift.llm.words import make_text_udf

BUCKETS = 16
MAX_LENGTH = 8192
TOKEN_BUDGET = 65536


def _add_bucket(
    lengths: list[int], cum_counts: list[int], costs: list[int]
) -> tuple[list[int], list[int]]:
    """For each prefix of ``lengths``, return the minimum cost with one more bucket and that bucket's start index.

    Starting the bucket after prefix ``i`` costs ``costs[i] - cum_counts[i] * length`` plus a term independent of
    ``i``. These lines have decreasing slopes and are queried at increasing lengths, so a deque maintains their lower
    envelope in linear time (the convex hull trick).
    """
    envelope, new_costs, starts = deque(), [0], [0]
    for i, length in enumerate(lengths):
        while len(envelope) > 1:
            first, middle = envelope[-2], envelope[-1]
            rise = costs[middle] - costs[first]
            run = cum_counts[middle] - cum_counts[first]
            if (costs[i] - costs[first]) * run > rise * (
                cum_counts[i] - cum_counts[first]
            ):
                break
            envelope.pop()
        envelope.append(i)
        while len(envelope) > 1:
            first, second = envelope[0], envelope[1]
            if (
                costs[second] - costs[first]
                >= (cum_counts[second] - cum_counts[first]) * length
            ):
                break
            envelope.popleft()
        starts.append(envelope[0])
        new_costs.append(
            costs[envelope[0]] + (cum_counts[i + 1] - cum_counts[envelope[0]]) * length
        )
    return new_costs, starts


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending upper bounds that minimise the cost of padding sequences up to them."""
    lengths = sorted(histogram)
    cum_counts = list(accumulate((histogram[length] for length in lengths), initial=0))
    costs = [count * length for count, length in zip(cum_counts, [0, *lengths])]
    backpointers = [[0] * len(cum_counts)]
    for _ in range(min(buckets, len(lengths)) - 1):
        costs, starts = _add_bucket(lengths, cum_counts, costs)
        backpointers.append(starts)
    boundaries, prefix_len = [], len(lengths)
    while prefix_len:
        boundaries.append(lengths[prefix_len - 1])
        prefix_len = backpointers.pop()[prefix_len]
    return boundaries[::-1]


def _count_tokens(tokeniser: Tokeniser, texts: list[bytes]) -> pa.Array:
    return pa.array(tokeniser.count(texts))


def _validate_sizes(buckets: int, max_length: int, token_budget: int) -> None:
    if buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "give at least one bucket, and a token budget that holds the longest sequence"
        )


def _split_into_sequences(length: Column, max_length: int) -> Column:
    """Split a document of ``length`` tokens into an array of ``piece, token_start, n_tokens`` structs."""

    def build_sequence(start: Column, index: Column) -> Column:
        n_tokens = least(length - start, lit(max_length))
        return struct(
            index.alias("piece"), start.alias("token_start"), n_tokens.alias("n_tokens")
        )

    return transform(
        F.sequence(lit(0).cast("long"), length - 1, lit(max_length)), build_sequence
    )


def _assign_batches(
    sequences: DataFrame,
    buckets: int,
    token_budget: int,
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Add ``bucket, padded_length, batch_id, slot``, using ``tiebreakers`` to order sequences with equal keys."""
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    layout, first_rank, first_batch = [], 0, 0
    for boundary in optimal_boundaries(histogram, buckets):
        capacity = token_budget // boundary
        layout.append(
            {
                "padded": boundary,
                "capacity": capacity,
                "first_rank": first_rank,
                "first_batch": first_batch,
            }
        )
        end_rank = sum(
            count for length, count in histogram.items() if length <= boundary
        )
        first_rank, first_batch = (
            end_rank,
            first_batch + (end_rank - first_rank + capacity - 1) // capacity,
        )

    bucket_specs = typed_literal(
        layout,
        "array<struct<padded long, capacity long, first_rank long, first_batch long>>",
    )
    bucketed = with_column_once(
        sequences,
        "bucket",
        partition_point(bucket_specs, lambda spec: spec["padded"] < col("n_tokens")),
    )
    ranked, _ = with_rank(
        bucketed,
        "rank",
        col("bucket"),
        [col("id"), col("piece"), col("n_tokens")],
        tiebreakers,
    )
    bucket = get(bucket_specs, "bucket")
    rank_in_bucket = col("rank") - bucket["first_rank"]
    return ranked.select(
        *bucketed.columns,
        bucket["padded"].alias("padded_length"),
        (
            bucket["first_batch"]
            + call_function("div", rank_in_bucket, bucket["capacity"])
        ).alias("batch_id"),
        (rank_in_bucket % bucket["capacity"]).alias("slot"),
    )


def pack_batches(
    docs: DataFrame,
    vocabulary: str = BYTE_BPE,
    buckets: int = BUCKETS,
    max_length: int = MAX_LENGTH,
    token_budget: int = TOKEN_BUDGET,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents into training sequences and assign them to batches.

    Returns one row per sequence with the id and ``piece, token_start, n_tokens, bucket, padded_length, batch_id, slot``.

    An end-of-text token is appended to each document, so null or empty text produces a one-token sequence. Long
    documents are split into sequences of at most ``max_length`` tokens, without truncation. Each batch holds as many
    padded sequences from one bucket as fit in ``token_budget``; only a bucket's last batch may be partial. Batches and
    slots are numbered consecutively from 0. Each bucket is shuffled by a hash of the id, independent of the input
    partitioning. Duplicate rows and rows with a null id are all packed. Other columns are not read, and empty input
    returns no rows.
    """
    _validate_sizes(buckets, max_length, token_budget)
    load_tokeniser = tokeniser_loader(vocabulary)
    count_udf = make_text_udf(
        docs.sparkSession, "long", lambda: partial(_count_tokens, load_tokeniser())
    )
    doc_lengths = checkpoint(
        docs.select(
            named(id_col).alias("id"),
            (count_udf(sanitize_text(text_col)) + 1).alias("length"),
        )
    )
    sequences = doc_lengths.select(
        "id", inline(_split_into_sequences(col("length"), max_length))
    )
    return _assign_batches(sequences, buckets, token_budget).withColumnRenamed(
        "id", id_col
    )


def write_batches(
    docs: DataFrame,
    path: str,
    vocabulary: str = BYTE_BPE,
    buckets: int = BUCKETS,
    max_length: int = MAX_LENGTH,
    token_budget: int = TOKEN_BUDGET,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write training-ready batches to a new Parquet directory, one row per batch, using the ``pack_batches`` layout.

    Each row has ``batch_id, bucket, padded_length, input_ids, sequences``. ``input_ids`` is a 2D array with one row
    per slot, padded with the end-of-text token. ``sequences`` holds ``id, piece, token_start, n_tokens`` for each
    slot; the attention mask can be derived from ``n_tokens``. Texts are tokenised once, and no aggregation group
    exceeds ``token_budget`` tokens. Edge cases are handled as in ``pack_batches``. Sequences with the same id and
    length are ordered by their tokens.
    """
    _validate_sizes(buckets, max_length, token_budget)
    load_tokeniser = tokeniser_loader(vocabulary)
    tokens = col("tokens")
    encode_udf = make_text_udf(
        docs.sparkSession, "array<int>", lambda: load_tokeniser().documents
    )
    texts = docs.select(
        named(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )

    def attach_tokens(sequence: Column) -> Column:
        start, size = (
            sequence[name].cast("int") for name in ("token_start", "n_tokens")
        )
        return sequence.withField("tokens", F.slice(tokens, start + 1, size))

    sequence_cols = inline(
        transform(_split_into_sequences(F.size(tokens), max_length), attach_tokens)
    )
    padding = array_repeat(
        lit(load_tokeniser().end_of_text),
        (col("padded_length") - col("n_tokens")).cast("int"),
    )
    metadata = struct("id", "piece", "token_start", "n_tokens")
    batch_entry = struct(
        "slot", metadata.alias("origin"), concat(tokens, padding).alias("padded")
    )
    # Stage as Parquet so that column pruning skips the tokens in passes that only count sequences.
    with staged(
        with_column_once(texts, "tokens", encode_udf("text")).select(
            "id", sequence_cols
        )
    ) as sequences:
        (
            _assign_batches(sequences, buckets, token_budget, [tokens])
            .groupBy("batch_id", "bucket", "padded_length")
            .agg(sort_array(collect_list(batch_entry)).alias("lines"))
            .withColumns(
                {"input_ids": col("lines.padded"), "sequences": col("lines.origin")}
            )
            .drop("lines")
            .write.parquet(path)
        )
