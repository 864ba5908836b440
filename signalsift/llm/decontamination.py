"""Detect and remove benchmark contamination by streaming documents through a suffix automaton of benchmark items.

At each word, the automaton tracks the longest word sequence ending there that also occurs in an item. The sequence is
a match once it reaches the length threshold or, for shorter items, the coverage threshold. ASCII case, whitespace and
ASCII punctuation are ignored. The automaton is sent to the executors, so documents need no shuffle or join. A
benchmark too large for one automaton requires extra passes, whose matches alone are checkpointed and joined back.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from signalsift.cluster import checkpoint
from signalsift.llm.arrays import let, prefix_scan, array_sum
from signalsift.llm.frames import (
    with_column_once,
    named,
    row_salt,
    sanitize_text,
    select_with_results,
)
from signalsift.llm.spans import replace_spans
from signalsift.llm.suffix_automaton import SuffixAutomaton
from signalsift.llm.words import WordBatch, split_words, make_text_udf
from signalsift.operators.joins import lookup, make_unique_column_name

# The ellipsis counts as a word, so the text on either side of a redaction cannot form a new match.
REDACTION_MARKER = "[…]"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCHES_SCHEMA = (
    "n_words long, longest_match long, item_share double, item_ids array<string>, "
    "spans array<struct<start:int,end:int,word_start:int,word_end:int,byte_start:int,byte_end:int>>"
)


class MatchConfig(NamedTuple):
    """Matching thresholds: a match must span at least ``words`` words or the fraction ``coverage`` of an item.

    ``bytes_per_pass`` limits the item text per automaton, which needs on the order of 100 times as much memory. A
    larger benchmark is matched in multiple passes, with identical results.
    """

    words: int = 10
    coverage: float = 1.0
    bytes_per_pass: int = 2 << 20


def _partition_benchmark(
    benchmark: DataFrame, bytes_per_pass: int
) -> Iterator[list[Row]]:
    """Deduplicate the items and hash-partition them into one or more groups sized by ``bytes_per_pass``."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_partitions = math.ceil(total_bytes / bytes_per_pass)
    for partition_id in range(num_partitions):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
        ).collect()


def _resolve_span_offsets(
    text: bytes, words: WordBatch, first_word: int, ranges: list[tuple[int, int]]
) -> Iterator[tuple]:
    """Yield code point, word and byte offsets for each word range. The text starts at ``first_word`` in the batch."""
    end = byte_end = 0
    for word_start, word_end in ranges:
        last_word = first_word + word_end - 1
        byte_start = int(words.byte_starts[first_word + word_start])
        start = end + len(text[byte_end:byte_start].decode())
        byte_end = int(words.byte_starts[last_word]) + len(
            words.values[last_word].as_py()
        )
        end = start + len(text[byte_start:byte_end].decode())
        yield start, end, word_start, word_end, byte_start, byte_end


def _match_batch(
    automaton: SuffixAutomaton,
    vocabulary: pa.Array,
    item_ids: list,
    result: pa.DataType,
    texts: list[bytes],
) -> pa.Array:
    words = split_words([text.lower() for text in texts], _SEPARATORS)
    word_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
    rows = []
    for text, start, end in zip(
        texts, words.bounds.tolist(), words.bounds[1:].tolist()
    ):
        longest_match, ranges, item_shares = automaton.stream(
            word_ids[start:end].tolist()
        )
        matched_ids = sorted(
            {item_ids[item_index] for item_index in item_shares} - {None}
        )
        spans = list(_resolve_span_offsets(text, words, start, ranges))
        rows.append(
            (
                end - start,
                longest_match,
                max(item_shares.values(), default=0.0),
                matched_ids,
                spans,
            )
        )
    return pa.array(rows, result)


def _build_matches_column(
    docs: DataFrame, text_col: str, items: list[Row], config: MatchConfig
) -> Column:
    words = split_words([item.text.encode().lower() for item in items], _SEPARATORS)
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_pylist()
    sequences = [
        word_ids[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    automaton = SuffixAutomaton(sequences, config.words, config.coverage)
    result_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))
    match_fn = partial(
        _match_batch,
        automaton,
        encoded.dictionary,
        [item.item_id for item in items],
        result_type,
    )
    return make_text_udf(docs.sparkSession, _MATCHES_SCHEMA, lambda: match_fn)(
        sanitize_text(text_col)
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones, to match the output of a single automaton."""

    def merge_sorted(sorted_spans: Column, running_max: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return coalesce(
                get(sorted_spans, index)["word_start"]
                > get(running_max, index - 1)["word_end"],
                lit(True),
            )

        def extend_span(first: Column, last: Column) -> Column:
            return reduce(
                lambda span, field: span.withField(field, last[field]),
                ("end", "word_end", "byte_end"),
                first,
            )

        starts = F.filter(sorted_spans, lambda _, i: has_gap_before(i))
        ends = F.filter(running_max, lambda _, i: has_gap_before(i + 1))
        return zip_with(starts, ends, extend_span)

    def max_by_end(left: Column, right: Column) -> Column:
        return when(left["end"] > right["end"], left).otherwise(right)

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans, max_by_end), partial(merge_sorted, sorted_spans)
        ),
    )


def _merge_matches(earlier: Column, later: Column) -> Column:
    return struct(
        earlier["n_words"].alias("n_words"),
        *(
            greatest(earlier[name], later[name]).alias(name)
            for name in ("longest_match", "item_share")
        ),
        sort_array(array_union(earlier["item_ids"], later["item_ids"])).alias(
            "item_ids"
        ),
        _merge_spans(concat(earlier["spans"], later["spans"])).alias("spans"),
    )


def _text_digest(text_col: str) -> Column:
    return unhex(sha2(sanitize_text(text_col), 256))


def _materialize_matches(
    docs: DataFrame,
    text_col: str,
    items: list[Row],
    config: MatchConfig,
    only_hits: bool,
) -> DataFrame:
    """Run one pass and checkpoint ``digest, matches`` for each distinct text that shares a word with an item.

    With ``only_hits``, include only texts that have a matching span.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    matches = col("matches")
    matched = with_column_once(
        texts, "matches", _build_matches_column(texts, "text", items, config)
    )
    filtered = matched.where(
        size(matches["spans"]) > 0 if only_hits else matches["longest_match"] > 0
    )
    return checkpoint(
        filtered.select(_text_digest("text").alias("digest"), matches).distinct()
    )


def _with_matches(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    config: MatchConfig,
    text_col: str,
    only_hits: bool = False,
) -> DataFrame:
    """Add the merged matches of all passes. ``only_hits`` may underreport a ``longest_match`` below the thresholds."""
    if config.words < 1 or not 0 < config.coverage <= 1:
        raise ValueError(
            "a match needs at least one word, and a coverage above 0 and at most 1"
        )
    partitions = _partition_benchmark(benchmark, config.bytes_per_pass)
    first_pass = _build_matches_column(docs, text_col, next(partitions), config)
    # Run each pass as a separate job so that no task receives more than one automaton.
    extra_passes = [
        _materialize_matches(docs, text_col, items, config, only_hits)
        for items in partitions
    ]
    if not extra_passes:
        return with_column_once(docs, output_col, first_pass)
    digest_col = make_unique_column_name(docs, "digest")
    extra_col = make_unique_column_name(docs, "further")
    by_digest = (
        reduce(DataFrame.union, extra_passes)
        .groupBy("digest")
        .agg(collect_list("matches"))
        .toDF(digest_col, extra_col)
    )
    salt = row_salt(docs, text_col)
    joined = lookup(
        docs.withColumns({digest_col: _text_digest(text_col), output_col: first_pass}),
        by_digest,
        digest_col,
        salt,
    )
    merged = coalesce(aggregate(extra_col, col(output_col), _merge_matches), output_col)
    return with_column_once(joined, output_col, merged).drop(digest_col, extra_col)


def _count_span_words(spans: Column) -> Column:
    return array_sum(
        transform(spans, lambda span: span["word_end"] - span["word_start"])
    ).cast("long")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Match each document against a benchmark of ``item_id, text``, and add or overwrite these columns:

    - ``n_words``: the word count; ``n_hit``: the matched word count; ``contaminated``: whether there is a match;
    - ``longest_match``: the most consecutive words shared with one item, even if below the thresholds;
    - ``item_ids``: the matching ids, as sorted strings; ``item_share``: the largest matched share of an item's n-grams;
    - ``spans``: the matches, with their offsets in code points, words and bytes.

    Null text is treated as empty in both inputs. Items with a null id can match but are not listed, and duplicate ids
    are listed once. Rows are evaluated independently, so duplicate rows get identical results. An empty benchmark
    matches nothing, and an empty ``docs`` returns no rows.
    """
    matches_col = make_unique_column_name(docs, "matches")
    matches = col(matches_col)
    results = {
        "n_words": matches["n_words"],
        "n_hit": _count_span_words(matches["spans"]),
        "contaminated": size(matches["spans"]) > 0,
        **{
            field: matches[field]
            for field in ("longest_match", "item_ids", "item_share", "spans")
        },
    }
    return select_with_results(
        _with_matches(docs, matches_col, benchmark, config, text_col), docs, results
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
    max_hit_share: float = 0.5,
    max_item_share: float = 0.5,
) -> DataFrame:
    """Replace the spans that ``find_contamination`` reports with ``REDACTION_MARKER``, keeping the same columns.

    A document is dropped if more than ``max_hit_share`` of its words match, since little text would remain, or if
    it has a full-length match and more than ``max_item_share`` of one item's n-grams, since the answer is then
    likely to appear nearby. Setting both to 1 keeps every row. Rows without a match, including those with null text,
    are never modified.
    """
    matches_col = make_unique_column_name(docs, "matches")
    matches = col(matches_col)
    within_hit_limit = (
        _count_span_words(matches["spans"]) <= max_hit_share * matches["n_words"]
    )
    exceeds_item_limit = (matches["longest_match"] >= config.words) & (
        matches["item_share"] > max_item_share
    )
    return (
        _with_matches(docs, matches_col, benchmark, config, text_col, only_hits=True)
        .where(within_hit_limit & ~exceeds_item_limit)
        .withColumn(
            text_col, replace_spans(named(text_col), matches["spans"], REDACTION_MARKER)
        )
        .drop(matches_col)
    )
