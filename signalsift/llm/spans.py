"""Find, format and replace text spans using only column expressions.

A span is a struct of ``start``, ``rank``, ``end``, ``kind``, ``byte_start`` and ``byte_end``. ``start`` and ``end``
are zero-based code point offsets, with ``end`` exclusive. ``rank`` is the index of the span's rule, so spans sort by
start and then by rule. The byte offsets allow a span to be extracted without scanning the preceding text.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from signalsift.llm.arrays import let, prefix_scan

SPANS_SCHEMA = (
    "array<struct<start:int,rank:int,end:int,kind:string,byte_start:int,byte_end:int>>"
)


class SpanRule(NamedTuple):
    """A rule that selects the leftmost non-overlapping matches of a regex, filtered by ``accepts``.

    ``signs`` is an optional prefilter: every match must contain one of these literals, and texts with none are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull
    signs: Sequence[str] = ()


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_SCHEMA)


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def _packed_length(text: Column) -> Column:
    """Pack the code point count (high 32 bits) and byte count (low 32 bits) into a long, so one sum adds both."""
    return shiftleft(length(text).cast("long"), 32) + octet_length(text)


def _find_rule_spans(text: Column, rule: SpanRule, rank: int) -> Column:
    """Find one rule's spans. Spark returns matches without offsets, so derive them by summing match and gap lengths."""

    def build_span(match: Column, packed_end: Column) -> Column:
        end = shiftright(packed_end, 32).cast("int")
        byte_end = packed_end.bitwiseAND(0xFFFFFFFF).cast("int")
        fields = struct(
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
            (byte_end - octet_length(match)).alias("byte_start"),
            byte_end.alias("byte_end"),
        )
        return when(rule.accepts(match), fields)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(
                gaps,
                matches,
                lambda gap, match: _packed_length(gap) + _packed_length(match),
            ),
            add,
        )
        return when(
            size(matches) > 0,
            F.filter(zip_with(matches, ends, build_span), lambda s: s.isNotNull()),
        )

    spans = let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)
    return coalesce(
        when(contains_any(text, rule.signs), spans) if rule.signs else spans,
        empty_spans(),
    )


def find_spans(text: Column, rules: Sequence[SpanRule], first_rank: int = 0) -> Column:
    """Return the sorted spans of all rules in a non-null text. Spans from different rules may overlap."""
    return sort_array(
        concat(
            *(
                _find_rule_spans(text, rule, rank)
                for rank, rule in enumerate(rules, first_rank)
            )
        )
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def summary_columns(spans: Column, rules: Sequence[SpanRule]) -> list[Column]:
    """Return an ``n_<kind>`` count per rule, ``base_sha256`` of these rules' formatted spans, and all ``spans`` as text."""
    counts = [
        size(filter_by_kind(spans, rule.kind)).cast("long").alias(f"n_{rule.kind}")
        for rule in rules
    ]
    digest = sha2(
        format_spans(filter_by_kind(spans, *(rule.kind for rule in rules))), 256
    )
    return [*counts, digest.alias("base_sha256"), format_spans(spans).alias("spans")]


def byte_substring(data: Column, start: Column, end: Column) -> Column:
    """Return the substring between two byte offsets of a text that was cast to binary."""
    return F.substring(data, start + 1, end - start).cast("string")


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the sorted spans with ``replacement``; overlapping spans share a single replacement.

    Text without spans, including null, is returned unchanged.
    """

    def rebuild_text(data: Column, max_ends: Column) -> Column:
        def get_gap_before(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span["byte_start"] >= prev_end,
                byte_substring(data, prev_end, span["byte_start"]),
            )

        tail = byte_substring(data, element_at(max_ends, -1), length(data))
        return concat_ws(replacement, transform(spans, get_gap_before), tail)

    max_ends = prefix_scan(spans["byte_end"], greatest)
    replaced = let(
        make_valid_utf8(text).cast("binary"),
        lambda data: let(max_ends, lambda ends: rebuild_text(data, ends)),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
