"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

Strong matches are always reported. Weak matches (a username, short password, random-looking string or server
address) are harmless alone, and are reported only if an interval join finds a supporting span nearby in the same
scope. Spans never link across documents, so the join runs on each row's sorted arrays. It needs no shuffle and
takes two binary searches per span, regardless of span density.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    arrays_zip,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from signalsift.llm.arrays import partition_point, let
from signalsift.llm.frames import (
    with_column_once,
    named,
    sanitize_text,
    select_with_results,
)
from signalsift.llm.spans import (
    SpanRule,
    find_spans,
    contains_any,
    empty_spans,
    filter_by_kind,
    replace_spans,
)
from signalsift.operators.joins import make_unique_column_name

MAX_LINK_DISTANCE = 300
REDACTION_MARKER = "[REDACTED]"

_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"',;&<>\[\]{}()]"""
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_ASSIGNMENT_OPERATORS = (":", "=")


def _looks_random(match: Column) -> Column:
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")


STRONG_RULES = (
    SpanRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 8,
        _ASSIGNMENT_OPERATORS,
    ),
    SpanRule("access", "AKIA[A-Z0-9]{12,}", signs=("AKIA",)),
    SpanRule("hex", "[0-9a-f]{32,}"),
)

# Where a pattern has a second alternative, it matches a component of a scheme://account:password@endpoint URL.
WEAK_RULES = (
    SpanRule("key", "[A-Za-z0-9+/_-]{20,}+={0,2}", _looks_random),
    SpanRule(
        "password",
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret|(?:secret|access|private)_?key){_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_CHAR_PATTERN}{{3,}}+"
        r"|(?<=:)(?<=://[\w.%-]{1,64}:)[^\s@/]++(?=@)",
        signs=_ASSIGNMENT_OPERATORS,
    ),
    SpanRule(
        "account",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|account|(?:user|client|account|app|key)_?s?id){_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_CHAR_PATTERN}++"
        r"|(?<=://)[\w.%-]{1,64}+(?=:[^\s@/]++@)",
        signs=_ASSIGNMENT_OPERATORS,
    ),
    SpanRule(
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_CHAR_PATTERN}++"
        r"|(?:(?<=://)(?![^\s@/]*+@)|(?<=@)(?<=://[^\s@/]{1,200}@))[\w.-]++(?::[0-9]++)?",
        signs=_ASSIGNMENT_OPERATORS,
    ),
)

SECRET_KINDS = ("assign", "hex", "key", "password")
IDENTIFIER_KINDS = ("access", "account")

# Maps each weak kind to the kinds that support it. Order matters: weak secrets are filtered first, so that only
# reported secrets can support other spans.
SUPPORTING_KINDS = {
    "key": IDENTIFIER_KINDS,
    "password": (*IDENTIFIER_KINDS, "endpoint"),
    "account": SECRET_KINDS,
    "endpoint": (*SECRET_KINDS, "access"),
}

# A scope ends at a blank line, before a [section] heading, and before the --- between two YAML documents.
_SCOPE_BREAK_RULE = SpanRule("break", r"\n(?=[ \t]*+(?:\[[^\]\n]++\]|---)?[ \t\r]*+\n)")


def _find_scoped_spans(text: Column, reach: int) -> Column:
    """Find all candidate spans, each with a ``low`` to ``high`` search interval clipped to its scope."""

    def with_interval(span: Column, breaks: Column) -> Column:
        scope_index = partition_point(
            breaks, lambda position: position <= span["start"]
        )
        return let(
            scope_index,
            lambda index: span.withField(
                "low", greatest(span["start"] - reach, get(breaks, index - 1) + 1)
            ).withField("high", least(span["end"] + reach, get(breaks, index))),
        )

    def add_intervals(spans: Column) -> Column:
        breaks = when(size(spans) > 1, find_spans(text, [_SCOPE_BREAK_RULE])).otherwise(
            empty_spans()
        )["start"]
        return let(
            breaks,
            lambda positions: transform(
                spans, lambda span: with_interval(span, positions)
            ),
        )

    # Prefilter: in any linked pair, at least one match requires one of these substrings.
    may_link = contains_any(text, (*_ASSIGNMENT_OPERATORS, "AKIA"))
    weak_spans = when(
        may_link, find_spans(text, WEAK_RULES, len(STRONG_RULES))
    ).otherwise(empty_spans())
    return let(
        sort_array(concat(find_spans(text, STRONG_RULES), weak_spans)), add_intervals
    )


def interval_join(spans: Column, candidates: Column) -> Column:
    """For each span, return the nearest non-overlapping candidate that touches its search interval, or null.

    Ties are broken in favour of the earlier candidate.
    """

    def find_nearest(span: Column, by_start: Column, by_end: Column) -> Column:
        preceding = get(
            by_end,
            partition_point(by_end, lambda other: other["end"] <= span["start"]) - 1,
        )["partner"]
        following = get(
            by_start,
            partition_point(by_start, lambda other: other["start"] < span["end"]),
        )
        in_range = F.filter(
            array(preceding, following),
            lambda c: (c["end"] >= span["low"]) & (c["start"] <= span["high"]),
        )
        with_distance = transform(
            in_range,
            lambda c: struct(
                greatest(span["start"] - c["end"], c["start"] - span["end"]),
                c.alias("partner"),
            ),
        )
        return array_min(with_distance)["partner"]

    def join_candidates(by_start: Column) -> Column:
        by_end = sort_array(
            transform(
                by_start, lambda c: struct(c["end"].alias("end"), c.alias("partner"))
            )
        )
        return let(
            by_end,
            lambda ends: transform(
                spans, lambda span: find_nearest(span, by_start, ends)
            ),
        )

    return let(candidates, join_candidates)


def _drop_unsupported_spans(spans: Column, kind: str) -> Column:
    """Drop spans of the given weak kind that have no supporting span in range."""
    supporting_spans = interval_join(
        spans, filter_by_kind(spans, *SUPPORTING_KINDS[kind])
    )
    spans_or_null = zip_with(
        spans,
        supporting_spans,
        lambda span, support: when((span["kind"] != kind) | support.isNotNull(), span),
    )
    return when(
        array_contains(spans["kind"], kind),
        F.filter(spans_or_null, lambda span: span.isNotNull()),
    ).otherwise(spans)


def _with_secret_spans(
    docs: DataFrame, spans_col: str, text_col: str, reach: int
) -> DataFrame:
    scanned_df = with_column_once(
        docs,
        spans_col,
        let(sanitize_text(text_col), lambda text: _find_scoped_spans(text, reach)),
    )
    for kind in SUPPORTING_KINDS:
        scanned_df = with_column_once(
            scanned_df, spans_col, _drop_unsupported_spans(col(spans_col), kind)
        )
    return scanned_df


def _drop_interval_bounds(spans: Column) -> Column:
    return transform(spans, lambda span: span.dropFields("low", "high"))


def _link_credentials(spans: Column) -> Column:
    secrets = filter_by_kind(spans, *SECRET_KINDS)
    links = arrays_zip(
        _drop_interval_bounds(secrets).alias("secret"),
        _drop_interval_bounds(
            interval_join(secrets, filter_by_kind(spans, *IDENTIFIER_KINDS))
        ).alias("identifier"),
        _drop_interval_bounds(
            interval_join(secrets, filter_by_kind(spans, "endpoint"))
        ).alias("endpoint"),
    )
    return F.filter(
        links,
        lambda link: link["identifier"].isNotNull() | link["endpoint"].isNotNull(),
    )


def find_secrets(
    docs: DataFrame, text_col: str = "text", reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Add ``spans`` and ``credentials`` columns, replacing any existing columns with those names.

    ``spans`` contains all strong matches, plus weak matches within ``reach`` code points of a supporting span in the
    same scope. ``credentials`` contains each ``secret`` linked to an ``identifier`` or ``endpoint``, with the nearest
    of each. Rows are processed independently, so IDs are ignored and duplicate rows get identical results. Null or
    empty text has no spans, and an empty input returns no rows.
    """
    spans_col = make_unique_column_name(docs, "parts")
    scanned_df = _with_secret_spans(docs, spans_col, text_col, reach)
    return select_with_results(
        scanned_df,
        docs,
        {
            "spans": _drop_interval_bounds(col(spans_col)),
            "credentials": _link_credentials(col(spans_col)),
        },
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    reach: int = MAX_LINK_DISTANCE,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace every span from ``find_secrets`` with ``marker``, preserving all rows, columns and null text."""
    spans_col = make_unique_column_name(docs, "parts")
    scanned_df = _with_secret_spans(docs, spans_col, text_col, reach)
    return scanned_df.withColumn(
        text_col, replace_spans(named(text_col), col(spans_col), marker)
    ).drop(spans_col)
