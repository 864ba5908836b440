"""Small document tables and assertion helpers. All texts are synthetic test data."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql.functions import lit

from signalsift.sources.tables import create_results_table
from tests.support import get_executed_plan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "The quick brown fox jumps over the lazy dog, and then it runs through the fields to the old river."
LONG_TEXT = " ".join(
    f"{word}{'s' * (index % 7)}" for index, word in enumerate(PROSE.split() * 3_000)
)

# Names that collide (case-insensitively) with operator output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "Shard slot spans kept language count fingerprint key row id host bucket n_words _parts _key _salt _index _rank "
    "_matches _stays _host _found _spans a.b`c"
).split()


def make_document(doc_id, text, lang="en", source="site"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


EDGE_CASE_ROWS = [
    make_document(1, PROSE),
    make_document(1, PROSE),
    make_document(
        1,
        "Another text has the very same number as that one, which should not confuse anybody.",
    ),
    make_document(2, None),
    make_document(3, ""),
    make_document(4, " \t\n\v\f\r"),
    make_document(5, LONG_TEXT),
    make_document(-6, "😀 Ünïcode text with a\0null and İ in it", None, None),
    make_document(
        None, "This row has no number at all, but it is a text like the others."
    ),
    make_document(None, None, None, None),
]


def table(spark, rows):
    return create_results_table(spark, rows, SCHEMA)


def create_texts_df(spark, texts):
    return table(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def create_df_with_conflicting_columns(spark, rows):
    return table(spark, rows).select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_rows_preserved(result_df, replaced=()):
    """Assert that no edge-case row is lost or duplicated and that caller columns not in ``replaced`` are unchanged."""
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        (row["doc_id"], row["text"]) for row in EDGE_CASE_ROWS
    )
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced
    } == {"theirs"}
    return rows


def assert_scalable_jvm_plan(result_df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(result_df),
    )


def assert_text_not_shuffled(result_df):
    with redirect_stdout(StringIO()) as plan:
        result_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert shuffle_inputs and not any(
        re.search(r"\btext#", columns) for columns in shuffle_inputs
    )


def find_reference_spans(text, rules):
    """Return ``kind:start:end`` for each regex match that passes its rule's validator, sorted by start, then rule."""
    matches = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    )
    return [f"{kind}:{start}:{end}" for start, _, end, kind in matches]


def extract_span_texts(row):
    """Return ``(kind, text)`` for each span, asserting that code point and byte offsets select the same text."""
    for span in row.spans:
        assert (
            row.text[span.start : span.end]
            == row.text.encode()[span.byte_start : span.byte_end].decode()
        )
    return [(span.kind, row.text[span.start : span.end]) for span in row.spans]
