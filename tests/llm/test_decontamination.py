"""All benchmark items in this module are synthetic test data."""

import hashlib
import math
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalsift.llm import plans
from signalsift.llm.decontamination import (
    REDACTION_MARKER,
    MatchConfig,
    decontaminate,
    find_contamination,
)
from signalsift.llm.suffix_automaton import SuffixAutomaton
from signalsift.sources.tables import create_results_table
from tests.llm.corpus import (
    PROSE,
    assert_rows_preserved,
    assert_text_not_shuffled,
    create_texts_df,
)

QUESTION = " ".join(f"q{i}" for i in range(40))


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def windows(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def reference_hits(words, items, max_window_size=10, coverage=1.0):
    """Return the word positions covered by benchmark n-grams and each matching item's n-gram overlap ratio."""
    hit_positions, overlap_ratios = set(), {}
    for item_index, item in enumerate(items):
        size = max(1, min(max_window_size, math.ceil(coverage * len(item))))
        item_ngrams, doc_ngrams = set(windows(item, size)), windows(words, size)
        if shared := item_ngrams.intersection(doc_ngrams):
            overlap_ratios[item_index] = len(shared) / len(item_ngrams)
            hit_positions.update(
                i + offset
                for i, ngram in enumerate(doc_ngrams)
                if ngram in item_ngrams
                for offset in range(size)
            )
    return hit_positions, overlap_ratios


def create_benchmark_df(spark, items):
    return create_results_table(
        spark,
        ({"item_id": i, "text": text} for i, text in items),
        "item_id long, text string",
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 5),
    st.sampled_from([0.5, 1.0]),
)
def test_suffix_automaton_matches_brute_force_search(
    items, text, max_window_size, coverage
):
    automaton = SuffixAutomaton(items, max_window_size, coverage)
    vocabulary = {word for item in items for word in item}
    longest_match, ranges, overlap_ratios = automaton.stream(
        [word if word in vocabulary else -1 for word in text]
    )
    hit_positions, expected_ratios = reference_hits(
        text, items, max_window_size, coverage
    )
    assert (
        [i for start, end in ranges for i in range(start, end)],
        overlap_ratios,
    ) == (sorted(hit_positions), expected_ratios)
    match_lengths = (
        n
        for n in range(1, 10)
        for item in items
        if set(windows(item, n)) & set(windows(text, n))
    )
    assert longest_match == max(match_lengths, default=0) and len(
        automaton.moves
    ) <= 1 + 2 * sum(map(len, items))


@pytest.mark.parametrize("bytes_per_pass", [10**6, 90])
def test_matches_and_redactions_are_independent_of_pass_count(spark, bytes_per_pass):
    rng = random.Random(7)
    config = MatchConfig(words=4, bytes_per_pass=bytes_per_pass)

    def generate_text(size):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É"]) + rng.choice(" ,_\n")
            for _ in range(size)
        )

    items = [
        (None, generate_text(5)),
        (3, None),
        (4, "?!"),
        *((i % 11, generate_text(rng.randint(3, 8))) for i in range(13)),
    ]
    docs = create_texts_df(
        spark, [generate_text(rng.randrange(40)) for _ in range(200)]
    )
    benchmark_df = create_benchmark_df(spark, items)
    redacted_rows = decontaminate(
        docs, benchmark_df, config, max_hit_share=1, max_item_share=1
    ).collect()
    for row, redacted in zip(
        find_contamination(docs, benchmark_df, config).collect(),
        redacted_rows,
        strict=True,
    ):
        words = split_words(row.text)
        hit_positions, overlap_ratios = reference_hits(
            words, [split_words(text) for _, text in items], 4
        )
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(words),
            len(hit_positions),
            bool(hit_positions),
        )
        assert row.item_ids == sorted(
            {str(items[i][0]) for i in overlap_ratios} - {"None"}
        )
        for span in row.spans:
            assert (
                split_words(row.text[span.start : span.end])
                == words[span.word_start : span.word_end]
            )
        assert split_words(redacted.text.replace(REDACTION_MARKER, " ")) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]


def test_redacts_small_overlaps_and_drops_heavily_contaminated_documents(spark):
    passage = QUESTION[: QUESTION.index(" q12")]
    docs = create_texts_df(
        spark,
        [
            PROSE,
            f"{PROSE} ({passage.upper()}) é",
            passage,
            f"{PROSE * 5} {QUESTION}",
            "A b c",
        ],
    )
    clean_df = decontaminate(
        docs, create_benchmark_df(spark, [(1, QUESTION), (2, "B?")])
    )
    assert [row.text for row in clean_df.collect()] == [
        PROSE,
        f"{PROSE} ({REDACTION_MARKER}) é",
        f"A {REDACTION_MARKER} c",
    ]


def test_contamination_report_matches_reference(spark, medium_data, stored_rows):
    items = pq.read_table(f"{medium_data}/benchmark.parquet").to_pylist()
    item_words = [split_words(item["text"]) for item in items]
    report = sorted(plans.benchmark_contamination(spark, medium_data).collect())
    assert any(row.contaminated for row in report)
    for row, source_row in zip(report, stored_rows, strict=True):
        words = split_words(source_row["text"])
        hit_positions, overlap_ratios = reference_hits(words, item_words)
        digest = hashlib.sha256(
            ",".join(sorted(str(items[i]["item_id"]) for i in overlap_ratios)).encode()
        )
        assert row[:6] == (
            source_row["doc_id"],
            len(words),
            len(hit_positions),
            len(overlap_ratios),
            digest.hexdigest(),
            bool(hit_positions),
        )


def test_handles_edge_case_rows_and_empty_inputs(spark, odd_documents, no_documents):
    empty_benchmark_df = create_benchmark_df(spark, [])
    rows = assert_rows_preserved(
        find_contamination(odd_documents, empty_benchmark_df), ["spans", "n_words"]
    )
    assert not any(row.n_hit for row in rows)
    assert_rows_preserved(
        decontaminate(odd_documents, create_benchmark_df(spark, [(1, QUESTION)]))
    )
    assert decontaminate(no_documents, empty_benchmark_df).collect() == []


@pytest.mark.usefixtures("without_broadcasts")
def test_multi_pass_matches_single_pass_without_shuffling_text(
    spark, odd_documents, no_documents
):
    items = [
        PROSE[:60],
        PROSE[30:],
        "no number at all",
        "the very same word",
        QUESTION,
        "a null",
    ]
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    config = MatchConfig(bytes_per_pass=120)
    multi_pass_df = find_contamination(odd_documents, benchmark_df, config)
    assert_text_not_shuffled(multi_pass_df.select("doc_id", "n_hit", "item_ids"))
    single_pass_rows = find_contamination(odd_documents, benchmark_df).collect()
    assert sorted(map(str, multi_pass_df.collect())) == sorted(
        map(str, single_pass_rows)
    )
    assert sum(row.contaminated for row in single_pass_rows) == 4
    assert decontaminate(no_documents, benchmark_df, config).collect() == []
