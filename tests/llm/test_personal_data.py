"""All addresses, numbers and names in this module are synthetic test data."""

import hashlib
import random
import re

import pytest

from signalsift.llm import plans
from signalsift.llm.personal_data import (
    REDACTION_MARKER,
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from tests.llm.corpus import (
    PROSE,
    assert_rows_preserved,
    assert_text_not_shuffled,
    assert_scalable_jvm_plan,
    find_reference_spans,
    extract_span_texts,
    create_texts_df,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(match):
    digit_sums = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and sum(digit_sums) % 10 == 0


SEED_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
]

# Bootstrapping chain: the "Ring" pattern is learned from seed matches and extracts the local numbers.
# Those also follow "pager", so that pattern is learned next and extracts the pager code.
LOCAL_NUMBERS = [f"555 010{i}" for i in range(4)]
CHAINED_TEXTS = [
    *(f"Ring +1 202 555 01{i:02}" for i in range(12)),
    *(f"{cue} {number}" for number in LOCAL_NUMBERS for cue in ("ring", "Pager:")),
    "pager px-77412",
    "Élan, px-77412!",
    *(f"the a{i}@example.com" for i in range(4)),
    "the cat saw the dog on the hill by the sea and the ship in the bay",
    "the X-2000B",
]


def get_detected_identifiers(rows):
    return {
        text
        for row in rows
        for kind, text in extract_span_texts(row)
        if kind == "identifier"
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    parts = "a _ é @ b.c . . - + +1 ( ) 0 7 255 256 0001. 10.0. 4111 4111111111111111 2025550100".split() + [
        " "
    ]
    rows = find_personal_data(
        create_texts_df(spark, ["".join(rng.choices(parts, k=50)) for _ in range(600)])
    ).collect()
    assert {kind for row in rows for kind, _ in extract_span_texts(row)} >= {
        "email",
        "ip",
        "card",
        "phone",
    }
    for row in rows:
        assert [
            f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind != "identifier"
        ] == find_reference_spans(row.text, SEED_RULES)


@pytest.mark.usefixtures("without_broadcasts")
def test_bootstrapping_discovers_patterns_and_identifiers_iteratively(spark):
    rows = find_personal_data(create_texts_df(spark, CHAINED_TEXTS)).collect()
    assert get_detected_identifiers(rows) == {*LOCAL_NUMBERS, "px-77412"}
    assert [extract_span_texts(row) for row in rows if row.text.startswith("Élan")] == [
        [("identifier", "px-77412")]
    ]


def test_first_iteration_uses_only_seeds_and_duplicates_do_not_raise_confidence(spark):
    docs = create_texts_df(spark, CHAINED_TEXTS + ["the a0@example.com"] * 200)
    assert learn_patterns(docs, BootstrapConfig(iterations=1)).collect() == [
        ("before", "ring", 12, pytest.approx(12 / 17))
    ]


def test_duplicate_documents_do_not_change_spans(spark):
    texts = [*CHAINED_TEXTS, "ring the bell"]
    baseline_rows, duplicated_rows = (
        find_personal_data(create_texts_df(spark, texts * repeats)).collect()
        for repeats in (1, 14)
    )
    assert get_detected_identifiers(duplicated_rows) == {*LOCAL_NUMBERS, "px-77412"}
    assert {(row.text, *row.spans) for row in duplicated_rows} == {
        (row.text, *row.spans) for row in baseline_rows
    }


def test_negative_matches_are_deduplicated_and_exclude_cues_next_to_identifiers(spark):
    shared_passage_texts = [
        f"{word} said: ring the bell, {word}" for word in PROSE.split()
    ]
    padded_text = f"Ring +1 202 555 0100,{' ' * 200}at noon"
    docs = create_texts_df(
        spark, [*CHAINED_TEXTS, *shared_passage_texts, padded_text, "a ring of gold"]
    )
    assert learn_patterns(docs, BootstrapConfig(iterations=1)).collect() == [
        ("before", "ring", 12, pytest.approx(12 / 19))
    ]


def test_discovers_held_out_formats_and_ignores_non_pii_codes(spark):
    rng = random.Random(4)
    cues = ("write to", "dial", "Contact:")
    texts = []
    held_out = set()
    for i in range(600):
        if i % 5:
            identifier = rng.choice([f"person{i}@example.com", f"+1 202 555 {i:04}"])
        else:
            identifier = rng.choice(
                [f"(202) 555-{i:04}", f"p{i} [at] example [dot] com", f"@name_{i}"]
            )
            held_out.add(identifier)
        prefix, middle, suffix = (
            " ".join(rng.choices(PROSE.split(), k=12)) for _ in range(3)
        )
        texts.append(
            f"{prefix} {rng.choice(cues)} {identifier} {middle} part XK-{i:04} {suffix}"
        )
    assert (
        get_detected_identifiers(
            find_personal_data(
                create_texts_df(spark, texts), BootstrapConfig(iterations=2)
            ).collect()
        )
        == held_out
    )


def test_scans_long_runs_and_dense_matches_without_truncation(spark):
    clean_texts = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "1 " * 100_000,
        "a-" * 100_000 + "@",
        "+1" + "(" * 100_000,
    ]
    docs = create_texts_df(
        spark, [*clean_texts, "é a@b.example " * 3_000, "a@b" + ".c" * 50_000]
    )
    redacted = [row.text for row in sorted(redact_personal_data(docs).collect())]
    assert redacted == [
        *clean_texts,
        f"é {REDACTION_MARKER} " * 3_000,
        REDACTION_MARKER,
    ]


def test_report_spans_counts_and_digests_match_reference(
    spark, medium_data, stored_rows
):
    report_df = plans.scan_personal_data(spark, medium_data)
    assert_scalable_jvm_plan(report_df)
    for row, source_row in zip(sorted(report_df.collect()), stored_rows, strict=True):
        expected = ",".join(find_reference_spans(source_row["text"], SEED_RULES))
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            expected.count(kind) for kind, _, _ in SEED_RULES
        ]


@pytest.mark.usefixtures("without_broadcasts")
def test_report_does_not_shuffle_text_when_broadcasts_are_disabled(spark, small_data):
    assert_text_not_shuffled(plans.scan_personal_data(spark, small_data))


def test_edge_case_rows_have_no_personal_data(odd_documents, no_documents):
    assert not any(
        row.spans
        for row in assert_rows_preserved(find_personal_data(odd_documents), ["spans"])
    )
    assert find_personal_data(no_documents).collect() == []
