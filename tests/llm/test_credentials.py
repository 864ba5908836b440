"""Tests for secret detection and redaction. All keys, passwords, accounts and hosts are synthetic."""

import hashlib
import random

from signalsift.llm import plans
from signalsift.llm.credentials import (
    SUPPORTING_KINDS,
    REDACTION_MARKER,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    assert_rows_preserved,
    assert_scalable_jvm_plan,
    find_reference_spans,
    extract_span_texts,
    create_texts_df,
)

STRONG_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 32),
]
ACCESS = "AKIA" + "TEST" * 4
KEY = "madeUp0Key/" * 3

LINKING_CASES = {
    f"{KEY} alone": [],
    "user=bob and host=db.example.com": [],
    "pwd=abc": [],
    f"see https://example.com/{KEY}": [],
    f"client_id={KEY}": [],
    f"{ACCESS} {KEY}": [("access", ACCESS), ("key", KEY)],
    f"{KEY}{' ' * 300}{ACCESS}": [("key", KEY), ("access", ACCESS)],
    f"{KEY}{' ' * 301}{ACCESS}": [("access", ACCESS)],
    f"{ACCESS}\n\n{KEY}": [("access", ACCESS)],
    "user=bob\n[other]\npwd=abc": [],
    "user=bob\r\n---\r\npwd=abc": [],
    "é😀 user=bob\npwd: 'abc'": [("account", "user=bob"), ("password", "pwd: 'abc")],
    "db://bob:pw@db.example.com:5432/x": [
        ("account", "bob"),
        ("password", "pw"),
        ("endpoint", "db.example.com:5432"),
    ],
    "server=a.example token=12345678\n\nuser=bob": [
        ("endpoint", "server=a.example"),
        ("assign", "token=12345678"),
    ],
}


def get_strong_spans(row):
    return [
        f"{span.kind}:{span.start}:{span.end}"
        for span in row.spans
        if span.rank < len(STRONG_RULES)
    ]


def test_strong_spans_match_reference_regexes_and_are_redacted(spark):
    rng = random.Random(1)
    fragments = [
        *"token PassWord api_key apikey ſecret AKIA ABCDEF12 0123456789abcdef x- user".split(),
        *"=:'\"é😀 \n",
    ]
    docs = create_texts_df(
        spark, ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    )
    rows = find_secrets(docs).collect()
    assert {span.kind for row in rows for span in row.spans} >= {
        "assign",
        "access",
        "hex",
        "key",
        "account",
    }
    for row, redacted in zip(rows, redact_secrets(docs).collect(), strict=True):
        assert extract_span_texts(row) or redacted.text == row.text
        assert get_strong_spans(row) == find_reference_spans(row.text, STRONG_RULES)
        redacted_offsets = {
            offset for span in row.spans for offset in range(span.start, span.end)
        }
        assert redacted.text.replace(REDACTION_MARKER, "") == "".join(
            c for offset, c in enumerate(row.text) if offset not in redacted_offsets
        )


def test_weak_spans_require_nearby_supporting_span_in_same_scope(spark):
    rows = find_secrets(create_texts_df(spark, LINKING_CASES)).collect()
    assert {row.text: extract_span_texts(row) for row in rows} == LINKING_CASES


def test_linking_matches_brute_force_pairwise_comparison(spark):
    rng = random.Random(9)
    max_distance = 25
    texts = []
    expected = []
    text_by_kind = {
        "account": "user=bob",
        "password": "pwd=abc",
        "endpoint": "host=db.test",
        "access": ACCESS,
        "key": KEY,
    }
    for _ in range(300):
        text, spans = "", []
        for kind in rng.choices(list(text_by_kind), k=rng.randrange(8)):
            spans.append(
                (
                    kind,
                    len(text),
                    len(text) + len(text_by_kind[kind]),
                    text.count("\n\n"),
                )
            )
            text += text_by_kind[kind] + rng.choice(
                [" ", "\n", "\n\n", " " * max_distance, " " * (max_distance + 1)]
            )
        for weak_kind, supporting_kinds in SUPPORTING_KINDS.items():
            supporting_spans = [
                span[1:] for span in spans if span[0] in supporting_kinds
            ]
            spans = [
                (kind, start, end, scope)
                for kind, start, end, scope in spans
                if kind != weak_kind
                or any(
                    other_scope == scope
                    and max(start - other_end, other_start - end) <= max_distance
                    for other_start, other_end, other_scope in supporting_spans
                )
            ]
        texts.append(text)
        expected.append([span[:3] for span in spans])
    rows = find_secrets(create_texts_df(spark, texts), reach=max_distance).collect()
    assert [
        [(span.kind, span.start, span.end) for span in row.spans] for row in rows
    ] == expected


def test_links_secret_to_nearest_identifier_and_endpoint(spark):
    text = "user=far, user=near pwd=abc host=db.example.com, user=late"
    ((credential,),) = (
        find_secrets(create_texts_df(spark, [text])).select("credentials").first()
    )
    assert [text[span.start : span.end] for span in credential] == [
        "pwd=abc",
        "user=near",
        "host=db.example.com",
    ]


def test_fully_redacts_long_texts_with_many_matches(spark):
    docs = create_texts_df(
        spark,
        [
            "é user=bob pwd=abc " * 5_000,
            "a" * 500_000,
            "://" * 50_000,
            "\n" * 50_000 + "a:",
        ],
    )
    assert [row.text for row in redact_secrets(docs).collect()][:2] == [
        f"é {REDACTION_MARKER} {REDACTION_MARKER} " * 5_000,
        REDACTION_MARKER,
    ]


def test_report_counts_and_hashes_strong_spans(spark, medium_data, stored_rows):
    report = plans.scan_secrets(spark, medium_data)
    assert_scalable_jvm_plan(report)
    for row, source_row in zip(sorted(report.collect()), stored_rows, strict=True):
        expected = ",".join(find_reference_spans(source_row["text"], STRONG_RULES))
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            expected.count(kind) for kind, _, _ in STRONG_RULES
        ]


def test_edge_case_rows_have_no_secrets_and_are_preserved(odd_documents, no_documents):
    assert not any(
        row.spans or row.credentials
        for row in assert_rows_preserved(find_secrets(odd_documents), ["spans"])
    )
    assert_rows_preserved(redact_secrets(odd_documents))
    assert find_secrets(no_documents).collect() == []
