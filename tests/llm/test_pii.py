"""PII detection tests. All addresses, numbers and keys are synthetic or published examples."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import get_query_plan, collect_rows
from tillflow.llm.pii import find_pii, find_spans, redact_pii
from tillflow.llm.queries import personal_data
from tillflow.llm.tables import read_table

CARD_NUMBER = "4111 1111 1111 1111"
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- ()\n😀٣01",
    "256",
    "007",
    "1.2",
    "3.4.",
    "b.c",
    "a@b.c",
    "0000000",
    "+1 5",
    CARD_NUMBER,
]


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [span[:3] for span in find_spans(text) if span.base] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay GB83 WEST 1234 5698 7654 32 now", []),
        (f"my card {CARD_NUMBER} 12 27", [("card", CARD_NUMBER)]),
        (f"my list {CARD_NUMBER} 12 27", []),
        ("my card 4111 1111 1111 1112 12 27", []),
        ("call (202) 555-0143", [("phone", "(202) 555-0143")]),
        ("part (202) 555-0143", []),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("call about invoice 2025550143", []),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("SSN: 000-45-6789", []),
        ("from 2001:db8::8a2e:370 at 10:15:30", [("ip", "2001:db8::8a2e:370")]),
        ('token = "0123456789abcdef0123"', [("secret", "0123456789abcdef0123")]),
        ("commit 0123456789abcdef0123", []),
    ],
)
def test_additional_spans_require_valid_checksum_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans(text)
    ] == expected


def test_context_adjusts_scores_without_dropping_base_spans():
    texts = ["version 192.0.2.1", "see 192.0.2.1", "192.0.2.1 is the SERVER"]

    assert [span.score for text in texts for span in find_spans(text)] == [
        0.3,
        0.6,
        0.95,
    ]


@pytest.mark.parametrize(
    "piece", ["a", "1", "0.", "1 ", "a@", "+1 ", "a.", ":", "AB12 ", "("]
)
def test_find_spans_runs_in_linear_time_on_repetitive_input(piece):
    start_time = time.process_time()

    spans = find_spans(f"+1{piece * 200_000}; ann@example.org")

    assert spans[-1].kind == "email"
    assert time.process_time() - start_time < 10


def test_preserves_edge_case_texts_and_redacts_overlapping_spans_once(spark):
    texts = [*EDGE_CASE_TEXTS, f"😀 ann@192.0.2.1, {CARD_NUMBER}."]
    docs = with_conflicting_columns(make_documents_df(spark, texts), "spans")

    *edge_case_spans, spans = collect_by_doc_id(find_pii(docs), "spans")

    assert edge_case_spans == [[]] * len(EDGE_CASE_TEXTS)
    assert [(span["kind"], span["start"]) for span in spans] == [
        ("email", 2),
        ("ip", 6),
        ("card", 17),
    ]
    assert collect_by_doc_id(redact_pii(docs), "text") == [
        *EDGE_CASE_TEXTS,
        "😀 [EMAIL], [CARD].",
    ]
    assert find_pii(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_patterns_on_sample_corpus(spark, corpus):
    texts = dict(collect_rows(read_table(spark, corpus, "documents"), "doc_id", "text"))
    report_df = personal_data(spark, corpus)

    rows = collect_rows(report_df)

    assert (
        len(rows) == len(texts)
        and get_query_plan(report_df, "simple").count("pii_spans") == 1
    )
    for doc_id, *counts, digest, reported_spans in rows:
        spans = reference_spans(texts[doc_id])
        base_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span for span in reported_spans.split(",") if span in base_spans
        ] == base_spans
