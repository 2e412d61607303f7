"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcarbon.llm import pii, queries
from tests.llm.support import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import rows_of


def extract_digits(found):
    return [int(char) for char in found if char.isdigit()]


def is_card(found):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(found)[::-1])
    )
    return 13 <= len(extract_digits(found)) <= 19 and sum(luhn_terms) % 10 == 0


TEXT_FRAGMENTS = [
    *"a_@.- +(😀07",
    "x@y.z",
    "1.2",
    "255.",
    "256.",
    "4111",
    "1111 1111",
    "+49 30",
    " order ",
]
REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    base_spans = [
        span[:3] for span in pii.find_spans(text) if span.kind in REFERENCE_RULES
    ]
    assert base_spans == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("😀 a@b.c_d@e.f!", "😀 [EMAIL][EMAIL]!"),
        ("order 4111-1111-1111-1111", "order [CARD]"),
        ("4111 1111 1111 1112", None),
        ("4111 1111 1111 1111 1", None),
        ("version 1.2.3.0004 or 1.2.3.256", "version [IP] or 1.2.3.256"),
        ("phone +1 (202) 555-0147", "phone [PHONE]"),
        (
            "to GB82 WEST 1234 5698 7654 32 or DE89370400440532013000",
            "to [IBAN] or [IBAN]",
        ),
        ("to GB83 WEST 1234 5698 7654 32", None),
        ("routing 123456780, not 123456789", "routing [ROUTING_NUMBER], not 123456789"),
        ("just 123456780", None),
        ("mine is 123-45-6789, not 666-45-6789", "mine is [SSN], not 666-45-6789"),
        ("serial 123-45-6789", None),
        ("DNI 12345678Z, not 12345678A", "DNI [DNI], not 12345678A"),
        ("call (202) 555-0147", "call [LOCAL_PHONE]"),
        ("rooms 202 555 0147", None),
        ("at 2001:db8::8a2e:370 by 12:30:45", "at [IPV6] by 12:30:45"),
        ('token = "0123456789abcdef0123abcd"', 'token = "[SECRET]"'),
        ("commit 0123456789abcdef0123abcd", None),
    ],
)
def test_masking_depends_on_checksums_and_context(text, masked):
    assert pii.mask_spans(text, pii.find_spans(text)) == (masked or text)


def test_context_words_raise_or_lower_score():
    penalized, neutral, boosted = (
        pii.find_spans(f"{word} 4111111111111111")[0].score
        for word in ("order", "so", "visa")
    )
    assert pii.MIN_SCORE < penalized < neutral < boosted


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a.", "1.", "+1", "a@", "A1", "abcd:"]
)
def test_repetitive_input_avoids_catastrophic_backtracking(unit):
    assert pii.find_spans(unit * 100_000 + " @ 1 a@b.c")[0].kind == "email"


def test_sample_spans_match_reference_regexes(spark, medium_data, sample_sql):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, medium_data).collect()
    }
    for doc_id, text in sample_sql("SELECT doc_id, text FROM documents"):
        spans, row = reference_spans(text), rows_by_id.pop(doc_id)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans.startswith(",".join(serialized_spans))
    assert not rows_by_id


def test_detection_and_redaction_handle_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (9, "é a@b.c")])
    )
    results = pii.find_personal_data(docs).collect()
    assert [[span[:3] for span in row.spans] for row in results if row.spans] == [
        [("email", 2, 7)]
    ]
    assert len(results) == len(make_edge_case_rows()) + 1
    redacted_df = pii.redact_personal_data(docs)
    assert rows_of(redacted_df, "doc_id", "text") == Counter(
        [*make_edge_case_rows(), (9, "é [EMAIL]")]
    )
    assert_columns_pass_through(redacted_df, docs)
    assert pii.find_personal_data(docs.limit(0)).count() == 0
