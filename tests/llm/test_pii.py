# All addresses, numbers, passwords and keys in this file are synthetic test data.

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.llm.pii import build_anchor_automaton, find_pii, mask_pii, find_pii_spans
from spinney.llm.queries import personal_data_report
from tests.helpers import collect_records, records
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    text,
)

ANCHOR_AUTOMATON = build_anchor_automaton()


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    undoubled = extract_digits(value)[::-2]
    doubled = extract_digits(value)[-2::-2]
    return (
        16 <= len(extract_digits(value)) <= 19
        and (sum(undoubled) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_spans_by_regex(content):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, content)
        if is_valid(match[0])
    ]


def find_spans_by_anchors(content):
    return find_pii_spans(content.encode().lower().decode(), ANCHOR_AUTOMATON)


TEXT_FRAGMENTS = [
    *"aZ_%@@..-- +()\n01é😀٣İ",
    "a@b.c",
    "255",
    "256",
    "0001",
    "1.2.3",
    "+1",
    "4111",
    "1111",
    "4111111111111111",
]


@settings(deadline=None, max_examples=3_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_parsers_match_regex_reference(content):
    assert [
        span for span in find_spans_by_anchors(content) if span[0] in PATTERNS
    ] == find_spans_by_regex(content)


@pytest.mark.parametrize(
    ("content", "kind", "values"),
    [
        (
            "4111111111111111 5500000000000004",
            "other_card",
            ["4111111111111111", "5500000000000004"],
        ),
        ("paid with 378282246310005.", "other_card", ["378282246310005"]),
        ("Tel.: (030) 555-0100, thanks", "local_phone", ["(030) 555-0100"]),
        ("from 2001:DB8::8a2e:7334.", "ipv6", ["2001:DB8::8a2e:7334"]),
        (
            "to GB82 WEST 1234 5698 7654 32 today",
            "iban",
            ["GB82 WEST 1234 5698 7654 32"],
        ),
        ("(DE89370400440532013000)", "iban", ["DE89370400440532013000"]),
        (
            "Account no. 12-345-678. SSN 000-12-3456",
            "account",
            ["12-345-678", "000-12-3456"],
        ),
        ("ftp://ann:made-up@host/file", "login", ["ann:made-up"]),
        (
            'API_KEY = "madeUpValue"; password: madeup123',
            "secret",
            ["madeUpValue", "madeup123"],
        ),
    ],
)
def test_detects_additional_pii_types(content, kind, values):
    assert [
        (actual_kind, content[start:end])
        for actual_kind, start, end in find_spans_by_anchors(content)
    ] == [(kind, v) for v in values]


@pytest.mark.parametrize(
    "content",
    [
        "Version 2.0. See https://example.com/a:b at 12:30:45, or std::vector.",
        "The token: whatever comes next. Her account of 1999 and the hotel 12345678.",
        "GB83 WEST 1234 5698 7654 32, 4111111111111112, 300.1.1.1, me@home",
    ],
)
def test_no_false_positives_on_text_without_pii(content):
    assert find_spans_by_anchors(content) == []


@pytest.mark.parametrize(
    "unit", ["1", "1 ", "1.", "a@", "@", ":", "+1 ", "token=", "://", "ab12 ", "tel"]
)
def test_long_anchor_runs_are_not_rescanned(unit):
    assert find_spans_by_anchors(f"{unit * 50_000}\nann@example.com")[0][0] == "email"


def test_preserves_rows_and_columns_for_edge_cases(spark):
    long_text = text(300_000, 1)
    masked_by_text = {
        f"{long_text} ann@example.com": f"{long_text} [EMAIL]",
        "😀 +1 10.20.30.40 and 1.2.3.4": "😀 [PHONE] and [IP]",
    }
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *masked_by_text]),
        *[(None, "😀 +1 10.20.30.40 and 1.2.3.4")] * 2,
    ]
    actual = find_pii(documents(spark, rows)).collect()
    expected = (
        (doc_id, find_spans_by_regex(content or "")) for doc_id, content in rows
    )
    assert sorted_tuples(
        (row.doc_id, list(map(tuple, row.spans))) for row in actual
    ) == sorted_tuples(expected)
    expected_masked = (
        (doc_id, masked_by_text.get(content, content), *CLASHING_COLUMNS)
        for doc_id, content in rows
    )
    assert sorted_tuples(mask_pii(documents(spark, rows)).collect()) == sorted_tuples(
        expected_masked
    )


def test_handles_empty_input(spark):
    assert find_pii(documents(spark, [])).collect() == []


def test_report_matches_regex_reference(spark, small_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_records(personal_data_report(spark, small_dir))
    }
    for doc in records(small_dir, "documents"):
        row, spans = rows_by_id.pop(doc["doc_id"]), find_spans_by_regex(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row["spans"].startswith(serialized)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )
    assert not rows_by_id
