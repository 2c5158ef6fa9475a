"""Tests comparing PII detection with reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.jobs import personal_data_spans
from holdfast.llm.personal_data import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    MIN_SCORE,
    RECOGNIZERS,
    Recognizer,
    find_personal_data,
    find_spans,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            int(c)
            for n, digit in enumerate(digits[::-1])
            for c in str(int(digit) * (1 + n % 2))
        )
        % 10
        == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate, digits: 8 <= len(digits) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a_@.-+ (0é\U0001f600٣",
    "@b.c",
    ".1",
    ".256",
    "007",
    "4111111111111111",
    "+49 30",
    "1234",
]
TEXT_FRAGMENTS += [" version order "]


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group(), re.sub("[^0-9]", "", match.group()))
    ]


def find_spans_in_text(text: str, recognizers=RECOGNIZERS, min_score=MIN_SCORE) -> list:
    return find_spans(pa.array([text]), recognizers, min_score)[0]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None)
def test_high_confidence_recognizers_match_reference_in_any_context(text):
    assert [
        span[:3] for span in find_spans_in_text(text, HIGH_CONFIDENCE_RECOGNIZERS)
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "context", "valid", "invalid", "stands_alone"),
    [
        (
            "iban",
            "Konto",
            "DE89 3704 0044 0532 0130 00",
            "DE89 3704 0044 0532 0130 01",
            True,
        ),
        ("iban", "bank", "GB82WEST12345698765432", "GB82WEST12345698765423", True),
        ("ipv6", "host", "2001:db8::8a2e:370:7334", "2001:db8::8a2e::7334", True),
        ("short_card", "Amex", "3782 822463 10005", "3782 822463 10006", False),
        ("device", "IMEI", "490154203237518", "490154203237519", False),
        ("social_security", "SSN", "123-45-6789", "666-45-6789", False),
        ("health_number", "NHS", "943 476 5919", "943 476 5918", False),
        ("bank_routing", "routing", "123456780", "123456781", False),
        ("local_phone", "Teléfono", "(030) 555-0142", "(030) 55", False),
    ],
)
def test_recognizers_apply_validators_and_context_requirements(
    kind, context, valid, invalid, stands_alone
):
    text = f"My {context} is {valid}, thanks."
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans_in_text(text)
    ] == [(kind, valid)]
    assert find_spans_in_text(text.replace(valid, invalid)) == []
    assert (
        bool(find_spans_in_text(f"{context}{' and so on' * 6} {valid}."))
        == stands_alone
    )


def test_context_raises_and_lowers_the_score():
    scores = [
        find_spans_in_text(f"{word} 10.1.2.3")[0].score
        for word in ("server", "at", "version", "conversion")
    ]
    assert scores == [1.0, 0.75, 0.5, 0.75]
    assert find_spans_in_text("invoice GB82WEST12345698765432") == []
    assert find_spans_in_text("version 10.1.2.3", min_score=0.6) == []


def test_finds_iban_followed_by_uppercase_text_or_another_iban():
    text = "BE68 5390 0754 7034 BE68 5390 0754 7034 EUR"
    assert [span[:3] for span in find_spans_in_text(text)] == [
        ("iban", 0, 19),
        ("iban", 20, 39),
    ]


@pytest.mark.parametrize("unit", ["x", "7", "1 ", "1.", "a.", "+1(", "a:", "AB12"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    spans = find_spans_in_text(unit * 200_000 + " @ ; me@example.org 1.2.3.4 AB12 ::")
    assert sum(span.kind == "email" for span in spans) == 1
    assert time.process_time() - start_time < 10


def test_masks_builtin_and_custom_recognizer_matches(spark):
    badge_recognizer = Recognizer("badge", r"B-[0-9]{4}", 0.2, supporting="badge")
    rows = [
        (1, "\U0001f600 Mail a@b.example or call +1 (555) 010-0199."),
        (2, "badge B-1234; 1.2.3.4@host.example"),
    ]
    actual = (
        find_personal_data(
            documents(spark, rows), (*RECOGNIZERS, badge_recognizer), mask=True
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "\U0001f600 Mail [EMAIL] or call [PHONE].",
        "badge [BADGE]; [EMAIL]",
    ]
    assert tuple(actual[0].spans[0]) == ("email", 7, 18, 1.0)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, "0" * 5000 + "1.2.3.4"), (1, "9" * 5000 + ".2.3.4")]
    actual = find_personal_data(documents(spark, rows)).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [tuple(span)[:3] for row in actual for span in row.spans] == [
        ("ip", 0, 5007)
    ]
    assert find_personal_data(documents(spark, []), mask=True).collect() == []


def test_personal_data_job_matches_reference_on_sample(spark, small):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, small).collect()
    }
    for doc_id, text in read_sample_rows(small):
        spans, row = find_reference_spans(text), rows_by_id[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_RECOGNIZERS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
    assert sum(bool(row.spans) for row in rows_by_id.values()) > 10
