"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_values_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tideweir.llm.jobs import BASE_PII_KINDS, personal_data
from tideweir.llm.pii import (
    find_pii,
    find_pii_in_text,
    passes_luhn,
    passes_mod_97,
    redact_pii,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def is_card(text: str) -> bool:
    weighted_digits = "".join(
        str(digit * (1 + pos % 2))
        for pos, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(weighted_digits)) % 10 == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
]


def find_reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, m)
        for kind, pattern, is_valid in REFERENCE_RULES
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches], key=lambda span: span[1]
    )


def found(text: str) -> list[tuple]:
    return [
        (finding.kind, text[finding.start : finding.end], finding.score)
        for finding in find_pii_in_text(text)
    ]


def test_base_spans_match_regex_reference_on_random_text():
    rng = random.Random(1)
    fragments = [
        *"_@.1 -(",
        "a@b.c",
        "25",
        "256",
        "007.",
        "+4",
        "é😀",
        "4111 1111 1111 1111",
        " order ",
    ]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert [
            span[:3] for span in find_pii_in_text(text) if span.kind in BASE_PII_KINDS
        ] == find_reference_spans(text)


def test_checksums():
    assert (
        passes_luhn("4111-1111-1111-1111")
        and not passes_luhn("4111-1111-1111-1112")
        and not passes_luhn("18")
    )
    assert passes_mod_97("GB82 WEST 1234 5698 7654 32") and not passes_mod_97(
        "GB82 WEST 1234 5698 7654 33"
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "to GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        ),
        ("IBAN DE89370400440532013000", [("iban", "DE89370400440532013000", 1.0)]),
        ("IBAN DE89370400440532013001", []),
        ("my SSN is 219-09-9999", [("ssn", "219-09-9999", 0.6)]),
        ("row 219-09-9999", []),
        ("my SSN is 000-09-9999", []),
        ("call (212) 555-0142", [("local_phone", "(212) 555-0142", 0.6)]),
        (
            "at 2001:db8::8a2e:370:7334 since 10:30:15, see a::b",
            [("ipv6", "2001:db8::8a2e:370:7334", 0.6)],
        ),
        ("visa 4111111111111111", [("card", "4111111111111111", 1.0)]),
        ("invoice 4111111111111111", [("card", "4111111111111111", 0.5)]),
    ],
)
def test_matches_are_validated_and_scored_by_context(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize("run", ["a", "1", "1 ", "a.", "a@", "+1", "0.", ":"])
def test_repetitive_input_is_scanned_in_linear_time(run):
    assert found(run * 300_000 + "\nx@y.zz, 1.2.3.4")[-2:] == [
        ("email", "x@y.zz", 0.8),
        ("ip", "1.2.3.4", 0.7),
    ]


def test_find_pii_handles_edge_cases(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [None, "", "😀 a@b.cd", "😀 a@b.cd", "x " * 500_000 + "10.0.0.1"]
        )
    )
    result_df = find_pii(docs_df)
    email_spans = [("email", 2, 8, 0.8)]
    assert collect_values_by_id(result_df, "pii") == [
        [],
        [],
        email_spans,
        email_spans,
        [("ip", 1_000_000, 1_000_008, 0.7)],
    ]
    assert_conflicting_columns_preserved(result_df)
    assert find_pii(docs_df.limit(0)).count() == 0


def test_overlapping_spans_are_redacted_once(spark):
    docs_df = documents(spark, [None, "", "write to a@10.0.0.1 or +1 212 555 0142."])
    assert collect_values_by_id(redact_pii(docs_df), "text") == [
        None,
        "",
        "write to [EMAIL] or [PHONE].",
    ]


def test_job_matches_regex_reference(spark, data_root):
    rows_by_id = {
        row.doc_id: row for row in personal_data(spark, data_root / "sf0.01").collect()
    }
    for doc in read_sample_rows(data_root / "sf0.01", "documents"):
        spans, row = find_reference_spans(doc["text"] or ""), rows_by_id.pop(
            doc["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASE_PII_KINDS] == [
            sum(s[0] == kind for s in spans) for kind in BASE_PII_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_id
