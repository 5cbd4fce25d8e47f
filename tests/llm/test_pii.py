"""Test PII detection against Python regular expressions. All personal data is synthetic."""

import hashlib
import random
import re

import pytest

from crestline.llm import queries
from crestline.llm.pii import find_pii, redact_pii
from crestline.sources.tables import read_table
from tests.llm.corpora import table, with_clashing_columns
from tests.support import get_physical_plan


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


CORE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_core_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in CORE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    result = find_pii(table(spark, enumerate(texts)))
    return [row.spans for row in sorted(result.collect())]


def test_random_fragments_match_reference_regexes(spark):
    fragments = [
        *(
            "a@b.c",
            "_d@e.f",
            "1.2.3.4",
            "256",
            "007",
            "99999999999",
            "4111 1111 1111 1111",
        ),
        *("+44 (20) 7946-0958", "order ", "😀", "٣", *"@.-+ 1x\n"),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in CORE_PII_RULES
        ] == expected_core_spans(text)


def test_validates_non_core_pii_by_checksum_and_context(spark):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 EUR": ["iban"],
        "GB82WEST12345698765432": ["iban"],
        "GB83WEST12345698765432": [],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 000-45-6789": [],
        "part 123-45-6789": [],
        "call (202) 555-0143": ["local_phone"],
        "202-555-0143": [],
    }
    detected_kinds = [
        [span.kind for span in spans] for spans in collect_spans(spark, expected)
    ]
    assert dict(zip(expected, detected_kinds)) == expected


def test_context_adjusts_confidence_score(spark):
    spans_per_doc = collect_spans(
        spark, ["version 10.0.0.1", "10.0.0.1", "Client 10.0.0.1"]
    )
    assert [spans[0].score for spans in spans_per_doc] == pytest.approx([0.5, 0.7, 1.0])


def test_very_long_texts(spark):
    long_texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
    ]
    spans_per_doc = collect_spans(spark, [*long_texts, "é a@b.cd " * 20_000])
    assert [len(spans) for spans in spans_per_doc] == [0, 0, 0, 1, 20_000]
    assert spans_per_doc[-1][-1].end == 9 * 20_000 - 1


def test_redacts_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 1.2.3.4@x.org, +1 202 555 0143."),
        *[(3, "a@b.c")] * 2,
    ]
    redacted = redact_pii(with_clashing_columns(table(spark, rows)))
    expected = [None, "", "😀 [EMAIL], [PHONE].", "[EMAIL]", "[EMAIL]"]
    assert [row.text for row in redacted.collect()] == expected
    assert find_pii(table(spark, [])).collect() == []


def test_query_matches_reference_without_udfs_or_shuffles(spark, small_tables):
    result = queries.personal_data(spark, small_tables)
    texts = dict(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    for row in result.collect():
        spans = expected_core_spans(texts.pop(row.doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in CORE_PII_RULES
        ]
    assert not texts
