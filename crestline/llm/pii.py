"""PII detection and redaction using only Spark built-in functions, with no shuffle.

A regex finds candidate spans, a validator checks them, and context keywords adjust their score.
All patterns run in linear time, so pathological input such as a megabyte of digits is safe.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.llm.documents import valid_utf8_text
from crestline.llm.expressions import let, prefix_scan

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_CUE_BONUS, _DOUBT_PENALTY = 0.35, 0.2

# Keywords that usually precede a non-personal identifier.
_NEGATIVE_CUES = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
)

# Country codes by IBAN (international bank account number) length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}


@dataclass(frozen=True)
class PiiDetector:
    """A detection rule for one kind of PII.

    Leftmost, non-overlapping matches of ``pattern`` that pass the ``confirm`` validator get the
    base ``score``, boosted if any of the ``cues`` appears nearby. ``needs`` is a substring present
    in every match, used as a prefilter so that most documents skip the regex.
    """

    kind: str
    pattern: str
    score: float
    cues: Sequence[str]
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)
    needs: str = ""


def _extract_digits(match: Column) -> Column:
    return F.regexp_extract_all(match, F.lit("[0-9]"), 0).cast("array<int>")


def _is_card(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(index_from_right % 2 == 1, doubled).otherwise(digit)

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.reverse(digits), luhn_value), F.lit(0), lambda acc, x: acc + x
        )
        return F.size(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), is_valid)


def _is_iban(match: Column) -> Column:
    """Check the IBAN is 1 mod 97, with its first four characters moved last and A-Z as 10-35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(match, F.lit(5)), F.left(match, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[^ ]"), 0), F.lit(0), update_remainder
        )
        == 1
    )


def _is_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return F.size(_extract_digits(match)).between(10, 15)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _iban_pattern() -> str:
    patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(patterns)})(?![A-Za-z0-9])"


_PHONE_CUES = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "teléfono",
)

DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "write", "courriel", "correo"),
        needs="@",
    ),
    PiiDetector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host", "client", "login"),
        _is_ipv4,
        needs=".",
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        _is_card,
    ),
    PiiDetector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.75, _PHONE_CUES, _is_phone, needs="+"
    ),
    PiiDetector(
        "iban",
        _iban_pattern(),
        0.9,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        _is_iban,
    ),
    # These two have no checksum, so they need a context keyword to reach the default minimum score.
    PiiDetector(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        _is_issued_ssn,
        needs="-",
    ),
    PiiDetector(
        "local_phone",
        r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        0.35,
        _PHONE_CUES,
        needs="-",
    ),
)


def find_pii(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start, then
    by detector order; spans of different kinds may overlap. With the defaults, negative context
    never filters out a validated email address, IP address, card number, international phone
    number or IBAN.

    Null and empty texts have no spans, and long texts are scanned in full. Results depend only on
    the row's text, so duplicate rows get the same spans. An existing ``spans`` column is replaced.
    """

    def collect_spans(text: Column) -> Column:
        detections = (
            _detect_spans(text, detector, rank)
            for rank, detector in enumerate(detectors)
        )
        spans = F.transform(
            F.sort_array(F.concat(*detections)), lambda entry: entry["span"]
        )
        return F.filter(spans, lambda span: span["score"] >= min_score)

    return docs.withColumn(
        "spans", let(valid_utf8_text(), collect_spans).cast(SPANS_TYPE)
    )


def redact_pii(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = 0.5,
) -> DataFrame:
    """Run ``find_pii`` and replace each match in ``text`` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and labeled with the first span's kind. Offsets in ``spans`` still
    refer to the original text. Texts without spans, including nulls, are unchanged.
    """
    spans = F.col("spans")
    text = F.when(F.size(spans) > 0, _redact_spans(valid_utf8_text(), spans)).otherwise(
        F.col("text")
    )
    return find_pii(docs, detectors, min_score).withColumn("text", text)


def _detect_spans(text: Column, detector: PiiDetector, rank: int) -> Column:
    """Return one detector's validated spans, each wrapped in a struct with leading sort keys."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_entry(match: Column, index: Column) -> Column:
            start = ends[index] - F.length(match)
            span = F.struct(
                F.lit(detector.kind).alias("kind"),
                start.alias("start"),
                ends[index].alias("end"),
                _score_match(detector, gaps[index], gaps[index + 1]).alias("score"),
            )
            sortable = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), span.alias("span")
            )
            return F.when(detector.confirm(match), sortable)

        return F.array_compact(F.transform(matches, build_entry))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.split(text, detector.pattern)
        return F.when(
            F.size(matches) > 0,
            let(gaps, lambda bound_gaps: locate_matches(matches, bound_gaps)),
        )

    detections = let(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), matches_to_spans
    )
    return F.coalesce(F.when(text.contains(detector.needs), detections), F.array())


def _score_match(
    detector: PiiDetector, gap_before: Column, gap_after: Column
) -> Column:
    def has_keyword(context: Column, keywords: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b").cast("int")

    left_context = F.right(gap_before, F.lit(_CHARS_BEFORE))
    full_context = F.concat_ws(
        " ", left_context, F.left(gap_after, F.lit(_CHARS_AFTER))
    )
    bonus = _CUE_BONUS * has_keyword(full_context, detector.cues)
    penalty = _DOUBT_PENALTY * has_keyword(left_context, _NEGATIVE_CUES)
    return F.round(F.least(detector.score + bonus - penalty, F.lit(1.0)), 2)


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            start = span["start"]
            label = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                start >= prev_end, F.concat(substring(prev_end, start), label)
            )

        suffix = substring(F.array_max(max_ends), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    # Slicing a string by code point rescans it from the start; an array allows random access.
    max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.split(text, ""), lambda chars: let(max_ends, lambda ends: redact(chars, ends))
    )
