"""PII detection and redaction without a shuffle.

Regular expressions find candidate spans, validators check them, and context words raise or lower
their scores. Emails, IPv4 addresses, cards and international phone numbers are the base types, whose
validated spans are always kept. More ambiguous patterns must reach the minimum score. Every pattern
runs in linear time, even on long runs of its leading characters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import checksums
from tillflow.llm.tasks import sliced_udf, sanitize_text

MIN_SCORE = 0.5

# Context words that raise each PII type's score. Key order breaks ties between same-start spans.
_SUPPORTING_WORDS = {
    "email": {"email", "mail", "mailto", "contact", "correo", "courriel"},
    "ip": {"ip", "ipv4", "ipv6", "address", "host", "server", "client"},
    "card": {
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "tarjeta",
        "carte",
        "karte",
    },
    "phone": {
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "teléfono",
        "téléphone",
        "telefon",
    },
    "iban": {"iban", "account", "bank", "transfer", "cuenta", "compte", "konto"},
    "ssn": {"ssn", "social", "taxpayer"},
    "secret": {"token", "key", "secret", "password", "bearer", "apikey"},
}
# Context words that lower the score because they suggest a non-personal identifier.
_OPPOSING_WORDS = {
    "version",
    "isbn",
    "serial",
    "sku",
    "invoice",
    "tracking",
    "checksum",
    "commit",
}
_SUPPORT, _OPPOSITION = 0.35, 0.3
_CONTEXT_CHARACTERS = 48

_KIND_ORDER = {kind: rank for rank, kind in enumerate(_SUPPORTING_WORDS)}
_WORD = regex.compile(r"\p{L}+")
# Prefilter by line: spans never cross a newline and always contain a digit or an at sign.
_PII_PREFILTER_PATTERN = "[0-9@]"
_CANDIDATE_LINE = regex.compile(r"(?m)^[^\n0-9@]*+[0-9@].*")


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


_SPANS_TYPE = pa.list_(
    pa.struct(
        zip(
            Span._fields,
            [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()],
        )
    )
)


@dataclass(frozen=True)
class _Detector:
    kind: str
    pattern: regex.Pattern
    confirms: Callable[[str], bool]
    score: float
    base: bool = False

    def spans(self, text: str, line_start: int, line_end: int) -> Iterator[Span]:
        """Yield scored spans for the line's leftmost non-overlapping matches that pass validation."""
        for match in self.pattern.finditer(text, line_start, line_end):
            if self.confirms(match[0]):
                start, end = match.span()
                before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + _CONTEXT_CHARACTERS]
                context_words = set(_WORD.findall(f"{before} {after}".lower()))
                score = (
                    self.score
                    + _SUPPORT * bool(context_words & _SUPPORTING_WORDS[self.kind])
                    - _OPPOSITION * bool(context_words & _OPPOSING_WORDS)
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(max(score, 0.0), 1.0), 2),
                    self.base,
                )


_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IPV4 = regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGIT_RUN = regex.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_INTERNATIONAL_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6 = regex.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
_CARD_AMONG_DIGITS = regex.compile(
    r"\b[2-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[0-9]{9,15})\b"
)
_NATIONAL_PHONE = regex.compile(
    r"(?<![\w+])\(?[0-9]{3,5}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}\b"
)
_IBAN = regex.compile(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?\b"
)
_SSN = regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")
_SECRET_KEY = regex.compile(r"(?<![\w-])[A-Za-z0-9_-]{20,}+")

_DETECTORS = (
    _Detector("email", _EMAIL, bool, 0.9, base=True),
    _Detector("ip", _IPV4, checksums.is_ipv4, 0.6, base=True),
    _Detector("card", _DIGIT_RUN, checksums.is_card, 0.7, base=True),
    _Detector("phone", _INTERNATIONAL_PHONE, checksums.is_phone, 0.65, base=True),
    _Detector("iban", _IBAN, checksums.is_iban, 0.85),
    _Detector("ip", _IPV6, checksums.is_ipv6, 0.6),
    _Detector(
        "card", _CARD_AMONG_DIGITS, partial(checksums.is_card, min_digits=13), 0.4
    ),
    _Detector("ssn", _SSN, checksums.is_ssn, 0.4),
    _Detector("phone", _NATIONAL_PHONE, checksums.is_phone, 0.3),
    _Detector("secret", _SECRET_KEY, checksums.looks_random, 0.3),
)


def find_pii(
    docs: DataFrame, text_column: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace a ``spans`` column with every ``Span`` in the text, sorted by start and kind.

    Rows are scanned independently, and null or empty texts have no spans. Spans of different kinds
    may overlap, but a non-base span that is fully covered by other spans is dropped.
    """

    def pii_spans(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for row, text in _find_candidate_texts(texts):
            spans[row] = find_spans(text, min_score)
        return pa.array(spans, _SPANS_TYPE)

    spans_udf = sliced_udf(docs.sparkSession, pii_spans, _SPANS_TYPE)
    return docs.withColumn("spans", spans_udf(sanitize_text(text_column)))


def redact_pii(
    docs: DataFrame, text_column: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    Texts without PII (including null and empty texts) and all other columns are unchanged.
    """

    def pii_redacted(texts: pa.Array) -> pa.Array:
        redacted: list[str | None] = [None] * len(texts)
        for row, text in _find_candidate_texts(texts):
            if spans := find_spans(text, min_score):
                redacted[row] = _redact_spans(text, spans)
        return pa.array(redacted, pa.string())

    redact_udf = sliced_udf(docs.sparkSession, pii_redacted, pa.string())
    return docs.withColumn(
        text_column, F.coalesce(redact_udf(sanitize_text(text_column)), text_column)
    )


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a single text."""
    spans = []
    covered = bytearray(len(text))
    for line in _CANDIDATE_LINE.finditer(text):
        for detector in _DETECTORS:
            for span in detector.spans(text, *line.span()):
                if span.base or (
                    span.score >= min_score and 0 in covered[span.start : span.end]
                ):
                    covered[span.start : span.end] = b"\1" * (span.end - span.start)
                    spans.append(span)
    return sorted(
        spans, key=lambda span: (span.start, _KIND_ORDER[span.kind], span.end)
    )


def _find_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    rows = np.flatnonzero(pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN))
    return zip(rows.tolist(), texts.take(rows).to_pylist())


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
