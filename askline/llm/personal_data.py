"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again on its deobfuscated form. Matches found only in the
second pass are mapped back to source offsets and flagged as ``disguised``. Offsets are in code points,
and end offsets are exclusive. Each row is processed independently in linear time, so duplicate rows,
empty tables and other columns need no special handling.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from askline.llm.batches import map_texts
from askline.llm.deobfuscation import OBFUSCATION_TRIGGER_PATTERN, NormalisedText

PII_KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_REVERSE = regex.compile(r"[A-Za-z0-9._%+-]+", regex.REVERSE)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_BARE_NUMBER = re.compile(r"[0-9](?<![0-9+][0-9])[0-9]{7,14}(?![0-9])")
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def detect_pii_spans(text: Column | str) -> Column:
    """Return an array of ``Span`` structs for each text, ordered by kind as in ``PII_KINDS`` and then by position.

    Null or empty text has no spans. Spans of different kinds may overlap, and an obfuscated span
    may overlap a plain span that it extends.
    """
    result_type = (
        "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    )
    return map_texts(
        text,
        lambda texts: pa.array(_scan_texts(texts), pa.list_(_SPAN_TYPE)),
        result_type,
    )


def redact_pii(text: Column | str) -> Column:
    """Replace each PII span, merging overlaps, with its kind, such as ``<email>``. Null becomes an empty string."""
    return map_texts(
        text,
        lambda texts: pa.array(
            map(_mask_spans, texts.to_pylist(), _scan_texts(texts)), pa.string()
        ),
        "string",
    )


def find_plain_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    spans = list(_find_emails(text))
    spans += (
        Span("ip", *match.span()) for match in _IP.finditer(text) if _is_ip(match[0])
    )
    spans += (
        Span("card", *match.span())
        for match in _CARD.finditer(text)
        if _is_card(_extract_digits(match[0]))
    )
    spans += (
        Span("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 8 <= len(_extract_digits(match[0])) <= 15
    )
    return spans


def find_all_spans(text: str) -> list[Span]:
    """Return both plain and obfuscated spans. A spelled-out number of phone length matches without a plus sign."""
    plain_spans = find_plain_spans(text)
    normalised = NormalisedText.of(text)
    if normalised.text == text:
        return plain_spans
    mapped_spans = {
        Span(kind, *normalised.source_span(start, end))
        for kind, start, end, _ in find_plain_spans(normalised.text)
    }
    for match in _BARE_NUMBER.finditer(normalised.text):
        start, end = normalised.source_span(*match.span())
        if not any(map(str.isnumeric, text[start:end])):
            mapped_spans.add(Span("phone", start, end))
    obfuscated_spans = [
        span._replace(disguised=True) for span in mapped_spans.difference(plain_spans)
    ]
    return sorted(
        plain_spans + obfuscated_spans,
        key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
    )


def _scan_texts(texts: pa.Array) -> list[list[Span]]:
    """Return the spans of each text. Two fast regex prefilters over the batch skip texts that cannot match."""
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    obfuscation_mask = pc.match_substring_regex(
        texts, OBFUSCATION_TRIGGER_PATTERN
    ).to_pylist()
    return [
        (
            find_all_spans(text.as_py())
            if maybe_obfuscated
            else find_plain_spans(text.as_py()) if is_candidate else []
        )
        for text, is_candidate, maybe_obfuscated in zip(
            texts, candidate_mask, obfuscation_mask
        )
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Match emails outwards from each @. This is equivalent to one regex but avoids quadratic time on long words."""
    previous_end = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE.match(text, previous_end, domain.start()):
            yield Span("email", local_part.start(), domain.end())
            previous_end = domain.end()


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]", "", number)


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card(digits: str) -> bool:
    """Return whether the number has 16 to 19 digits and passes the Luhn check."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"<{span.kind}>")
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
