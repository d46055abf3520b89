"""All addresses and numbers in these tests are synthetic."""

import random
import re

import pyarrow.compute as pc
import pytest

from askline.llm.deobfuscation import OBFUSCATION_TRIGGER_PATTERN, NormalisedText
from askline.llm.personal_data import (
    find_all_spans,
    detect_pii_spans,
    find_plain_spans,
    redact_pii,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@@..._- +()é",
    "x.y",
    "1",
    "25",
    "256",
    "0007",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+1 555",
]
OBFUSCATIONS = [
    " at ",
    " AT ",
    " @ ",
    "[at]",
    " (DOT) ",
    " dot ",
    "_at_",
    "one",
    " Two ",
    "plus ",
    "ｅ",
    "​",
    ".org",
]


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_plain_spans_match_reference_patterns():
    rng, seen_kinds = random.Random(1), set()
    for text in ("".join(rng.choices(FRAGMENTS, k=25)) for _ in range(4_000)):
        matches = (
            (kind, match)
            for kind, pattern in PATTERNS.items()
            for match in re.finditer(pattern, text)
        )
        expected = [
            (kind, *match.span(), False)
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ]
        assert find_plain_spans(text) == expected, text
        seen_kinds.update(span[0] for span in expected)
    assert seen_kinds == PATTERNS.keys()


def test_prefilter_flags_all_obfuscation_and_plain_spans_are_preserved():
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS + OBFUSCATIONS, k=6)) for _ in range(6_000)]
    for text, is_flagged in zip(
        texts, pc.match_substring_regex(texts, OBFUSCATION_TRIGGER_PATTERN).to_pylist()
    ):
        assert is_flagged or NormalisedText.of(text).text == text
        assert [
            span for span in find_all_spans(text) if not span.disguised
        ] == find_plain_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane dot roe at example dot org"),
        ("email", "jane [at] example (DOT) org"),
        ("email", "jane{at}example.org"),
        ("email", "jane.roe at example.org"),
        ("email", "jane AT example.org"),
        ("email", "jаnе＠ехаmрlе．org"),
        ("email", "ﬁona​@exam\xadple.org"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "١٩٢.٠.٢.١"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒111\xa01111–1111 1111"),
        ("phone", "plus one (202) five five five 0142"),
        ("phone", "two zero two, five five five, zero one four two"),
    ],
)
def test_obfuscated_span_maps_to_exact_source_offsets(kind, disguised):
    text = f"🙂 ﬃ​ Seven ways: {disguised}, and so on…"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_all_spans(text)
    ] == [(kind, disguised, True)]


@pytest.mark.parametrize(
    "text",
    [
        "We meet at noon. One or two may come at five.",
        "Look at example.org for the polka dot dress, plus two hats.",
        "Release 1.2.3 of 2024 had 300.1.2.3 errors and order 4111111111111112.",
        "Привет, это обычный текст.",
    ],
)
def test_text_without_pii_has_no_spans(text):
    assert find_all_spans(text) == []


def test_detects_and_redacts_pii_across_full_documents(spark):
    filler = "a" * 400_000 + " " + "7" * 400_000 + " x "
    rows = [
        (1, filler + "bo at example dot org"),
        (2, "é 192.0.2.1 or +1 202 555 0142."),
        *EDGE_CASE_ROWS,
    ]
    actual = (
        documents(spark, rows)
        .select("doc_id", detect_pii_spans("text"), redact_pii("text"))
        .collect()
    )
    assert len(actual) == len(rows)
    assert {
        doc_id: (list(map(tuple, spans)), redacted)
        for doc_id, spans, redacted in actual
        if spans
    } == {
        1: ([("email", len(filler), len(filler) + 21, True)], filler + "<email>"),
        2: ([("ip", 2, 11, False), ("phone", 15, 30, False)], "é <ip> or <phone>."),
    }
    assert documents(spark, []).select(detect_pii_spans("text")).collect() == []
