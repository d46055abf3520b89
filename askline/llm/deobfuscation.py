"""Deobfuscate identifiers while tracking character offsets into the source text.

A transducer rewrites the matches of a pattern and records its edits. Three run in sequence, handling
homoglyphs, spelled-out digits and spelled-out separators. A span of the normalised text is mapped
back to the source through each transducer's edits.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import regex

# Maps Cyrillic and Greek letters, and punctuation from other scripts, to their ASCII look-alikes.
_HOMOGLYPHS = {
    **dict(zip("аеіјкморсѕухԁһԛԝ", "aeijkmopcsyxdhqw", strict=True)),
    **dict(zip("АВЕІЈКМНОРСЅТУХ", "ABEIJKMHOPCSTYX", strict=True)),
    **dict(zip("αικνορυ", "aikvopu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict(zip("。｡−", "..-", strict=True)),
}
# Replacements for invisible characters, dashes and spaces, keyed by Unicode category.
_CATEGORY_REPLACEMENTS = {"Cf": "", "Pd": "-", "Zs": " "}
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_SEPARATORS = {"at": "@", "dot": ".", "plus": "+"}

_NON_LATIN_CHARACTER = r"[^\x00-\x7fÀ-ž]"
_DIGIT_WORD = f"(?:{'|'.join(_DIGIT_WORDS)})"
_BRACKETED = r" {{0,2}}[\[({{<_] ?(?i:{}) ?[\])}}>_] {{0,2}}"
_DOT = f"(?:{_BRACKETED.format('dot|[.]')}| (?i:dot) )"
_PLAIN_DOMAIN = r"[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,24}(?![\w@-]|\.\w)"
# A bare "at" is an ordinary word, so treat it as "@" only before an obfuscated domain, or before
# a plain domain when it is uppercase or follows something that looks like an email local part.
_AT = "|".join(
    (
        _BRACKETED.format("at|@"),
        rf" (?i:at|@) (?=[A-Za-z0-9.-]{{1,253}}{_DOT}[A-Za-z])",
        rf" (?:AT|@) (?={_PLAIN_DOMAIN})",
        rf" at (?={_PLAIN_DOMAIN})(?<=[A-Za-z](?:[._][A-Za-z0-9]|[0-9])[A-Za-z0-9]{{0,64}} at )",
    )
)


class Edit(NamedTuple):
    """Maps the span ``start:end`` of a rewritten text to ``source_start:source_end`` of its source."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites the matches of ``pattern``. ``trigger`` is a cheap RE2 prefilter with no false negatives."""

    trigger: str
    pattern: regex.Pattern
    rewrite: Callable[[regex.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def rewrite_and_record(match: regex.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != 1 or len(match[0]) != 1:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


def _normalise_character(match: regex.Match) -> str:
    character = match[0]
    if character.isdecimal():
        return str(int(character))
    normalised = unicodedata.normalize("NFKC", character)
    replacement = (
        normalised if normalised.isascii() else _HOMOGLYPHS.get(character, character)
    )
    return _CATEGORY_REPLACEMENTS.get(unicodedata.category(character), replacement)


TRANSDUCERS = (
    Transducer(
        _NON_LATIN_CHARACTER, regex.compile(_NON_LATIN_CHARACTER), _normalise_character
    ),
    Transducer(
        rf"(?i:\b{_DIGIT_WORD}\b)",
        regex.compile(
            rf"\b({_DIGIT_WORD})\b(?:[ ,-]{{1,2}}(?={_DIGIT_WORD}\b))?",
            regex.IGNORECASE | regex.ASCII,
        ),
        lambda match: str(_DIGIT_WORDS.index(match[1].lower())),
    ),
    Transducer(
        rf"(?i:{_BRACKETED.format('at|@|dot|[.]')}| dot | (?:at|@) [a-z0-9.-]+\.[a-z]|plus ?[0-9])",
        regex.compile(
            rf"(?<=[A-Za-z0-9])(?:(?P<at>{_AT})|(?P<dot>{_DOT}))(?=[A-Za-z0-9])|(?P<plus>\b(?i:plus) ?)(?=[0-9])"
        ),
        lambda match: _SEPARATORS[match.lastgroup],
    ),
)
OBFUSCATION_TRIGGER_PATTERN = "|".join(transducer.trigger for transducer in TRANSDUCERS)


@dataclass(frozen=True)
class NormalisedText:
    """Deobfuscated text and the edits made by each transducer."""

    text: str
    edits: list[list[Edit]]

    @classmethod
    def of(cls, text: str) -> NormalisedText:
        history = []
        for transducer in TRANSDUCERS:
            text, edits = transducer.apply(text)
            history.append(edits)
        return cls(text, history)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to its span in the source text."""
        for edits in reversed(self.edits):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end


def _source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at ``position``."""
    num_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    if num_preceding:
        edit = edits[num_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
