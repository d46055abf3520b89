"""Lenient parsers for scraped values. Malformed input becomes null instead of failing the job."""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import product

from askline.functions.sql import is_in, text

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_LOCAL_TIME = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_MICROS_PER_DAY = 86_400_000_000


def trim_whitespace(value: str) -> str:
    """Trim leading and trailing Unicode whitespace; SQL's ``trim`` leaves tabs and non-breaking spaces."""
    return f"btrim({value}, {text(WHITE_SPACE)})"


def clean_label(value: str) -> str:
    """Trim a category label, defaulting to ``Unknown`` if it is null or blank."""
    return f"coalesce(nullif({trim_whitespace(value)}, ''), 'Unknown')"


def equals_ignore_case(value: str, word: str) -> str:
    """Match a short word case-insensitively. Unlike ``lower``, an IN list allows predicate pushdown."""
    return is_in(value, map("".join, product(*zip(word.lower(), word.upper()))))


def null_if_missing(column: str, sql_type: str) -> str:
    """Convert NaN and empty strings to null."""
    if sql_type == "string":
        return f"IF({column} = '', NULL, {column})"
    # Adding zero normalises -0.0 to 0.0, so equal numbers have the same string form and hash.
    return f"(nanvl({column}, NULL) + 0D)" if sql_type == "double" else column


def strip_float_suffix(value: str) -> str:
    """Strip a single trailing ``.0`` from an ID or phone number that was exported as a float."""
    return f"IF(endswith({value}, '.0'), left({value}, length({value}) - 2), {value})"


def normalise_text(value: str) -> str:
    """Normalise text to lower-case alphanumeric tokens separated by single spaces; null becomes empty."""
    return rf"trim(regexp_replace(lower(coalesce({value}, '')), r'[^\p{{L}}\p{{N}}]+', ' '))"


def full_match(value: str, pattern: str) -> str:
    """Check whether the pattern matches the entire value, including any trailing newline."""
    return rf"{value} RLIKE r'\A(?:{pattern})\z'"


def parse_unicode_number(value: str) -> str:
    """Parse a number as a double, accepting decimal digits from any Unicode script."""
    unicode_digits, ascii_digits = _digit_translation_table()
    return (
        f"try_cast(translate({value}, '{unicode_digits}', '{ascii_digits}') AS DOUBLE)"
    )


@cache
def _digit_translation_table() -> tuple[str, str]:
    digits = [char for char in map(chr, range(0x80, 0x20000)) if char.isdecimal()]
    return "".join(digits), "".join(str(unicodedata.decimal(char)) for char in digits)


def parse_timestamp(value: str) -> str:
    """Parse an ISO 8601 timestamp. Values without an offset are UTC, regardless of the session time zone."""
    return f"""CASE
        WHEN {full_match(value, _LOCAL_TIME + "Z?")}
        THEN try_cast(concat(trim(TRAILING 'Z' FROM {value}), 'Z') AS TIMESTAMP_LTZ)
        WHEN {full_match(value, _LOCAL_TIME + _UTC_OFFSET)}
        THEN try_cast(concat(left({value}, length({value}) - 6), 'Z') AS TIMESTAMP_LTZ)
             - try_cast(right({value}, 6) AS INTERVAL HOUR TO MINUTE)
    END"""


def days_between(start: str, end: str) -> str:
    """Compute fractional days from ``start`` to ``end``, clamped to a minimum of 0; null if either is null."""
    elapsed = f"(unix_micros({end}) - unix_micros({start}))"
    return f"IF({elapsed} < 0, 0D, {elapsed} / {_MICROS_PER_DAY}D)"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return (
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400D) AS INT))"
    )
