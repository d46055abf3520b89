"""Building blocks for SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping


def text(value: str) -> str:
    """A string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def number(value: float | None) -> str:
    """A DOUBLE literal; a bare ``0.6`` would be a decimal."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def string_array(values: Iterable[str]) -> str:
    """An ARRAY<STRING> literal, which may be empty."""
    return f"CAST({array(map(text, values))} AS ARRAY<STRING>)"


def struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def is_in(value: str, choices: Iterable[str]) -> str:
    """Whether ``value`` is one of the given strings."""
    return f"{value} IN ({', '.join(map(text, choices)) or 'NULL'})"


def all_of(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """The result of the first (condition, result) pair whose condition holds."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def map_value(value: str, results: Mapping[str, str], otherwise: str = "NULL") -> str:
    """The expression that ``results`` lists for the string ``value``."""
    return case_when(
        ((f"{value} = {text(key)}", result) for key, result in results.items()),
        otherwise,
    )


def fingerprint(values: Iterable[str]) -> str:
    """A SHA-256 digest that stands for a whole tuple, so that shuffles need not carry long texts."""
    return (
        f"sha2(to_json({array(f'CAST({value} AS STRING)' for value in values)}), 256)"
    )
