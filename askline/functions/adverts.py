"""SQL expressions that extract listing features: area, room counts, payment keywords and location type."""

from __future__ import annotations

import re

from askline.config import CleaningRules
from askline.functions.sql import number, is_in, struct, text
from askline.functions.values import (
    DECIMAL_PATTERN,
    parse_unicode_number,
    equals_ignore_case,
    full_match,
)

IS_PLACEHOLDER = "(listing_type <=> 'project_recommendation')"
IS_SALE = equals_ignore_case("category", "buy")

# Regex patterns for "square metres" in English and Arabic.
AREA_UNITS = ("m²", "m2", r"sq\.?\s*m", "meters?", "metres?", r"متر(?:\s*مربع)?")
# Regex patterns for deposit and instalment keywords in English and Arabic.
PAYMENT_KEYWORDS = (
    "quarter",
    "monthly",
    "deposit",
    r"per\s+month",
    r"down\s*payment",
    "مقدم",
    "قسط",
    "شهري",
    "ربع سنوي",
)

# Java lookbehinds count UTF-16 code units, so "{1,2}" is needed to match a character from any Unicode plane.
_WORD_START = r"(?<![\p{L}\p{N}_]{1,2})"
_WORD_END = r"(?![\p{L}\p{N}_])"
_AREA_NUMBER_PATTERN = r"(?iU)(?=\d)(?<!\d{1,2})(\d{2,4}(?:\.\d+)?)\s*"


def recover_area(rules: CleaningRules) -> str:
    """Build a struct of ``area_sqm`` and ``area_recovery_source``.

    The area is extracted from text only when ``area_value`` is null or implausibly small.
    The title takes precedence over the description.
    """

    def build_original_area(source: str) -> str:
        return struct(area_sqm="area_value", area_recovery_source=text(source))

    extracted_areas = (
        f"{_extract_area('title', rules)}, {_extract_area('description', rules)}"
    )
    return (
        f"IF(area_value > {number(rules.suspect_area)}, {build_original_area('original')},"
        f" coalesce({extracted_areas}, {build_original_area('not_recovered')}))"
    )


def _extract_area(column: str, rules: CleaningRules) -> str:
    """Extract the first in-range area from a text column, using a bare "m" only if no area unit matches."""
    content = f"replace({column}, ',')"
    unit_pattern = f"r'{_AREA_NUMBER_PATTERN}(?:{'|'.join(AREA_UNITS)}){_WORD_END}'"
    bare_m_pattern = f"r'{_AREA_NUMBER_PATTERN}m{_WORD_END}'"
    matches = (
        f"IF({content} RLIKE {unit_pattern}, regexp_extract_all({content}, {unit_pattern}),"
        f" regexp_extract_all({content}, {bare_m_pattern}))"
    )
    area_struct = struct(
        area_sqm=parse_unicode_number("figure"), area_recovery_source=text(column)
    )
    in_range = f"mention.area_sqm BETWEEN {number(rules.min_recovered_area)} AND {number(rules.max_area)}"
    return f"get(filter(transform({matches}, figure -> {area_struct}), mention -> {in_range}), 0)"


def has_payment_keywords() -> str:
    """Check whether the title or description contains a deposit or instalment keyword. Never null."""
    pattern = "|".join([*PAYMENT_KEYWORDS, f"{_WORD_START}dp{_WORD_END}"])
    # A lookahead on the first character avoids trying the full alternation at most positions.
    first_chars = "".join(sorted({keyword[0] for keyword in (*PAYMENT_KEYWORDS, "dp")}))
    content = "concat(coalesce(title, ''), ' ', coalesce(description, ''))"
    return f"({content} RLIKE r'(?iU)(?=[{first_chars}])(?:{pattern})')"


def is_room_keyword(value: str, *keywords: str) -> str:
    """Check whether a room field equals one of the keywords, ignoring case and surrounding whitespace."""
    return full_match(
        value, rf"(?U:\s*)(?i:{'|'.join(map(re.escape, keywords))})(?U:\s*)"
    )


def parse_room_count(value: str, zero_keywords: tuple[str, ...]) -> str:
    """Parse a room count: ``zero_keywords`` map to 0, "7+" to 7 and other words to null."""
    numeric_text = (
        rf"regexp_extract(replace({value}, '+'), r'(?U)\A\s*({DECIMAL_PATTERN})\s*\z')"
    )
    return f"""CASE
        WHEN length({value}) = 1 AND {value} BETWEEN '0' AND '9' THEN CAST(ascii({value}) - 48 AS DOUBLE)
        WHEN {is_room_keyword(value, *zero_keywords)} THEN 0D
        ELSE {parse_unicode_number(f"nullif({numeric_text}, '')")}
    END"""


def amenity_count(value: str) -> str:
    """Count the non-blank items in a pipe-separated list."""
    return rf"coalesce(array_size(filter(split({value}, r'\|'), item -> item RLIKE r'(?U)\S')), 0)"


def room_densities() -> dict[str, str]:
    """Return expressions for bedrooms and bathrooms per 100 square metres."""
    return {
        f"{room_type}_per_100_sqm": f"{room_type}_num / area_sqm * 100"
        for room_type in ("bedrooms", "bathrooms")
    }


def location_flags(rules: CleaningRules) -> dict[str, str]:
    """Label whether the town is a new city and whether the submarket is a specific compound."""
    return {
        "new_city_indicator": f"IF({is_in('town', rules.new_cities)}, 'New city', 'Established/other')",
        "compound_status": f"IF({_is_broad_submarket()}, 'Broad/standalone', 'Named submarket/compound')",
    }


def split_group() -> str:
    """Build the group key (compound, else district). A group must not span training and evaluation splits."""
    return (
        f"IF({_is_broad_submarket()}, concat('area::', town, '::', district),"
        " concat('compound::', submarket_or_compound))"
    )


def _is_broad_submarket() -> str:
    return "submarket_or_compound = 'Unknown' OR submarket_or_compound RLIKE '(?i)compounds'"
