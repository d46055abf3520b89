"""Clean scraped adverts into market listings and record an exclusion reason for each rejected advert.

All cleaning transformations are row-wise, so they need no shuffle and also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, CleaningRules
from askline.functions import adverts as advert
from askline.functions.sql import all_of, case_when, map_value, number, is_in, text
from askline.functions.values import (
    days_between,
    equals_ignore_case,
    parse_timestamp,
    clean_label,
)
from askline.operators.frames import aggregate, with_columns, select_columns
from askline.schemas import ADVERT_SCHEMA, FLAG_FEATURES, require_columns

AREA_WAS_RECOVERED = "area_recovery_source IN ('title', 'description')"

_TRIMMED_IN_PLACE = (
    "town",
    "district",
    "completion_status",
    "payment_method",
    "furnished",
    "listing_level",
)


class ExclusionRule(NamedTuple):
    """A validation rule that excludes an advert with ``reason`` unless the SQL predicate ``holds`` is true."""

    reason: str
    holds: str
    detail: str = ""


def scope_rules(rules: CleaningRules) -> list[ExclusionRule]:
    """Return the rules requiring a residential sale with a price and an area, in evaluation order."""
    return [
        ExclusionRule("not_sale_listing", advert.IS_SALE),
        ExclusionRule(
            "property_type_out_of_scope", is_in("property_type", rules.property_types)
        ),
        ExclusionRule("non_egp_currency", equals_ignore_case("price_currency", "EGP")),
        ExclusionRule("invalid_nonpositive_price", "price_egp > 0"),
        ExclusionRule("invalid_nonpositive_area", "area_value > 0"),
    ]


def plausibility_rules(rules: CleaningRules) -> list[ExclusionRule]:
    """Return the plausibility rules for the repaired area and the price, in evaluation order."""
    price_per_sqm = "price_egp / area_sqm"
    is_full_price = f"price_egp >= {number(rules.deposit_price)} OR NOT {advert.has_payment_keywords()}"
    return [
        ExclusionRule(
            "unrecovered_implausible_area",
            f"area_sqm > {number(rules.suspect_area)}",
            f"At most {rules.suspect_area:,.0f} sqm, and the text states no usable area",
        ),
        ExclusionRule(
            "implausibly_large_residential_area",
            f"area_sqm <= {number(rules.max_area)}",
            f"Larger than {rules.max_area:,.0f} sqm",
        ),
        ExclusionRule(
            "probable_deposit_or_installment_amount",
            f"{price_per_sqm} >= {number(rules.min_price_per_sqm)} AND ({is_full_price})",
            "Too cheap to be the full price of the property",
        ),
        ExclusionRule(
            "implausibly_high_total_price",
            f"price_egp <= {number(rules.max_price)}",
            f"Asks more than {rules.max_price:,.0f} EGP",
        ),
        ExclusionRule(
            "implausibly_high_price_per_sqm",
            f"{price_per_sqm} <= {number(rules.max_price_per_sqm)}",
            f"Asks more than {rules.max_price_per_sqm:,.0f} EGP per sqm",
        ),
    ]


def repair_areas(
    adverts: DataFrame, rules: CleaningRules = DEFAULTS.cleaning, where: str = "true"
) -> DataFrame:
    """Add ``area_sqm`` and ``area_recovery_source``; both are null on rows that fail ``where``."""
    # Use a generator expression so the text search runs once, however many downstream filters use its result.
    return adverts.selectExpr(
        "*", f"inline(array(IF({where}, {advert.recover_area(rules)}, NULL)))"
    )


def screen_adverts(
    adverts: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Add the repaired area and ``exclusion_reason`` (the first failed rule, or null if all pass)."""
    require_columns(adverts, ADVERT_SCHEMA)
    nan_to_null = {
        name: f"nanvl({name}, NULL)"
        for name, sql_type in ADVERT_SCHEMA.items()
        if sql_type == "double"
    }
    scope_checked = with_columns(
        with_columns(adverts, **nan_to_null),
        exclusion_reason=_first_failure_reason(scope_rules(rules)),
    )
    repaired = repair_areas(scope_checked, rules, where="exclusion_reason IS NULL")
    return with_columns(
        repaired,
        exclusion_reason=f"coalesce(exclusion_reason, {_first_failure_reason(plausibility_rules(rules))})",
    )


def build_exclusion_audit(
    screened: DataFrame,
    rules: CleaningRules = DEFAULTS.cleaning,
    ids: Sequence[str] = ("source_order",),
) -> DataFrame:
    """Build the exclusion audit with the ``ids`` columns first. Town and district are trimmed only for in-scope adverts."""
    details = {rule.reason: text(rule.detail) for rule in plausibility_rules(rules)}
    location_exprs = {
        name: f"IF(area_sqm IS NULL, {name}, {clean_label(name)})"
        for name in ("town", "district")
    }
    return select_columns(
        with_columns(screened.filter("exclusion_reason IS NOT NULL"), **location_exprs),
        *ids,
        "listing_id",
        "property_type",
        "category",
        "price_egp",
        "area_value",
        "area_sqm",
        "city",
        "town",
        "district",
        "subdistrict",
        "title",
        "detail_url",
        "exclusion_reason",
        exclusion_detail=map_value("exclusion_reason", details, "''"),
    )


def count_exclusion_reasons(audit: DataFrame) -> DataFrame:
    """Count rejected adverts per exclusion reason, and how many of them had a recovered area."""
    recovered_count = "count_if(area_sqm <> area_value)"
    return aggregate(
        audit,
        ["exclusion_reason"],
        records="count(*)",
        recovered_area_rows=recovered_count,
    )


def build_clean_listings(
    screened: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Return the adverts that pass all rules, with normalised labels, model features and log targets."""
    enriched = with_columns(
        with_listing_age(
            screened.filter("exclusion_reason IS NULL").drop("exclusion_reason")
        ),
        **{name: clean_label(name) for name in _TRIMMED_IN_PLACE},
        **{flag: f"IF({flag}, 1, 0)" for flag in FLAG_FEATURES},
        market_region_original="city",
        market_region=clean_label("city"),
        submarket_or_compound=clean_label("subdistrict"),
        area_original="area_value",
        price_per_sqm="price_egp / area_sqm",
        bedrooms_num=advert.parse_room_count("bedrooms", ("none", "studio")),
        bathrooms_num=advert.parse_room_count("bathrooms", ("none",)),
        amenities_count=advert.amenity_count("amenities"),
    )
    spellings = {
        variant: text(canonical) for variant, canonical in rules.region_spellings
    }
    return with_columns(
        enriched,
        **advert.room_densities(),
        **advert.location_flags(rules),
        market_region=map_value("market_region", spellings, "market_region"),
        split_group=advert.split_group(),
        log_price="ln(price_egp)",
        log_price_per_sqm="ln(price_per_sqm)",
    )


def clean_listings(
    adverts: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Validate and clean ``adverts`` into market listings, for callers that do not need the audit."""
    # Filter on the raw columns first to enable predicate pushdown of the scope rules.
    in_scope = require_columns(adverts, ADVERT_SCHEMA).filter(
        all_of(rule.holds for rule in scope_rules(rules))
    )
    return build_clean_listings(screen_adverts(in_scope, rules), rules)


def with_listing_age(adverts: DataFrame) -> DataFrame:
    """Add ``listed_time``, ``scraped_time`` and the days between them, ``listing_age_days``."""
    parsed = with_columns(
        adverts,
        listed_time=parse_timestamp("listed_date"),
        scraped_time=parse_timestamp("scraped_at"),
    )
    return with_columns(
        parsed, listing_age_days=days_between("listed_time", "scraped_time")
    )


def _first_failure_reason(checks: list[ExclusionRule]) -> str:
    return case_when(
        (f"({rule.holds}) IS NOT TRUE", text(rule.reason)) for rule in checks
    )
