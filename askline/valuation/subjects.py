"""Validate subject properties, impute missing features, and estimate price, tier and confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.config import (
    DEFAULTS,
    ConfidenceRules,
    Settings,
    TierRules,
    ValuationRules,
)
from askline.functions.adverts import location_flags, room_densities
from askline.functions.pricing import RELATIVE_TOLERANCE, confidence, tier_columns
from askline.functions.sql import case_when, map_value, number, text
from askline.models.fair_price import CalibratedModel
from askline.models.profile import RANGED_FEATURES, SEGMENT_KEYS, TrainingProfile
from askline.operators.frames import aggregate, with_columns, explode_variants
from askline.operators.lookup import Lookup
from askline.schemas import FLAG_FEATURES, SUBJECT_SCHEMA, require_columns
from askline.valuation import ranks
from askline.valuation.facts import TOWN_FEATURES, MarketStats

ESTIMATE_COLUMNS = (
    "predicted_log_price",
    "predicted_price",
    "lower_price",
    "upper_price",
    "predicted_price_per_sqm",
)

_STRING_COLUMNS = tuple(
    name for name, sql_type in SUBJECT_SCHEMA.items() if sql_type == "string"
)


def validate_subjects(
    subjects: DataFrame, rules: ValuationRules = DEFAULTS.valuation
) -> DataFrame:
    """Add ``rejection_reason``, which is null unless a supplied area or room count is out of range."""
    require_columns(subjects, ["subject_id", *_STRING_COLUMNS, *RANGED_FEATURES])
    limits = {
        "area_sqm": (rules.min_area, rules.max_area),
        "bedrooms_num": (0, rules.max_rooms),
        "bathrooms_num": (0, rules.max_rooms),
    }
    reason = case_when(
        (
            f"{name} NOT BETWEEN {number(low)} AND {number(high)}",
            text(f"{name} is not between {low:g} and {high:g}"),
        )
        for name, (low, high) in limits.items()
    )
    return with_columns(
        with_columns(subjects, **{name: f"nanvl({name}, NULL)" for name in limits}),
        rejection_reason=reason,
    )


def rejected_subjects(
    subjects: DataFrame, rules: ValuationRules = DEFAULTS.valuation
) -> DataFrame:
    return validate_subjects(subjects, rules).filter("rejection_reason IS NOT NULL")


def complete(
    subjects: DataFrame, stats: MarketStats, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the valid subjects with all model features, their town's ``home_region`` and ``segment_size``.

    Missing features are imputed from defaults or from property type or town medians, falling back to the market median.
    """
    rules = settings.valuation
    valid_subjects = (
        validate_subjects(subjects, rules)
        .filter("rejection_reason IS NULL")
        .drop("rejection_reason")
    )
    enriched = with_columns(
        valid_subjects,
        **{name: f"coalesce({name}, 'Unknown')" for name in _STRING_COLUMNS},
    )
    enriched = stats.home_regions.join(
        stats.town_medians.join(enriched, ["town"]), ["town"]
    )
    median_areas = {name: number(area) for name, area in stats.type_areas.items()}
    imputed = with_columns(
        stats.segment_sizes.join(enriched, SEGMENT_KEYS),
        **{
            name: f"coalesce(town_{name}, {number(stats.overall[name])})"
            for name in TOWN_FEATURES
        },
        **dict.fromkeys(FLAG_FEATURES, "0"),
        **location_flags(settings.cleaning),
        area_sqm=f"coalesce(area_sqm, {map_value('property_type', median_areas, number(stats.overall['area_sqm']))})",
        bedrooms_num=f"coalesce(bedrooms_num, {number(rules.default_bedrooms)})",
        bathrooms_num=f"coalesce(bathrooms_num, {number(rules.default_bathrooms)})",
        segment_size="coalesce(segment_size, 0)",
    )
    return with_columns(imputed, **room_densities()).drop(
        *(f"town_{name}" for name in TOWN_FEATURES)
    )


def with_estimate(completed: DataFrame, model: CalibratedModel) -> DataFrame:
    """Add the ``ESTIMATE_COLUMNS``."""
    price, lower, upper = model.calibration.price_range()
    return with_columns(
        model.predictor.predict(completed),
        predicted_price=price,
        lower_price=lower,
        upper_price=upper,
        predicted_price_per_sqm=f"{price} / area_sqm",
    )


def with_suggested_tier(
    estimates: DataFrame, stats: MarketStats, rules: TierRules = DEFAULTS.tiers
) -> DataFrame:
    """Add ``tier_score`` and ``market_tier`` from the estimate's percentile ranks in the market and its segment.

    A small town segment falls back to the town's region, and an unknown town to the whole property type.
    """
    join_keys = [*SEGMENT_KEYS, "predicted_price_per_sqm"]
    peer_cases = [
        (f"segment_size >= {rules.min_segment_size}", ranks.SAME_TOWN_AND_TYPE),
        ("market_region IS NULL", ranks.SAME_TYPE),
    ]
    peer_groups = (
        {"peers": ranks.WHOLE_MARKET},
        {"peers": case_when(peer_cases, ranks.SAME_REGION_AND_TYPE)},
    )
    priced = with_columns(
        estimates.filter("predicted_price_per_sqm IS NOT NULL"),
        market_region="home_region",
    )
    price = f"predicted_price_per_sqm * {number(1 + RELATIVE_TOLERANCE)}"
    ranked = stats.price_ranks.with_share(
        with_columns(
            explode_variants(priced, join_keys, peer_groups).distinct(),
            price_per_sqm=price,
        )
    )
    market_rank, segment_rank = (
        f"max(IF(peers {op} {ranks.WHOLE_MARKET}, share, NULL))" for op in ("=", "<>")
    )
    tiers = aggregate(
        ranked,
        join_keys,
        **tier_columns(market_rank, f"coalesce({segment_rank}, {market_rank})", rules),
    )
    return Lookup.of(tiers).join(estimates, join_keys)


def with_warnings(
    completed: DataFrame,
    profile: TrainingProfile,
    rules: ConfidenceRules = DEFAULTS.confidence,
) -> DataFrame:
    """Add ``model_support_count`` (counted over the whole market), ``model_confidence`` and explanatory ``warnings``."""
    warning_messages = {
        condition: text(f"{name} is outside the central training range")
        for name, condition in profile.unusual().items()
    }
    low_support = f"segment_size < {rules.medium_support}"
    warning_messages[low_support] = (
        "format_string('Only %d comparable town/type records', segment_size)"
    )
    return with_columns(
        completed,
        model_support_count="segment_size",
        model_confidence=confidence(
            "segment_size",
            " + ".join(f"int({condition})" for condition in warning_messages),
            rules,
        ),
        warnings=f"concat_ws('; ', {', '.join(case_when([branch]) for branch in warning_messages.items())})",
    )
