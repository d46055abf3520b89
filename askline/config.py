"""Business rules and model settings, with their defaults."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

# Market tiers, cheapest first.
TIERS = ("Affordable", "Mid-market", "Upper-mid", "Luxury")
# Status of an asking price relative to its fair-price range.
PRICING_STATUSES = ("Underpriced", "Fairly priced", "Overpriced")
# Confidence levels for an estimate, highest first.
CONFIDENCE_LEVELS = ("High", "Medium", "Low")


@dataclass(frozen=True)
class CleaningRules:
    """Rules for filtering listings and normalising their labels."""

    # The residential property types in scope.
    property_types: tuple[str, ...] = (
        "Apartment",
        "Villa",
        "Townhouse",
        "Duplex",
        "Chalet",
        "Twin House",
    )
    # Misspelt region names and their corrections.
    region_spellings: tuple[tuple[str, str], ...] = (
        ("South Sainai", "South Sinai"),
        ("Al Daqahlya", "Dakahlia"),
        ("Demyat", "Damietta"),
    )
    # Towns classified as new cities.
    new_cities: tuple[str, ...] = (
        "New Cairo City",
        "Sheikh Zayed City",
        "6 October City",
        "Mostakbal City - Future City",
        "New Capital City",
        "Shorouk City",
        "New Heliopolis",
        "New Obour City",
        "Noor City",
        "Madinaty",
    )
    # Plausibility bounds, in square metres and EGP.
    suspect_area: float = 20.0
    min_recovered_area: float = 21.0
    max_area: float = 2_000.0
    deposit_price: float = 300_000.0
    max_price: float = 500_000_000.0
    min_price_per_sqm: float = 5_000.0
    max_price_per_sqm: float = 1_000_000.0


@dataclass(frozen=True)
class TierRules:
    """Weights for the global and segment percentiles, and the tier thresholds."""

    global_weight: float = 0.6
    segment_weight: float = 0.4
    min_segment_size: int = 30
    cuts: tuple[float, ...] = (0.25, 0.5, 0.75)
    top_town_percentile: float = 0.75

    def __post_init__(self) -> None:
        if len(self.cuts) != len(TIERS) - 1 or list(self.cuts) != sorted(self.cuts):
            raise ValueError(
                f"tier cuts must be {len(TIERS) - 1} ascending numbers, not {self.cuts}"
            )


@dataclass(frozen=True)
class SplitRules:
    """Sampling settings for candidate test and validation splits, and the target row fraction of each."""

    target_row_share: float = 0.15
    size_penalty: float = 5.0
    draws: int = 50
    test_group_share: float = 0.15
    first_test_seed: int = 40
    validation_group_share: float = 0.1765
    first_validation_seed: int = 90


@dataclass(frozen=True)
class RidgeSettings:
    """Ridge baseline hyperparameters. Categories with fewer than ``min_level_rows`` rows share one indicator.

    Fitting raises an error if it does not converge within ``max_iterations``.
    """

    penalty: float = 10.0
    min_level_rows: int = 20
    max_iterations: int = 10_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest baseline hyperparameters."""

    trees: int = 100
    max_depth: int = 18
    min_leaf_rows: int = 3
    feature_share: float = 0.65
    seed: int = 42


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the gradient-boosted fair-price model.

    A leaf's value is ``learning_rate * sum(residuals) / (row_count + leaf_penalty)``.
    ``seed`` controls how compounds are assigned to the folds used to learn category premiums.
    """

    max_rounds: int = 380
    max_depth: int = 7
    learning_rate: float = 0.055
    leaf_penalty: float = 5.0
    min_leaf_rows: int = 20
    patience: int = 60
    min_refit_rounds: int = 100
    max_fold_rounds: int = 160
    fold_learning_rate: float = 0.06
    seed: int = 42


@dataclass(frozen=True)
class ConfidenceRules:
    """Minimum number of listings with the same town and property type for High or Medium confidence."""

    high_support: int = 100
    medium_support: int = 30


@dataclass(frozen=True)
class ValuationRules:
    """Validation bounds and defaults for subject properties, and settings for selecting comparables."""

    min_area: float = 21.0
    max_area: float = 2_000.0
    max_rooms: float = 20.0
    default_bedrooms: float = 3.0
    default_bathrooms: float = 2.0
    comparables: int = 8
    bedroom_weight: float = 0.25
    bathroom_weight: float = 0.2
    furnished_weight: float = 0.15
    payment_weight: float = 0.15
    explained_features: int = 8


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a pipeline run."""

    cleaning: CleaningRules = CleaningRules()
    tiers: TierRules = TierRules()
    split: SplitRules = SplitRules()
    ridge: RidgeSettings = RidgeSettings()
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    confidence: ConfidenceRules = ConfidenceRules()
    valuation: ValuationRules = ValuationRules()

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Return the defaults with JSON overrides applied, e.g. ``{"tiers": {"min_segment_size": 50}}``."""
        settings = cls()
        for section, overrides in json.loads(text).items():
            if section not in cls.__dataclass_fields__:
                raise ValueError(f"unknown settings section: {section}")
            changes = {
                name: _lists_to_tuples(value) for name, value in overrides.items()
            }
            settings = replace(
                settings, **{section: replace(getattr(settings, section), **changes)}
            )
        return settings

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


def _lists_to_tuples(value):
    return (
        tuple(_lists_to_tuples(item) for item in value)
        if isinstance(value, list)
        else value
    )


DEFAULTS = Settings()
