"""Training data profile, used to flag out-of-distribution rows and rate prediction confidence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, ConfidenceRules
from askline.functions.pricing import confidence
from askline.functions.sql import number
from askline.models.encoding import (
    LEVEL_KEYS,
    unpivot_categorical_features,
    join_level_codes,
)
from askline.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    collect_single_row,
    select_columns,
    union,
)
from askline.operators.lookup import Lookup
from askline.operators.quantiles import Quantile, summarize
from askline.schemas import CATEGORICAL_FEATURES
from askline.session import run_concurrently

RANGED_FEATURES = ("area_sqm", "bedrooms_num", "bathrooms_num")
SEGMENT_KEYS = ["town", "property_type"]

_SCHEMA = "kind string, entry string, level_name string, records bigint, q01 double, q99 double"


@dataclass(frozen=True)
class QuantileRange:
    records: int
    q01: float | None
    q99: float | None


@dataclass(frozen=True)
class TrainingProfile:
    """Quantile ranges for area and room counts, observed categorical levels, and row counts per town and property type."""

    ranges: dict[str, QuantileRange]
    levels: DataFrame
    support: Lookup

    @classmethod
    def fit(cls, train_df: DataFrame) -> TrainingProfile:
        range_aggs = {}
        for name in RANGED_FEATURES:
            range_aggs |= {
                f"{name}_n": f"count({name})",
                f"{name}_1": Quantile(name, 0.01),
                f"{name}_99": Quantile(name, 0.99),
            }
        stats, support = run_concurrently(
            train_df.sparkSession,
            lambda: collect_single_row(summarize(train_df, **range_aggs)),
            lambda: Lookup.of(
                aggregate(train_df, SEGMENT_KEYS, model_support_count="count(*)")
            ),
        )
        ranges = {
            name: QuantileRange(*(stats[f"{name}_{suffix}"] for suffix in ("n", 1, 99)))
            for name in RANGED_FEATURES
        }
        return cls(
            ranges,
            aggregate(
                unpivot_categorical_features(train_df), LEVEL_KEYS, records="count(*)"
            ),
            support,
        )

    @classmethod
    def from_table(cls, profile_df: DataFrame) -> TrainingProfile:
        """Deserialize a profile from a DataFrame produced by ``table``."""
        range_rows = {
            row["entry"]: row for row in profile_df.filter("kind = 'range'").collect()
        }
        ranges = {
            name: QuantileRange(
                range_rows[name]["records"],
                range_rows[name]["q01"],
                range_rows[name]["q99"],
            )
            for name in RANGED_FEATURES
        }
        levels_df = profile_df.filter("kind = 'level'").selectExpr(
            "entry AS feature", "level_name", "records"
        )
        support_df = select_columns(
            profile_df.filter("kind = 'support'"),
            town="entry",
            property_type="level_name",
            model_support_count="records",
        )
        return cls(ranges, levels_df, Lookup.stored(support_df))

    def table(self) -> DataFrame:
        """Serialize the profile to a DataFrame in which each row's ``kind`` is range, level or support."""
        range_rows = (
            ("range", name, "", bounds.records, bounds.q01, bounds.q99)
            for name, bounds in self.ranges.items()
        )
        levels_df = select_columns(
            self.levels, "level_name", "records", kind="'level'", entry="feature"
        )
        support_df = select_columns(
            self.support.frame,
            kind="'support'",
            entry="town",
            level_name="property_type",
            records="model_support_count",
        )
        return union(
            [
                create_local_df(levels_df.sparkSession, range_rows, _SCHEMA),
                levels_df,
                support_df,
            ]
        )

    def unusual(self) -> dict[str, str]:
        """Return a SQL predicate for each ranged feature, true when the value is null or outside its quantile range."""
        return {
            name: f"coalesce({name} IS NULL OR {name} < {number(bounds.q01)} OR {name} > {number(bounds.q99)}, false)"
            for name, bounds in self.ranges.items()
        }

    def with_confidence(
        self, listings_df: DataFrame, rules: ConfidenceRules = DEFAULTS.confidence
    ) -> DataFrame:
        """Add ``model_support_count``, ``out_of_distribution_flags`` and ``model_confidence``."""
        enriched_df = with_columns(
            self.support.join(listings_df, SEGMENT_KEYS),
            model_support_count="coalesce(model_support_count, 0)",
            out_of_distribution_flags=" + ".join(
                f"int({condition})" for condition in self.unusual().values()
            ),
        )
        return with_columns(
            enriched_df,
            model_confidence=confidence(
                "model_support_count", "out_of_distribution_flags", rules
            ),
        )

    def with_novelty(self, listings_df: DataFrame) -> DataFrame:
        """Add ``has_unseen_level``, which is true if any categorical feature has a value not seen in training."""
        joined_df = join_level_codes(listings_df, Lookup.of(self.levels), "records")
        unseen_condition = " OR ".join(
            f"{name}_code IS NULL" for name in CATEGORICAL_FEATURES
        )
        return select_columns(
            joined_df, *listings_df.columns, has_unseen_level=unseen_condition
        )
