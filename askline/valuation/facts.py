"""Market statistics used for valuation."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row

from askline.models.profile import RANGED_FEATURES, SEGMENT_KEYS
from askline.operators.frames import aggregate, collect_single_row
from askline.operators.lookup import Lookup
from askline.operators.quantiles import median, summarize
from askline.session import run_concurrently
from askline.valuation.ranks import PriceRanks

# Features that users do not supply; they are imputed from the medians of the subject's town.
TOWN_FEATURES = ("lat", "lon", "images_count", "listing_age_days", "amenities_count")
MARKET_STATS_COLUMNS = (
    "source_order",
    "market_region",
    *SEGMENT_KEYS,
    "price_per_sqm",
    *RANGED_FEATURES,
    *TOWN_FEATURES,
)


class MarketStats:
    """Aggregates over a materialized listings table, computed once and reused for all subjects."""

    def __init__(self, listings: DataFrame) -> None:
        self.listings = listings
        jobs = (
            self._overall,
            self._type_areas,
            self._town_medians,
            self._home_regions,
            self._segment_sizes,
        )
        (
            self.overall,
            self.type_areas,
            self.town_medians,
            self.home_regions,
            self.segment_sizes,
        ) = run_concurrently(listings.sparkSession, *jobs)

    @cached_property
    def price_ranks(self) -> PriceRanks:
        return PriceRanks(self.listings)

    def _overall(self) -> Row:
        return collect_single_row(
            summarize(
                self.listings,
                **{name: median(name) for name in (*RANGED_FEATURES, *TOWN_FEATURES)},
            )
        )

    def _type_areas(self) -> dict[str, float]:
        """Return the median area of each property type in scope."""
        return dict(
            summarize(
                self.listings, ["property_type"], area=median("area_sqm")
            ).collect()
        )

    def _town_medians(self) -> Lookup:
        return Lookup.of(
            summarize(
                self.listings,
                ["town"],
                **{f"town_{name}": median(name) for name in TOWN_FEATURES},
            )
        )

    def _home_regions(self) -> Lookup:
        """Return the most frequent region among each town's listings."""
        region_counts = aggregate(
            self.listings, ["town", "market_region"], listings="count(*)"
        )
        return Lookup.of(
            aggregate(
                region_counts,
                ["town"],
                home_region="min_by(market_region, struct(-listings, market_region))",
            )
        )

    def _segment_sizes(self) -> Lookup:
        return Lookup.of(
            aggregate(self.listings, SEGMENT_KEYS, segment_size="count(*)")
        )
