"""Percentile ranks of prices per square metre, computed without re-sorting the market's listings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.operators.frames import aggregate, with_columns, explode_variants, union
from askline.operators.lookup import Lookup
from askline.operators.ranking import RunningTotal, running_totals
from askline.sources.workspace import materialize, stage

# Key expressions for the peer groups that a price can be ranked within.
WHOLE_MARKET = "'market'"
SAME_TYPE = "to_json(array('type', property_type))"
SAME_REGION_AND_TYPE = "to_json(array('region', market_region, property_type))"
SAME_TOWN_AND_TYPE = "to_json(array('town', town, property_type))"

_BUCKET_KEYS = ["peers", "band"]
# Buckets are 1.6% wide, so a few hundred cover the plausible price range.
_PRICE_BUCKET_EXPR = "floor(ln(price_per_sqm) * 64)"


class PriceRanks:
    """Precomputed listing counts by peer group (``peers``) and price bucket (``band``).

    A query sums the counts of lower buckets and reads individual prices only from its own bucket.
    """

    def __init__(self, listings: DataFrame) -> None:
        peer_groups = (
            {"peers": peers}
            for peers in (
                WHOLE_MARKET,
                SAME_TYPE,
                SAME_REGION_AND_TYPE,
                SAME_TOWN_AND_TYPE,
            )
        )
        bucketed = with_columns(
            explode_variants(listings, ["price_per_sqm"], peer_groups),
            band=_PRICE_BUCKET_EXPR,
        )
        self.prices = stage(
            aggregate(bucketed, [*_BUCKET_KEYS, "price_per_sqm"], listings="count(*)")
        )
        bucket_counts = aggregate(self.prices, _BUCKET_KEYS, listings="sum(listings)")
        histograms = aggregate(
            bucket_counts,
            ["peers"],
            bands="collect_list(struct(band, listings))",
            total="sum(listings)",
        )
        self.bands = Lookup.of(histograms)

    def with_share(self, queries: DataFrame) -> DataFrame:
        """Add ``share``, the fraction of a row's ``peers`` at or below its ``price_per_sqm``; null if it has no peers."""
        bucketed_queries = materialize(
            with_columns(queries, band=_PRICE_BUCKET_EXPR, listings="0L")
        )
        bucket_prices = Lookup.of(
            bucketed_queries.select(*_BUCKET_KEYS).distinct()
        ).join(self.prices, _BUCKET_KEYS, "semi")
        ranked = running_totals(
            union([bucketed_queries, bucket_prices]),
            "price_per_sqm",
            _BUCKET_KEYS,
            near=RunningTotal("listings"),
        )
        lower_buckets_total = "aggregate(bands, 0L, (sum, other) -> sum + IF(other.band < band, other.listings, 0))"
        ranked_queries = self.bands.join(ranked.filter("listings = 0"), ["peers"])
        return ranked_queries.selectExpr(
            *queries.columns, f"({lower_buckets_total} + near_upto) / total AS share"
        )
