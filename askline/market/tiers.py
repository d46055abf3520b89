"""Market tiers: where a price per square metre stands in the market and in its own segment.

Blending the two percentiles keeps a modest flat in a dear town from counting as luxury.
The segment is the listing's town and type, or its region and type where that is too small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, TierRules
from askline.functions.pricing import tier_columns
from askline.functions.sql import array, number
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    select_columns,
)
from askline.operators.lookup import Lookup
from askline.operators.quantiles import median, summarize
from askline.operators.ranking import RunningTotal, percentile_rank_expr, running_totals

# The columns that decide a listing's tier.
PRICE_GROUP_KEYS = ("market_region", "town", "property_type", "price_per_sqm")
# The sets of listings that a price is ranked in.
PEER_RUNNING_TOTALS = {
    "market": RunningTotal("listings"),
    "town": RunningTotal("listings", ("town", "property_type")),
    "region": RunningTotal("listings", ("market_region", "property_type")),
}

_QUANTILE_BITS = 7
_SKETCH_ACCURACY = 1_000


def count_by_price_group(listings: DataFrame) -> DataFrame:
    """The number of ``listings`` at each price in each place, so that a popular price is one row."""
    return aggregate(listings, PRICE_GROUP_KEYS, listings="count(*)")


def build_tier_lookup(listings: DataFrame, rules: TierRules = DEFAULTS.tiers) -> Lookup:
    """Both exact percentiles, ``tier_score`` and ``market_tier`` for each ``PRICE_CELL``."""
    ranked = running_totals(
        count_by_price_group(listings), "price_per_sqm", **PEER_RUNNING_TOTALS
    )
    in_town = percentile_rank_expr("town")
    in_region = percentile_rank_expr("region")
    in_segment = f"IF(town_total >= {rules.min_segment_size}, {in_town}, {in_region})"
    cells = select_columns(
        ranked,
        *PRICE_GROUP_KEYS,
        global_ppsqm_percentile=percentile_rank_expr("market"),
        segment_ppsqm_percentile=in_segment,
    )
    return Lookup.of(_with_tier(cells, rules))


def assign_tiers(listings: DataFrame, rules: TierRules = DEFAULTS.tiers) -> DataFrame:
    """Add the columns of ``tier_table`` to every listing."""
    return build_tier_lookup(listings, rules).join(listings, PRICE_GROUP_KEYS)


def assign_approximate_tiers(
    listings: DataFrame, rules: TierRules = DEFAULTS.tiers
) -> DataFrame:
    """Like ``assign_tiers``, with percentiles within 0.01 and no ranking of the listings.

    Each set is sketched as 127 evenly spaced quantiles, among which a listing finds its place.
    """
    sets = (
        {"peers": "'market'", "place": "''", "kind": "''"},
        {"peers": "'town'", "place": "town", "kind": "property_type"},
        {"peers": "'region'", "place": "market_region", "kind": "property_type"},
    )
    steps = 2**_QUANTILE_BITS
    shares = array(number(step / steps) for step in range(1, steps))
    sketches = aggregate(
        explode_variants(listings, ["price_per_sqm"], sets),
        ["peers", "place", "kind"],
        listings="count(*)",
        knots=f"approx_percentile(price_per_sqm, {shares}, {_SKETCH_ACCURACY})",
    )
    knots = Lookup.of(
        sketches.filter(f"peers <> 'town' OR listings >= {rules.min_segment_size}")
    )
    market = knots.frame.filter("peers = 'market'").first()
    towns = knots.part(
        "peers = 'town'", town="place", property_type="kind", _town="knots"
    )
    regions = knots.part(
        "peers = 'region'", market_region="place", property_type="kind", _region="knots"
    )
    joined = regions.join(
        towns.join(listings, ["town", "property_type"]),
        ["market_region", "property_type"],
    )

    searches = {
        f"_{scope}_{side}": (values, comparison)
        for scope, values in (
            (
                "global",
                f"CAST({array(map(number, market['knots'] if market else [None]))} AS ARRAY<DOUBLE>)",
            ),
            ("segment", "coalesce(_town, _region)"),
        )
        for side, comparison in (("below", "<"), ("upto", "<="))
    }
    # A binary search, one bit of each count per step, which stays in generated code.
    joined = with_columns(joined, **dict.fromkeys(searches, "0"))
    for stride in (2**bit for bit in reversed(range(_QUANTILE_BITS))):
        advances = {
            found: f"{found} + IF(get({values}, {found} + {stride - 1}) {comparison} price_per_sqm, {stride}, 0)"
            for found, (values, comparison) in searches.items()
        }
        joined = with_columns(joined, **advances)
    percentiles = {
        f"{scope}_ppsqm_percentile": f"(_{scope}_below + _{scope}_upto + 1) / {2 * steps}D"
        for scope in ("global", "segment")
    }
    return _with_tier(select_columns(joined, *listings.columns, **percentiles), rules)


def rank_towns(listings: DataFrame, rules: TierRules = DEFAULTS.tiers) -> DataFrame:
    """Each town's percentile by median price per square metre, and whether it is a luxury location."""
    towns = summarize(
        listings,
        ["town"],
        listings="count(*)",
        median_price_per_sqm=median("price_per_sqm"),
    )
    percentile = percentile_rank_expr("towns")
    is_top = f"{percentile} >= {number(rules.top_town_percentile)}"
    return select_columns(
        running_totals(towns, "median_price_per_sqm", towns=RunningTotal()),
        *towns.columns,
        town_percentile=percentile,
        luxury_location_indicator=f"IF({is_top}, 'Top-quartile town', 'Other town')",
    )


def _with_tier(frame: DataFrame, rules: TierRules) -> DataFrame:
    return with_columns(
        frame,
        **tier_columns("global_ppsqm_percentile", "segment_ppsqm_percentile", rules),
    )
