"""Market summary tables. All medians and quantiles are exact unless the function name says otherwise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, PRICING_STATUSES, TIERS, CleaningRules
from askline.functions.sql import array, number, text, string_array
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    create_local_df,
    select_columns,
    row_count,
    union,
)
from askline.operators.lookup import Lookup
from askline.operators.quantiles import Quantile, median, summarize
from askline.operators.ranking import number_rows, top_n_per_group
from askline.schemas import FEATURES

DESCRIBED_MEASURES = (
    "price_egp",
    "area_sqm",
    "price_per_sqm",
    "bedrooms_num",
    "bathrooms_num",
)
CORRELATED_MEASURES = (
    "price_egp",
    "area_sqm",
    "bedrooms_num",
    "bathrooms_num",
    "listing_age_days",
)
# Minimum listing counts for a town to be ranked in the report and on the dashboard.
REPORT_MIN_TOWN_LISTINGS = 50
DASHBOARD_MIN_TOWN_LISTINGS = 30

MEDIAN_MEASURES = {
    "listings": "count(*)",
    "median_price": median("price_egp"),
    "median_price_per_sqm": median("price_per_sqm"),
    "median_area": median("area_sqm"),
}
_VOLUME_AND_PRICE_MEASURES = {
    "listings": "count(*)",
    "median_price": median("price_egp"),
    "mean_price": "avg(price_egp)",
    "median_price_per_sqm": median("price_per_sqm"),
    "median_area": median("area_sqm"),
}
SUBMARKET_MEASURES = {
    "listings": "count(*)",
    "median_price": median("price_egp"),
    "median_price_per_sqm": median("price_per_sqm"),
    "type_count": "count(DISTINCT property_type)",
}


def describe(
    listings: DataFrame, measures: Sequence[str] = DESCRIBED_MEASURES
) -> DataFrame:
    """Return one row per measure with its count, mean, sample standard deviation, min, max and seven quantiles."""

    def build_stat_exprs(measure: str) -> dict[str, str | Quantile]:
        return {
            "records": f"count({measure})",
            "mean_value": f"avg({measure})",
            "std_value": f"stddev_samp({measure})",
            "min_value": f"CAST(min({measure}) AS DOUBLE)",
            **{
                f"p{percent:02}": Quantile(measure, percent / 100)
                for percent in (1, 5, 25, 50, 75, 95, 99)
            },
            "max_value": f"CAST(max({measure}) AS DOUBLE)",
        }

    wide_stats = summarize(
        listings,
        **{
            f"{m}_{name}": expr
            for m in measures
            for name, expr in build_stat_exprs(m).items()
        },
    )
    return explode_variants(
        wide_stats,
        [],
        (
            {
                "measure": text(m),
                **{name: f"{m}_{name}" for name in build_stat_exprs(m)},
            }
            for m in measures
        ),
    )


def by_property_type(listings: DataFrame) -> DataFrame:
    """Aggregate volume and prices by property type, ranked by descending median price per sqm."""
    summary = summarize(listings, ["property_type"], **_VOLUME_AND_PRICE_MEASURES)
    return number_rows(
        summary,
        ["median_price_per_sqm DESC", "property_type"],
        at_most=row_count(listings),
    )


def by_location(listings: DataFrame) -> DataFrame:
    """Aggregate volume and prices by region and town, ranked by descending listing count."""
    group_cols = ["market_region", "town"]
    summary = summarize(
        listings,
        group_cols,
        **_VOLUME_AND_PRICE_MEASURES,
        type_count=SUBMARKET_MEASURES["type_count"],
    )
    return number_rows(
        summary,
        ["listings DESC", "median_price_per_sqm DESC", *group_cols],
        at_most=row_count(listings),
    )


def by_submarket(listings: DataFrame) -> DataFrame:
    """Aggregate volume and prices by town and submarket or compound, ranked by descending listing count."""
    group_cols = ["town", "submarket_or_compound"]
    summary = summarize(listings, group_cols, **SUBMARKET_MEASURES)
    return number_rows(
        summary, ["listings DESC", *group_cols], at_most=row_count(listings)
    )


def by_tier(tiered: DataFrame) -> DataFrame:
    """Compute the listing count, share and medians for all four tiers. Empty tiers have null metrics."""
    all_tiers = create_local_df(tiered.sparkSession, zip(TIERS), "market_tier string")
    tier_stats = summarize(tiered, ["market_tier"], **MEDIAN_MEASURES)
    summary = aggregate(
        union([all_tiers, tier_stats]),
        ["market_tier"],
        **{name: f"max({name})" for name in MEDIAN_MEASURES},
    )
    return summary.selectExpr(
        "market_tier",
        f"array_position({string_array(TIERS)}, market_tier) AS list_rank",
        *MEDIAN_MEASURES,
        f"try_divide(listings, {row_count(tiered)}) AS share",
    )


def missing_features(
    listings: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the null count and null rate of each model feature, ranked by descending null count."""
    null_counts = aggregate(
        listings,
        _records="count(*)",
        **{name: f"count_if({name} IS NULL)" for name in features},
    )
    variants = (
        {
            "feature": text(name),
            "missing_rows": name,
            "missing_share": f"try_divide({name}, _records)",
        }
        for name in features
    )
    return number_rows(
        explode_variants(null_counts, [], variants),
        ["missing_rows DESC", "feature"],
        at_most=len(features),
    )


def compute_market_shares(
    scored: DataFrame, dimensions: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Compute the listing count and market share per dimension value. Values in ``dimensions`` always get a row."""
    dimensions = dimensions or {
        "market_region": (),
        "market_tier": TIERS,
        "pricing_status": PRICING_STATUSES,
    }
    zero_counts = create_local_df(
        scored.sparkSession,
        ((name, level, 0) for name, levels in dimensions.items() for level in levels),
        "dimension string, level_name string, listings bigint",
    )
    unpivoted = explode_variants(
        scored,
        [],
        (
            {"dimension": text(name), "level_name": name, "listings": "1L"}
            for name in dimensions
        ),
    )
    counts = aggregate(
        union([zero_counts, unpivoted]),
        ["dimension", "level_name"],
        listings="sum(listings)",
    )
    return with_columns(counts, share=f"listings / {max(row_count(scored), 1)}")


def top_towns_by_price_per_sqm(
    listings: DataFrame,
    min_sizes: Sequence[int] = (REPORT_MIN_TOWN_LISTINGS, DASHBOARD_MIN_TOWN_LISTINGS),
    limit: int = 15,
) -> DataFrame:
    """Return the top towns by median price per sqm for each minimum listing count."""
    measures = {
        name: MEDIAN_MEASURES[name]
        for name in ("listings", "median_price", "median_price_per_sqm")
    }
    town_stats = summarize(listings, ["market_region", "town"], **measures)
    candidates = explode_variants(
        town_stats, ["*"], ({"min_listings": str(size)} for size in min_sizes)
    )
    order = ["median_price_per_sqm DESC", "listings DESC", "market_region", "town"]
    ranked = top_n_per_group(
        candidates.filter("listings >= min_listings"), order, limit, by=["min_listings"]
    )
    return ranked.selectExpr("min_listings", "list_rank", *town_stats.columns)


def overview(
    tiered: DataFrame, locations: DataFrame, property_types: DataFrame
) -> DataFrame:
    """Return one row of market KPIs, with the highest-priced entries of ``by_location`` and ``by_property_type``."""
    kpis = summarize(
        tiered,
        **_VOLUME_AND_PRICE_MEASURES,
        named_submarket_listings="count_if(submarket_or_compound <> 'Unknown')",
        luxury_share="avg(IF(market_tier = 'Luxury', 1, 0))",
    )

    def select_top_priced(summary: DataFrame, name_col: str, alias: str) -> DataFrame:
        top_row = top_n_per_group(summary, ["median_price_per_sqm DESC", name_col], 1)
        return select_columns(
            top_row,
            **{alias: name_col, f"{alias}_price_per_sqm": "median_price_per_sqm"},
        )

    metric_dfs = [
        kpis,
        aggregate(locations, towns="count(DISTINCT town)"),
        select_top_priced(
            locations.filter(f"listings >= {REPORT_MIN_TOWN_LISTINGS}"),
            "town",
            "top_town",
        ),
        select_top_priced(property_types, "property_type", "top_type"),
    ]
    columns = [
        *_VOLUME_AND_PRICE_MEASURES,
        "towns",
        *kpis.columns[-2:],
        *metric_dfs[2].columns,
        *metric_dfs[3].columns,
    ]
    return aggregate(union(metric_dfs), **{name: f"max({name})" for name in columns})


def pivot_town_by_property_type(
    listings: DataFrame,
    towns: int = 20,
    min_cell_size: int = 10,
    rules: CleaningRules = DEFAULTS.cleaning,
) -> DataFrame:
    """Pivot median price per sqm into one column per property type for the towns with the most listings."""
    top_towns = top_n_per_group(
        aggregate(listings, ["town"], listings="count(*)"),
        ["listings DESC", "town"],
        towns,
    )
    top_town_listings = Lookup.of(top_towns.selectExpr("town")).join(
        listings, ["town"], "semi"
    )
    cells = summarize(
        top_town_listings,
        ["town", "property_type"],
        listings="count(*)",
        rate=median("price_per_sqm"),
    )
    pivot_exprs = {
        f"`{property_type.lower().replace(' ', '_')}`": f"max(IF(property_type = {text(property_type)}, rate, NULL))"
        for property_type in rules.property_types
    }
    return aggregate(
        cells.filter(f"listings >= {min_cell_size}"), ["town"], **pivot_exprs
    )


def top_compounds_by_listing_count(
    listings: DataFrame, limit: int = 300, min_size: int = 10
) -> DataFrame:
    """Return the submarkets or compounds with the most listings, grouped by name across towns."""
    compound_col = "submarket_or_compound"
    counts = aggregate(
        listings.filter(f"{compound_col} <> 'Unknown'"),
        [compound_col],
        listings="count(*)",
    )
    return top_n_per_group(
        counts.filter(f"listings >= {min_size}"), ["listings DESC", compound_col], limit
    )


def compute_correlations(
    listings: DataFrame, measures: Sequence[str] = CORRELATED_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of measures, using rows where both are non-null."""
    pairs = list(combinations_with_replacement(measures, 2))
    variants = (
        {"pair": str(i), "x": f"double({a})", "y": f"double({b})"}
        for i, (a, b) in enumerate(pairs)
    )
    observations = explode_variants(listings, [], variants).filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    all_pairs = create_local_df(
        listings.sparkSession, zip(range(len(pairs))), "pair int"
    )
    coefficient = "greatest(-1D, least(1D, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))))"
    upper_triangle = aggregate(
        union([observations, all_pairs]),
        ["pair"],
        records="count(x)",
        correlation=f"IF(min(x) < max(x) AND min(y) < max(y), {coefficient}, NULL)",
    )
    first, second = (f"{string_array(names)}[pair]" for names in zip(*pairs))
    ordered_pairs = (
        f"array_distinct(array(array({first}, {second}), array({second}, {first})))"
    )
    return select_columns(
        with_columns(upper_triangle, names=f"explode({ordered_pairs})"),
        measure_a="names[0]",
        measure_b="names[1]",
        records="records",
        correlation="IF(names[0] = names[1], signum(correlation), correlation)",
    )


def approximate_price_per_sqm_quantiles(
    listings: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate price per sqm quantiles at market, region and town level in a single scan."""
    scopes = (
        {"scope": "'market'", "market_region": "''", "town": "''"},
        {"scope": "'region'", "market_region": "market_region", "town": "''"},
        {"scope": "'town'", "market_region": "market_region", "town": "town"},
    )
    keys = list(scopes[0])
    market_placeholder = create_local_df(
        listings.sparkSession,
        [("market", "", "")],
        ", ".join(f"{key} string" for key in keys),
    )
    percentiles = (5, 25, 50, 75, 95)
    quantiles = aggregate(
        union(
            [explode_variants(listings, ["price_per_sqm"], scopes), market_placeholder]
        ),
        keys,
        listings="count(price_per_sqm)",
        estimates=f"approx_percentile(price_per_sqm, {array(number(p / 100) for p in percentiles)}, {accuracy})",
    )
    return select_columns(
        quantiles,
        *keys,
        "listings",
        **{f"p{p:02}": f"estimates[{i}]" for i, p in enumerate(percentiles)},
    )
