"""Evaluate all saved dashboard views in one batch.

A view is a row of list filters and range bounds. Views are grouped by the property types they allow.
Each listing is evaluated once against the views for its type and staged with the ids of the views it matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, CleaningRules
from askline.functions.sql import all_of, number, text, string_array
from askline.market.summaries import (
    SUBMARKET_MEASURES,
    MEDIAN_MEASURES,
    top_compounds_by_listing_count,
)
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    collect_single_row,
    select_columns,
    row_count,
)
from askline.operators.lookup import Lookup
from askline.operators.quantiles import Quantile, median, summarize
from askline.operators.ranking import number_rows, sample_rows, top_n_per_group
from askline.sources.workspace import materialize, stage

OPPORTUNITY_ORDER = ("round(opportunity_magnitude, 9) DESC", "source_order")

# Maps each dashboard facet to the parent facet that filters its options.
_FACET_PARENT_COLUMNS = {
    "market_region": "''",
    "town": "market_region",
    "district": "town",
    "submarket_or_compound": "town",
    "property_type": "''",
    "furnished": "''",
    "payment_method": "''",
    "completion_status": "''",
    "listing_level": "''",
}
_VIEWS_PER_BATCH = 1_000
_LOCATION_FILTERS = {"regions": "market_region", "towns": "town"}
_RANGE_FILTERS = {"area": "area_sqm", "price": "price_egp"}
_BOUND_COLUMNS = tuple(
    f"{name}_{suffix}" for name in _RANGE_FILTERS for suffix in ("min", "max")
)


def build_facets(listings: DataFrame) -> DataFrame:
    """Return each facet's options and listing counts per parent value, ranked alphabetically."""
    variants = (
        {"dimension": text(name), "parent_name": parent, "level_name": name}
        for name, parent in _FACET_PARENT_COLUMNS.items()
    )
    counts = aggregate(
        explode_variants(listings, [], variants),
        ["dimension", "parent_name", "level_name"],
        listings="count(*)",
    )
    return number_rows(counts, ["level_name"], by=["dimension", "parent_name"])


def with_default_bounds(views: DataFrame, listings: DataFrame) -> DataFrame:
    """Fill missing lower bounds with the market minimum and missing upper bounds with its 0.99 quantile."""
    measures = {}
    for name, column in _RANGE_FILTERS.items():
        measures |= {
            f"{name}_min": f"min({column})",
            f"{name}_max": Quantile(column, 0.99),
        }
    defaults = collect_single_row(summarize(listings, **measures))
    return with_columns(
        views,
        **{
            bound: f"coalesce(nanvl({bound}, NULL), {number(defaults[bound])})"
            for bound in _BOUND_COLUMNS
        },
    )


def matching_listings(
    bounded_views: DataFrame,
    tiered: DataFrame,
    rules: CleaningRules = DEFAULTS.cleaning,
) -> DataFrame:
    """Return each listing's type, area and prices once per matching view from ``with_default_bounds``."""
    list_filters = {**_LOCATION_FILTERS, "tiers": "market_tier"}
    range_conditions = [
        f"{column} BETWEEN view.{name}_min AND view.{name}_max"
        for name, column in _RANGE_FILTERS.items()
    ]
    view_filters = bounded_views.selectExpr(
        "filter_id", "property_types", *list_filters, *_BOUND_COLUMNS
    )
    output_cols = [
        "source_order",
        "property_type",
        "price_per_sqm",
        *_RANGE_FILTERS.values(),
    ]
    return _match_rows_to_views(
        view_filters,
        tiered,
        [*_list_filter_conditions(list_filters), *range_conditions],
        rules,
        output_cols,
    )


def compute_view_kpis(
    bounded_views: DataFrame,
    tiered: DataFrame,
    rules: CleaningRules = DEFAULTS.cleaning,
) -> DataFrame:
    """Return each view's bounds with the count and medians of its matching listings."""
    kpis = summarize(
        matching_listings(bounded_views, tiered, rules),
        ["filter_id"],
        **MEDIAN_MEASURES,
    )
    views_with_kpis = bounded_views.selectExpr("filter_id", *_BOUND_COLUMNS).join(
        kpis, "filter_id", "left"
    )
    return with_columns(views_with_kpis, listings="coalesce(listings, 0)")


def top_priced_listings_per_view(
    bounded_views: DataFrame,
    tiered: DataFrame,
    limit: int = 200,
    rules: CleaningRules = DEFAULTS.cleaning,
) -> DataFrame:
    """Return the highest-priced matching listings for each view."""
    matches = matching_listings(bounded_views, tiered, rules).selectExpr(
        "filter_id", "source_order", "price_egp"
    )
    top_matches = top_n_per_group(
        matches, ["price_egp DESC", "source_order"], limit, by=["filter_id"]
    )
    # Join the remaining columns back only for the top-ranked rows.
    return Lookup.of(top_matches.drop("price_egp")).join(
        tiered, ["source_order"], "inner"
    )


def sample_map_points(
    views: DataFrame,
    listings: DataFrame,
    sample_size: int = 3_000,
    seed: int = 42,
    rules: CleaningRules = DEFAULTS.cleaning,
) -> DataFrame:
    """Uniformly sample the geocoded listings matching each view's location filters and add the sample's centre."""
    view_filters = select_columns(
        views, "filter_id", *_LOCATION_FILTERS, property_types=string_array([])
    )
    candidates = _match_rows_to_views(
        view_filters,
        listings.filter("lat IS NOT NULL AND lon IS NOT NULL"),
        _list_filter_conditions(_LOCATION_FILTERS),
        rules,
    )
    points = materialize(
        sample_rows(candidates, sample_size, "source_order", seed, by=["filter_id"])
    )
    centres = summarize(
        points, ["filter_id"], centre_lat=median("lat"), centre_lon=median("lon")
    )
    return points.join(centres, "filter_id")


def build_compound_comparison(views: DataFrame, scored: DataFrame) -> DataFrame:
    """Compare the compounds selected in each view. A null selection defaults to the top three by listing count."""
    compound_col = "submarket_or_compound"
    default_compounds = string_array(
        row[compound_col]
        for row in top_compounds_by_listing_count(scored, limit=3).collect()
    )
    selections = select_columns(
        views,
        "filter_id",
        **{
            compound_col: f"explode(array_distinct(coalesce(compounds, {default_compounds})))"
        },
    )
    selections = selections.filter(f"{compound_col} <> 'Unknown'")
    compound_stats = summarize(
        Lookup.of(selections.selectExpr(compound_col).distinct()).join(
            scored, [compound_col], "semi"
        ),
        [compound_col],
        **SUBMARKET_MEASURES,
        luxury_share="avg(IF(market_tier = 'Luxury', 1, 0))",
        median_fair_price=median("predicted_fair_price"),
    )
    # Window partitions stay small: each holds only the compounds selected in one view.
    is_leader = f"row_number() OVER (PARTITION BY filter_id ORDER BY median_price_per_sqm DESC, {compound_col}) = 1"
    return select_columns(
        selections.join(compound_stats, compound_col),
        "filter_id",
        *compound_stats.columns,
        is_leader=is_leader,
    )


def matching_opportunities(
    views: DataFrame, opportunities: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Return each opportunity once per view that matches its status, confidence and property type.

    Null ``statuses`` defaults to Underpriced and Overpriced, and null ``confidences`` to High and Medium.
    An empty list for either matches nothing.
    """
    view_filters = select_columns(
        views,
        "filter_id",
        "property_types",
        statuses=f"coalesce(statuses, {string_array(['Underpriced', 'Overpriced'])})",
        confidences=f"coalesce(confidences, {string_array(['High', 'Medium'])})",
    )
    conditions = [
        "array_contains(view.statuses, pricing_status)",
        "array_contains(view.confidences, model_confidence)",
    ]
    return _match_rows_to_views(view_filters, opportunities, conditions, rules)


def top_opportunities_per_view(matches: DataFrame, limit: int = 500) -> DataFrame:
    """Return the most mispriced listings from ``matching_opportunities`` for each view."""
    return top_n_per_group(matches, OPPORTUNITY_ORDER, limit, by=["filter_id"])


def _list_filter_conditions(list_filters: Mapping[str, str]) -> list[str]:
    """Build a SQL predicate for each list filter. A null or empty list matches all rows."""
    return [
        f"coalesce(array_size(view.{name}), 0) = 0 OR array_contains(view.{name}, {column})"
        for name, column in list_filters.items()
    ]


def _match_rows_to_views(
    view_filters: DataFrame,
    df: DataFrame,
    conditions: list[str],
    rules: CleaningRules,
    output_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``filter_id`` and ``output_cols`` (all by default) for each row and ``view`` pair meeting ``conditions``."""
    output_cols = output_cols or df.columns
    property_types = f"IF(size(property_types) > 0, array_distinct(property_types), {string_array(rules.property_types)})"
    # Each batch is collected into a single array value, so hash views into batches to limit its size.
    batch_id = (
        f"pmod(xxhash64(filter_id), {row_count(view_filters) // _VIEWS_PER_BATCH + 1})"
    )
    views_by_type = select_columns(
        view_filters,
        view="struct(*)",
        bundle=batch_id,
        property_type=f"explode({property_types})",
    )
    view_batches = aggregate(
        views_by_type.dropna(subset="property_type"),
        ["property_type", "bundle"],
        views="collect_list(view)",
    )
    matching_ids = f"filter(views, view -> {all_of(conditions)}).filter_id"
    evaluated = stage(
        select_columns(
            Lookup.of(view_batches).join(df, ["property_type"], "inner"),
            *output_cols,
            filter_ids=matching_ids,
        )
    )
    return evaluated.selectExpr("explode(filter_ids) AS filter_id", *output_cols)
