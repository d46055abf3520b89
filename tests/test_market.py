import pytest

from askline.config import DEFAULTS
from askline.functions.pricing import confidence, pricing_status, tier_columns
from askline.market import summaries, views
from askline.market.charts import box_stats
from askline.market.cleaning import clean_listings
from askline.market.marts import convert_to_usd
from askline.market.tiers import assign_tiers
from askline.operators.frames import create_local_df
from tests.builders import NAN, collect_column, rows, scrape, table

FILTER_SCHEMA = {
    "filter_id": "bigint",
    **dict.fromkeys(["regions", "towns", "property_types", "tiers"], "array<string>"),
    **dict.fromkeys(["area_min", "area_max", "price_min", "price_max"], "double"),
}


def test_tied_prices_share_a_percentile(spark, either_size):
    tiered_df = assign_tiers(
        clean_listings(
            scrape(spark, ({"price_egp": price * 1e5} for price in (10, 20, 20, 40)))
        )
    )
    assert collect_column(tiered_df, "global_ppsqm_percentile") == [
        0.25,
        0.625,
        0.625,
        1,
    ]
    assert collect_column(tiered_df, "market_tier") == [
        "Affordable",
        "Upper-mid",
        "Upper-mid",
        "Luxury",
    ]
    assert collect_column(summaries.by_tier(tiered_df), "share", "list_rank") == [
        0.25,
        None,
        0.5,
        0.25,
    ]


@pytest.mark.parametrize(("town_size", "percentile"), [(29, 29 / 39), (30, 1)])
def test_small_segment_is_ranked_in_its_region(spark, town_size, percentile):
    adverts = [{"price_egp": 3e6 - n} for n in range(town_size)] + [
        {"town": "Brook", "price_egp": 9e6}
    ] * 10
    assert (
        collect_column(
            assign_tiers(clean_listings(scrape(spark, adverts))),
            "segment_ppsqm_percentile",
        )[0]
        == percentile
    )


def test_score_on_threshold_maps_to_lower_tier(spark):
    scores = create_local_df(
        spark, enumerate([0.25, 0.5, 0.75, 0.751, None]), "id int, share double"
    )
    tier_expr = tier_columns("share", "share", DEFAULTS.tiers)["market_tier"]
    assert collect_column(scores, tier_expr, "id") == [
        "Affordable",
        "Mid-market",
        "Upper-mid",
        "Luxury",
        None,
    ]


def test_fair_price_bounds_are_inclusive(spark):
    prices = [
        (99.0, 100.0, 200.0),
        (100.0, 100 + 1e-10, 200.0),
        (200.0, 100.0, 200.0),
        (201.0, 100.0, 200.0),
        (300.0,),
    ]
    priced_df = create_local_df(
        spark,
        prices,
        "price_egp double, lower_fair_price double, upper_fair_price double",
    )
    fair = "Fairly priced"
    assert collect_column(priced_df, pricing_status(), "price_egp") == [
        "Underpriced",
        fair,
        fair,
        "Overpriced",
        fair,
    ]


def test_confidence_levels(spark):
    cases = {
        (100, 0): "High",
        (100, 1): "Medium",
        (30, 1): "Medium",
        (29, 0): "Low",
        (100, 2): "Low",
    }
    counts = create_local_df(spark, cases, "support int, doubts int")
    labelled_rows = rows(
        counts,
        "support",
        "doubts",
        confidence("support", "doubts", DEFAULTS.confidence),
    )
    assert {row[:2]: row[2] for row in labelled_rows} == cases


def test_correlation_requires_two_non_constant_columns(spark):
    adverts = [
        {"area_value": area, "price_egp": area * 3e4, "bathrooms": None}
        for area in (50.0, 70.0, 110.0)
    ]
    matrix = {
        row[:2]: row[2:]
        for row in rows(
            summaries.compute_correlations(clean_listings(scrape(spark, adverts)))
        )
    }
    assert len(matrix) == 25
    assert (
        matrix["area_sqm", "price_egp"]
        == matrix["price_egp", "area_sqm"]
        == (3, pytest.approx(1))
    )
    assert matrix["bedrooms_num", "bedrooms_num"] == (3, None)
    assert matrix["price_egp", "bathrooms_num"] == (0, None)


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    df = create_local_df(
        spark,
        [*(("far", x) for x in (1.0, 1.0, 1.0, 101.0)), ("one", 5.0)],
        "name string, x double",
    )
    assert rows(box_stats(df, "x", ["name"])) == [
        ("far", 4, 1, 1, 1, 26, 26),
        ("one", 1, 5, 5, 5, 5, 5),
    ]


def test_view_filters_handle_edge_case_lists_and_bounds(spark, either_size):
    tiered_df = assign_tiers(clean_listings(scrape(spark, [{}, {}, {"town": "Brook"}])))
    view_filters = [
        {"towns": [], "area_max": NAN},
        {
            "towns": ["Ashby", "Ashby", None],
            "property_types": ["Apartment", "Apartment", None],
        },
        {"towns": [None]},
        {"property_types": ["apartment"]},
        {"area_min": 200.0, "area_max": 50.0},
    ]
    saved_views = table(
        spark,
        FILTER_SCHEMA,
        ({"filter_id": n, **view} for n, view in enumerate(view_filters)),
    )
    kpis = views.compute_view_kpis(
        views.with_default_bounds(saved_views, tiered_df), tiered_df
    )
    assert collect_column(kpis, "listings", "filter_id") == [3, 2, 0, 0, 0]


def test_view_matches_are_materialized(spark, tight_limits, capsys):
    tiered_df = assign_tiers(clean_listings(scrape(spark, [{}, {"town": "Brook"}])))
    saved_views = table(
        spark, FILTER_SCHEMA, [{"filter_id": 1}, {"filter_id": 2, "towns": ["Brook"]}]
    )
    matches = views.matching_listings(
        views.with_default_bounds(saved_views, tiered_df), tiered_df
    )
    assert rows(matches, "filter_id", "source_order") == [(1, 0), (1, 1), (2, 1)]
    matches.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan and "title" not in plan


def test_usd_conversion_only_changes_currency_columns(spark):
    metrics = create_local_df(
        spark, [(96.0, 0.5, 100.0)], "mae_egp double, mape double, area_sqm double"
    )
    assert convert_to_usd(metrics).first().asDict() == {
        "mae_usd": 2,
        "mape": 0.5,
        "area_sqm": 100,
    }
    with pytest.raises(ValueError):
        convert_to_usd(metrics, 0)
