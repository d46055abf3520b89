"""Edge cases with hand-computed expectations: ties, boundary values, and null, NaN and empty values."""

import math

import pytest

from askline.market import charts, summaries, views
from askline.market.cleaning import clean_listings
from askline.market.tiers import rank_towns
from askline.models import evaluation
from askline.models.encoding import CategoryEncoder
from askline.models.profile import QuantileRange, TrainingProfile
from askline.operators.frames import with_columns, create_local_df
from askline.quality import issues, profile
from askline.sources.workspace import stage
from askline.valuation.subjects import with_warnings
from tests.builders import NAN, collect_column, rows, scrape

PRICED_SCHEMA = "price_egp double, predicted_fair_price double, town string"


def collect_by_key(df, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


@pytest.fixture(scope="module")
def dirty(spark):
    duplicate = {
        "listing_id": "A",
        "title": "b",
        "reference": "R1",
        "internal_id": "7.0",
        "agent_name": "Made Up",
    }
    invalid_adverts = [
        {
            "listing_id": "",
            "title": "",
            "price_egp": NAN,
            "bedrooms": "studio",
            "internal_id": "7",
            "reference": "R1",
        },
        {
            "listing_id": "",
            "title": None,
            "price_egp": 0.0,
            "bedrooms": "7+",
            "category": "",
            "detail_url": "ftp://x",
        },
        {
            "title": "🙂 é ",
            "price_egp": -5.0,
            "bedrooms": None,
            "category": "BUY",
            "listed_date": "2025-02-30",
        },
    ]
    return stage(scrape(spark, [duplicate, duplicate, *invalid_adverts]))


@pytest.fixture(scope="module")
def market(spark):
    """Build four towns with 50, 30, 29 and 1 listings of 100 sqm, in ascending order of price."""
    groups = [
        (40, "Ashby", 1e6, "Apartment", None),
        (10, "Ashby", 1e6, "Villa", "Elm Park"),
        (21, "Brook", 2e6, "Apartment", None),
        (9, "Brook", 2e6, "Villa", "Ash Park"),
        (29, "Cliff", 3e6, "Chalet", None),
        (1, "Dale", 4e6, "Chalet", "Ash Park"),
    ]
    columns = ("town", "price_egp", "property_type", "subdistrict")
    return stage(
        clean_listings(
            scrape(
                spark,
                [
                    dict(zip(columns, values))
                    for size, *values in groups
                    for _ in range(size)
                ],
            )
        )
    )


def test_column_profile_counts_null_nan_and_empty_as_missing(dirty):
    profiles = collect_by_key(profile.column_profile(dirty), "column_name")
    metrics = (
        "missing_count",
        "missing_pct",
        "unique_count",
        "is_constant",
        "max_length",
        "examples",
    )
    assert [
        tuple(profiles[name][metric] for metric in metrics)
        for name in ("title", "price_egp", "agent_name", "rera")
    ] == [
        (2, 40, 2, False, 4, "b | 🙂 é "),
        (1, 20, 3, False, None, None),
        (3, 60, 1, True, 7, None),
        (5, 100, 0, True, 0, None),
    ]


def test_value_counts_preserve_case_and_break_ties_by_code_point(dirty):
    assert rows(
        profile.value_counts(dirty, ["category"]), "list_rank", "cell_value", "records"
    ) == [
        (1, "buy", 3),
        (2, "<MISSING>", 1),
        (3, "BUY", 1),
    ]


def test_value_ranges_skip_nan_and_invalid_dates(dirty):
    ranges = collect_by_key(profile.value_ranges(dirty), "column_name")
    assert (
        ranges["price_egp"].min_number,
        ranges["price_egp"].max_number,
        ranges["price_egp"].nonmissing,
    ) == (-5, 3e6, 4)
    assert (
        ranges["listed_date"].nonmissing,
        ranges["lat"].nonmissing,
        ranges["lat"].max_number,
    ) == (4, 0, None)


def test_duplicate_key_profile_ignores_empty_keys_and_normalizes_ids(dirty):
    assert rows(profile.profile_duplicate_keys(dirty)) == [
        ("detail_url", 0, 0, 0),
        ("internal_id", 1, 3, 2),
        ("listing_id", 1, 2, 1),
        ("reference", 1, 3, 2),
        ("whole_row", 1, 2, 1),
    ]


def test_quality_metrics_and_issues_report_defect_counts(dirty):
    counts = dict(rows(issues.quality_metrics(dirty)))
    metrics = (
        "rows",
        "missing_price_egp",
        "nonpositive_price",
        "malformed_urls",
        "invalid_listed_date",
    )
    assert [counts[name] for name in metrics] == [5, 1, 2, 1, 1]
    issues_by_id = collect_by_key(issues.list_issues(dirty), "issue_id")
    assert [
        issues_by_id[issue_id][2:4] for issue_id in ("Q002", "Q003", "Q004", "Q005")
    ] == [(2, 40), (3, 60), (3, 60), (0, 0)]
    constant_columns = issues_by_id["Q010"].constant_columns.split(", ")
    assert {"rera", "town", "agent_name"} <= set(
        constant_columns
    ) and "category" not in constant_columns


def test_location_labels_and_flags(spark):
    adverts = [
        {"town": " Madinaty\t", "subdistrict": "East COMPOUNDS", "is_premium": True},
        {"town": "madinaty", "subdistrict": "Palm Compound", "is_premium": False},
        {"town": None, "subdistrict": "\xa0", "lat": NAN},
    ]
    listings = clean_listings(scrape(spark, adverts))
    assert rows(
        listings,
        "source_order",
        "new_city_indicator",
        "compound_status",
        "is_premium",
        "lat",
    ) == [
        (0, "New city", "Broad/standalone", 1, None),
        (1, "Established/other", "Named submarket/compound", 0, None),
        (2, "Established/other", "Broad/standalone", 0, None),
    ]


def test_statistics_interpolate_and_skip_nulls(spark):
    df = create_local_df(
        spark, [(1.0, 5.0), (2.0,), (3.0,), (10.0,), ()], "x double, y double"
    )
    x_stats, y_stats = summaries.describe(df, ["x", "y"]).orderBy("measure").collect()
    assert x_stats[1:] == pytest.approx(
        (4, 4, math.sqrt(50 / 3), 1, 1.03, 1.15, 1.75, 2.5, 4.75, 8.95, 9.79, 10)
    )
    assert (y_stats.records, y_stats.std_value, y_stats.p99) == (1, None, 5)
    assert rows(summaries.missing_features(df, ["x", "y"])) == [
        ("x", 1, 0.2, 2),
        ("y", 4, 0.8, 1),
    ]


def test_town_on_top_quartile_boundary_is_a_luxury_location(market):
    assert rows(rank_towns(market), "town_percentile", "luxury_location_indicator") == [
        (0.25, "Other town"),
        (0.5, "Other town"),
        (0.75, "Top-quartile town"),
        (1, "Top-quartile town"),
    ]


def test_type_and_submarket_rankings_break_ties_by_name(market):
    assert rows(
        summaries.by_property_type(market),
        "list_rank",
        "property_type",
        "listings",
        "median_price",
    ) == [
        (1, "Chalet", 30, 3e6),
        (2, "Apartment", 61, 1e6),
        (3, "Villa", 19, 1e6),
    ]
    assert collect_column(summaries.by_submarket(market), "listings", "list_rank") == [
        40,
        29,
        21,
        10,
        9,
        1,
    ]
    assert rows(summaries.top_compounds_by_listing_count(market)) == [
        ("Ash Park", 10, 1),
        ("Elm Park", 10, 2),
    ]


def test_minimum_sizes_are_inclusive(market):
    assert rows(
        summaries.top_towns_by_price_per_sqm(market),
        "min_listings",
        "list_rank",
        "town",
    ) == [
        (30, 1, "Brook"),
        (30, 2, "Ashby"),
        (50, 1, "Ashby"),
    ]
    pivot_df = summaries.pivot_town_by_property_type(market, towns=2)
    assert rows(pivot_df, "town", "apartment", "villa") == [
        ("Ashby", 1e4, 1e4),
        ("Brook", 2e4, None),
    ]
    tables = (
        with_columns(market, market_tier="'Luxury'"),
        summaries.by_location(market),
        summaries.by_property_type(market),
    )
    assert rows(
        summaries.overview(*tables),
        "top_town",
        "top_type",
        "named_submarket_listings",
        "towns",
    ) == [("Ashby", "Chalet", 20, 4)]


def test_shares_include_requested_empty_levels_and_facets_are_grouped_by_parent(market):
    shares = summaries.compute_market_shares(
        market.filter("town > 'C'"), {"town": ["Nowhere"]}
    )
    assert rows(shares, "level_name", "share") == [
        ("Cliff", 29 / 30),
        ("Dale", 1 / 30),
        ("Nowhere", 0),
    ]
    facets = views.build_facets(market).filter(
        "dimension = 'submarket_or_compound' AND parent_name IN ('Brook', 'Dale')"
    )
    assert rows(facets.drop("dimension")) == [
        ("Brook", "Ash Park", 9, 1),
        ("Brook", "Unknown", 21, 2),
        ("Dale", "Ash Park", 1, 1),
    ]


def test_null_filter_list_uses_default_and_empty_list_matches_nothing(spark):
    array_fields = ", ".join(
        f"{name} array<string>"
        for name in ("statuses", "confidences", "property_types")
    )
    filter_rows = [(1,), (2, []), (3, None, ["Low"], []), (4, None, None, ["Villa"])]
    saved_views = create_local_df(spark, filter_rows, f"filter_id int, {array_fields}")
    opportunity_rows = [
        (7, 0.5, "Overpriced", "High", "Villa"),
        (6, 0.5, "Underpriced", "Medium", "Chalet"),
        (5, 9.0, "Overpriced", "Low", "Villa"),
    ]
    label_fields = (
        "pricing_status string, model_confidence string, property_type string"
    )
    opportunities = create_local_df(
        spark,
        opportunity_rows,
        f"source_order int, opportunity_magnitude double, {label_fields}",
    )
    ranked_df = views.top_opportunities_per_view(
        views.matching_opportunities(saved_views, opportunities)
    )
    assert rows(ranked_df, "filter_id", "list_rank", "source_order") == [
        (1, 1, 6),
        (1, 2, 7),
        (3, 1, 5),
        (4, 1, 7),
    ]


def test_compound_comparison_groups_by_name_and_excludes_unknown(spark, market):
    scored_df = with_columns(
        market,
        market_tier="IF(town = 'Dale', 'Luxury', 'Affordable')",
        predicted_fair_price="price_egp",
    )
    filter_rows = [
        (1, None),
        (2, ["Elm Park", "Elm Park", "Unknown", None, "Nowhere"]),
        (3, []),
    ]
    result = views.build_compound_comparison(
        create_local_df(spark, filter_rows, "filter_id int, compounds array<string>"),
        scored_df,
    )
    assert rows(
        result,
        "filter_id",
        "submarket_or_compound",
        "type_count",
        "luxury_share",
        "is_leader",
    ) == [
        (1, "Ash Park", 2, 0.1, True),
        (1, "Elm Park", 1, 0, False),
        (2, "Elm Park", 1, 0, True),
    ]


def test_error_metrics(spark):
    priced_df = create_local_df(
        spark,
        [(100.0, 150.0, "A"), (200.0, 200.0, "A"), (300.0, 200.0, "B")],
        PRICED_SCHEMA,
    )
    expected = (
        3,
        50,
        math.sqrt(12_500 / 3),
        1 - 12_500 / 20_000,
        50,
        (1 / 2 + 1 / 3) / 3,
        0.8 / 3,
    )
    assert tuple(evaluation.compute_error_metrics(priced_df).first()) == pytest.approx(
        expected
    )
    assert evaluation.compute_error_metrics(priced_df.limit(1)).first().r2 is None
    slice_errors = evaluation.errors_by_slice(priced_df, ["town"])
    assert rows(slice_errors) == [
        ("town", "A", 2, 25, 25, 0.25),
        ("town", "B", 1, 100, 100, 1 / 3),
    ]


def test_outlier_trimming_keeps_values_equal_to_the_larger_quantile(spark, market):
    priced_df = create_local_df(
        spark, [(1.0, 4.0), (2.0, 3.0), (3.0, 9.0)], PRICED_SCHEMA
    )
    assert rows(evaluation.trim_price_outliers(priced_df, 0.5), "price_egp", "cap") == [
        (1, 4),
        (2, 4),
    ]
    chalet_stats = charts.rate_boxes(market).filter("property_type = 'Chalet'")
    assert rows(chalet_stats, "scope", "listings") == [
        ("compound", 1),
        ("type", 30),
        ("type_trimmed", 29),
    ]


def test_ordinals_use_code_point_order_and_rare_levels_share_a_one_hot_index(market):
    codes = CategoryEncoder.fit(
        market.filter("town <> 'Brook'"), min_level_rows=29
    ).long_codes(market, ["town"])
    assert sorted(
        set(
            rows(
                codes.filter("feature = 'town'"),
                "town",
                "ordinal_index",
                "one_hot_index",
            )
        )
    ) == [
        ("Ashby", 0, 0),
        ("Brook", -1, None),
        ("Cliff", 1, 1),
        ("Dale", 2, 2),
    ]


def test_training_range_bounds_are_inclusive(spark):
    train_profile = TrainingProfile.fit(
        clean_listings(scrape(spark, ({"area_value": 100.0 + n} for n in range(101))))
    )
    assert train_profile.ranges["area_sqm"] == QuantileRange(101, 101, 199)
    adverts = [
        {"area_value": 101.0},
        {"area_value": 199.5},
        {"bedrooms": None},
        {"area_value": 199.0, "town": "Brook"},
    ]
    listings = train_profile.with_confidence(clean_listings(scrape(spark, adverts)))
    assert collect_column(listings, "out_of_distribution_flags") == [0, 1, 2, 0]
    assert collect_column(listings, "model_confidence") == [
        "High",
        "Medium",
        "Low",
        "Low",
    ]
    range_warning = "is outside the central training range"
    assert collect_column(
        with_warnings(
            with_columns(listings, segment_size="model_support_count"), train_profile
        ),
        "warnings",
    ) == [
        "",
        f"area_sqm {range_warning}",
        f"area_sqm {range_warning}; bedrooms_num {range_warning}",
        "Only 0 comparable town/type records",
    ]
