import pytest

from askline.config import CleaningRules, Settings, TierRules
from askline.functions.adverts import has_payment_keywords
from askline.functions.sql import text
from askline.functions.values import parse_timestamp
from askline.market.cleaning import (
    clean_listings,
    build_exclusion_audit,
    repair_areas,
    screen_adverts,
    with_listing_age,
)
from askline.schemas import MissingColumnsError
from tests.builders import NAN, collect_column, scrape


def test_area_is_recovered_from_text(spark):
    cases = [
        (1.0, "Villa 1,250 sqm", None, 1250, "title"),
        (20.0, "Flat 120 m² view", None, 120, "title"),
        (20.0, "شقة ١٢٠ متر مربع", None, 120, "title"),
        (2.0, "१५० SQ. M", None, 150, "title"),
        (2.0, "𝟙𝟝𝟘 metres", None, 150, "title"),
        (2.0, "88.5\xa0m2", None, 88.5, "title"),
        (2.0, "3000 sqm plot, 15 sqm shed, 21 sqm room", None, 21, "title"),
        (1.0, "15 sqm terrace, 140 m flat", "Area 95 m", 95, "description"),
        (1.0, None, "2000m", 2000, "description"),
        (1.0, "12345 sqm", None, 1, "not_recovered"),
        (1.0, "𝟙𝟙𝟙𝟝𝟘 sqm", None, 1, "not_recovered"),
        (1.0, "12.50 sqm", "30 minutes, 40 m_, 50 m3, 60 m٢", 1, "not_recovered"),
        (20.5, "300 sqm", None, 20.5, "original"),
    ]
    adverts = scrape(
        spark,
        (dict(zip(("area_value", "title", "description"), case)) for case in cases),
    )
    actual = collect_column(
        repair_areas(adverts), "struct(area_sqm, area_recovery_source)"
    )
    assert list(map(tuple, actual)) == [case[3:] for case in cases]


def test_detects_payment_keywords(spark):
    matching = [
        "10% DP",
        "headquarters",
        "per\xa0\nMONTH",
        "DownPayment",
        "بالتقسيط و مقدم",
        "ربع سنوي",
        "(dp)",
    ]
    non_matching = ["D.P 10%", "DPX", "édp", "dp_", "dp²", "𝐀dp", "permonth", "", None]
    adverts = scrape(
        spark,
        [
            *({"title": title} for title in matching + non_matching),
            {"title": "per", "description": "month"},
        ],
    )
    assert collect_column(adverts, has_payment_keywords()) == [True] * len(matching) + [
        False
    ] * len(non_matching) + [True]


def test_exclusion_reason_is_first_failed_rule(spark):
    cases = [
        ({"category": "BUY", "price_currency": "egp"}, None),
        ({"category": " buy"}, "not_sale_listing"),
        ({"category": None, "property_type": "Land"}, "not_sale_listing"),
        ({"property_type": "Villa "}, "property_type_out_of_scope"),
        ({"property_type": None}, "property_type_out_of_scope"),
        ({"price_currency": None}, "non_egp_currency"),
        ({"price_egp": NAN}, "invalid_nonpositive_price"),
        ({"area_value": NAN}, "invalid_nonpositive_area"),
        ({"area_value": 0.0, "title": "100 sqm"}, "invalid_nonpositive_area"),
        ({"area_value": 20.0}, "unrecovered_implausible_area"),
        ({"area_value": 2000.0, "price_egp": 1e7}, None),
        ({"area_value": float("inf")}, "implausibly_large_residential_area"),
        ({"area_value": 40.0, "price_egp": 250_000.0}, None),
        (
            {"area_value": 40.0, "price_egp": 250_000.0, "title": "deposit"},
            "probable_deposit_or_installment_amount",
        ),
        ({"price_egp": 499_999.0}, "probable_deposit_or_installment_amount"),
        ({"price_egp": float("inf")}, "implausibly_high_total_price"),
        ({"price_egp": 100_000_001.0}, "implausibly_high_price_per_sqm"),
    ]
    adverts = scrape(spark, (overrides for overrides, _ in cases))
    assert collect_column(screen_adverts(adverts), "exclusion_reason") == [
        reason for _, reason in cases
    ]
    valid_ids = collect_column(clean_listings(adverts), "source_order")
    excluded_ids = collect_column(
        build_exclusion_audit(screen_adverts(adverts)), "source_order"
    )
    assert sorted(valid_ids + excluded_ids) == list(range(len(cases)))


def test_audit_trims_locations_only_for_in_scope_adverts(spark):
    audit_df = build_exclusion_audit(
        screen_adverts(
            scrape(
                spark,
                [{"town": " A", "category": "rent"}, {"town": " A", "area_value": 5.0}],
            )
        )
    )
    assert list(
        map(
            tuple,
            collect_column(audit_df, "struct(town, area_sqm, exclusion_detail <> '')"),
        )
    ) == [
        (" A", None, False),
        ("A", 5, True),
    ]


def test_labels_are_trimmed_and_region_names_normalised(spark):
    cities = [None, "", " \xa0", "\tGiza\u3000", "giza", " Demyat", "New Demyat"]
    regions = collect_column(
        clean_listings(scrape(spark, ({"city": city} for city in cities))),
        "market_region",
    )
    assert regions == ["Unknown"] * 3 + ["Giza", "giza", "Damietta", "New Demyat"]


def test_parses_room_counts(spark):
    cases = {"Studio": 0, "7+": 7, " NONE ": 0, "3.0": 3, "2.5": 2.5, "٣": 3, "12": 12}
    cases |= dict.fromkeys(["two", "4d", "nan", "+", "", None])
    listings = clean_listings(
        scrape(spark, ({"bedrooms": token, "bathrooms": token} for token in cases))
    )
    assert collect_column(listings, "bedrooms_num") == list(cases.values())
    assert collect_column(listings, "bathrooms_num") == [
        None,
        *list(cases.values())[1:],
    ]


def test_amenities_count_includes_duplicates_and_excludes_blanks(spark):
    amenity_lists = ["Pool | \xa0|Pool", "a b|", "|", None]
    assert collect_column(
        clean_listings(
            scrape(spark, ({"amenities": items} for items in amenity_lists))
        ),
        "amenities_count",
    ) == [2, 1, 0, 0]


def test_timestamps_are_parsed_strictly(spark):
    valid = {
        "1970-01-01T00:00:01": 1_000_000,
        "1970-01-01T00:00:00.25Z": 250_000,
        "1970-01-01T03:00:00+03:00": 0,
        "1969-12-31T23:30:00-00:30": 0,
        "1970-01-01T23:00:00+23:00": 0,
    }
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
        "2025-01-01",
        "2025-01-01 00:00:00",
        "2025-01-01T00:00:00\n",
        "2025-01-01T00:00:00.1234567",
        "0000-01-01T00:00:00",
        "recently",
        "",
        None,
    ]
    adverts = scrape(
        spark, ({"listed_date": raw_value} for raw_value in [*valid, *invalid])
    )
    assert collect_column(
        adverts, f"unix_micros({parse_timestamp('listed_date')})"
    ) == [*valid.values(), *[None] * len(invalid)]


def test_listing_age_is_never_negative(spark):
    dates = ["2025-08-30T12:00:00Z", "2025-09-02T00:00:00Z", "soon"]
    with_age_df = with_listing_age(
        scrape(spark, ({"listed_date": date} for date in dates))
    )
    assert collect_column(with_age_df, "listing_age_days") == [1.5, 0, None]


def test_split_group_uses_compound_with_district_fallback(spark):
    listings = clean_listings(
        scrape(
            spark,
            ({"subdistrict": name} for name in ["Elm Park", "East COMPOUNDS", None]),
        )
    )
    assert collect_column(listings, "split_group") == [
        "compound::Elm Park",
        *["area::Ashby::Centre"] * 2,
    ]


def test_missing_column_fails_fast(spark):
    with pytest.raises(MissingColumnsError, match="price_egp"):
        clean_listings(scrape(spark, [{}]).drop("price_egp"))


def test_rules_are_loaded_from_configuration(spark):
    settings = Settings.from_json(
        '{"cleaning": {"property_types": ["O\'Neil\\\\s"]}, "tiers": {"min_segment_size": 5}}'
    )
    assert settings.tiers == TierRules(min_segment_size=5)
    assert settings.cleaning == CleaningRules(property_types=("O'Neil\\s",))
    assert collect_column(
        clean_listings(
            scrape(spark, [{}, {"property_type": "O'Neil\\s"}]), settings.cleaning
        ),
        "source_order",
    ) == [1]
    assert Settings.from_json(settings.to_json()) == settings
    for invalid_config in ('{"tears": {}}', '{"tiers": {"cuts": [0.5, 0.25, 0.75]}}'):
        with pytest.raises(ValueError):
            Settings.from_json(invalid_config)


def test_sql_literals_preserve_special_characters(spark):
    special_strings = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "100%_\\%",
        "line\nbreak",
        "😀",
        "''",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(text, special_strings)).first())
        == special_strings
    )
