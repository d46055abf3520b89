import random
from collections import Counter
from unittest.mock import patch

import pytest

from askline.market.cleaning import clean_listings
from askline.operators.frames import with_columns
from askline.sources.workspace import stage
from askline.valuation import comparables
from askline.valuation.comparables import nearest_listings
from askline.valuation.facts import MarketStats
from askline.valuation.subjects import complete, validate_subjects, with_suggested_tier
from tests.builders import (
    NAN,
    collect_column,
    rows,
    scrape,
    subjects,
    generate_advert_overrides,
)


@pytest.fixture(scope="module")
def facts(spark):
    """Build stats for a market with many identical flats and a cell with hundreds of nearly equal areas."""
    rng = random.Random(8)
    dense_cell = [{"area_value": 100 + rng.random()} for _ in range(300)]
    return MarketStats(
        stage(
            clean_listings(
                scrape(
                    spark, [*generate_advert_overrides(600), *[{}] * 400, *dense_cell]
                )
            )
        )
    )


@pytest.fixture(scope="module")
def completed(spark, facts):
    rng = random.Random(9)
    choices = {
        "town": ["Ashby", "Ashby", "Cliff", "Dale", "Nowhere", None],
        "property_type": ["Apartment", "Apartment", "Villa", "Chalet", "Castle"],
        "area_sqm": [21.0, 100.0, 100.4, 150.0, 333.3, 2000.0, None],
        "bedrooms_num": [0.0, 2.0, 2.0, 2.5, 20.0, None],
        "bathrooms_num": [1.0, 1.0, None],
        "furnished": ["YES", "yes", None, None],
    }
    requests = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(150)
    ]
    return stage(complete(subjects(spark, requests), facts))


def peers(subject, listings, min_peers: int) -> list:
    """Return listings of the subject's property type in its town.

    Falls back to the town's most common region if there are fewer than ``min_peers``, or to the whole market if the
    town has no listings.
    """
    same_type = [
        listing
        for listing in listings
        if listing.property_type == subject.property_type
    ]
    in_town = [listing for listing in same_type if listing.town == subject.town]
    region_counts = Counter(
        listing.market_region for listing in listings if listing.town == subject.town
    )
    if len(in_town) >= min_peers or not region_counts:
        return in_town if region_counts else same_type
    main_region = min(
        region_counts, key=lambda region: (-region_counts[region], region)
    )
    return [listing for listing in same_type if listing.market_region == main_region]


@pytest.fixture(scope="module")
def distances(facts, completed):
    """Compute the distance from each subject to every listing in its candidate pool."""
    listings = facts.listings.fillna(
        {"bedrooms_num": facts.overall["bedrooms_num"]}
    ).collect()
    return {
        subject.subject_id: {
            listing.source_order: abs(listing.area_sqm - subject.area_sqm)
            / subject.area_sqm
            + 0.25 * abs(listing.bedrooms_num - subject.bedrooms_num)
            + 0.2 * abs(listing.bathrooms_num - subject.bathrooms_num)
            + 0.15 * (listing.furnished != subject.furnished)
            + 0.15 * (listing.payment_method != subject.payment_method)
            for listing in peers(subject, listings, 8)
        }
        for subject in completed.collect()
    }


def test_validation_accepts_boundary_and_missing_values(spark):
    valid = [
        {"area_sqm": 21.0, "bedrooms_num": 20.0},
        {"area_sqm": NAN, "bathrooms_num": 0.0},
        {"area_sqm": None},
    ]
    invalid = [
        {"area_sqm": 20.9},
        {"area_sqm": None, "bedrooms_num": -1.0},
        {"bathrooms_num": float("inf")},
    ]
    reasons = collect_column(
        validate_subjects(subjects(spark, valid + invalid)),
        "split(rejection_reason, ' ')[0]",
        "subject_id",
    )
    assert reasons == [None, None, None, "area_sqm", "bedrooms_num", "bathrooms_num"]


def test_missing_values_are_imputed_from_type_town_or_market(spark):
    adverts = [
        {"lat": 30.0},
        {"lat": 31.0, "area_value": 120.0},
        {"town": "Brook", "property_type": "Villa", "area_value": 400.0},
    ]
    stats = MarketStats(
        clean_listings(scrape(spark, [*adverts, {"town": "Cliff", "lat": 35.0}]))
    )
    subjects_df = subjects(
        spark,
        [{"area_sqm": None}, {"area_sqm": NAN, "town": "Brook", "property_type": None}],
    )
    assert rows(
        complete(subjects_df, stats),
        "property_type",
        "area_sqm",
        "lat",
        "bedrooms_num",
        "bathrooms_num",
    ) == [
        ("Apartment", 100, 30.5, 3, 2),
        ("Unknown", 110, 31, 3, 2),
    ]


def test_comparables_match_brute_force(facts, completed, distances, either_size):
    expected = [
        (subject, rank, listing, pytest.approx(1 / (1 + pool[listing])))
        for subject, pool in sorted(distances.items())
        for rank, listing in enumerate(
            sorted(pool, key=lambda listing: (round(pool[listing], 9), listing))[:8],
            start=1,
        )
    ]
    assert rows(nearest_listings(completed, facts)) == expected


def test_slack_bounds_distance_error_at_every_rank(facts, completed, distances):
    actual = rows(nearest_listings(completed, facts, slack=0.05))
    assert len({(subject, listing) for subject, _, listing, _ in actual}) == sum(
        min(len(p), 8) for p in distances.values()
    )
    for subject, rank, listing, score in actual:
        pool = distances[subject]
        assert score == pytest.approx(1 / (1 + pool[listing]))
        assert pool[listing] <= sorted(pool.values())[rank - 1] + 0.05


def test_slack_lets_subjects_with_similar_areas_share_probes(spark, facts):
    subjects_df = complete(
        subjects(
            spark, ({"area_sqm": 90 + n / 7, "bedrooms_num": 2.0} for n in range(400))
        ),
        facts,
    )
    with patch.object(
        comparables, "_closest", wraps=comparables._closest
    ) as search_spy:
        exact, approx = (
            rows(nearest_listings(subjects_df, facts, slack=slack))
            for slack in (0, 0.05)
        )
    assert all(
        0 <= 1 / actual[3] - 1 / best[3] + 1e-9 <= 0.05
        for best, actual in zip(exact, approx, strict=True)
    )
    probe_counts = [call.args[0].count() for call in search_spy.call_args_list]
    assert probe_counts[1] < probe_counts[0] / 10


def test_probing_is_skipped_when_initial_candidates_are_within_slack(spark):
    stats = MarketStats(
        stage(
            clean_listings(
                scrape(spark, [{"area_value": 100.0 + n % 4} for n in range(12)])
            )
        )
    )
    subjects_df = complete(subjects(spark, [{"area_sqm": 100.0}]), stats)
    listing_attributes = (
        stats.listings.select("furnished", "payment_method").first().asDict()
    )
    subjects_df = with_columns(
        subjects_df,
        **{name: f"'{value}'" for name, value in listing_attributes.items()},
    )
    with patch.object(
        comparables, "_closest", wraps=comparables._closest
    ) as search_spy:
        actual = rows(nearest_listings(subjects_df, stats, slack=0.05))
    assert [listing for _, _, listing, _ in actual] == [0, 4, 8, 1, 5, 9, 2, 6]
    assert search_spy.call_args.args[0].isEmpty()


def test_suggested_tier_matches_brute_force(facts, completed, either_size):
    predictions_df = with_columns(
        completed, predicted_price_per_sqm="exp(ln(10000 * (1 + subject_id % 9)))"
    )
    listings = facts.listings.collect()
    for subject in with_suggested_tier(predictions_df, facts).collect():
        overall_percentile, segment_percentile = (
            sum(
                listing.price_per_sqm <= round(subject.predicted_price_per_sqm)
                for listing in group
            )
            / len(group)
            for group in (listings, peers(subject, listings, 30) or listings)
        )
        assert subject.tier_score == 0.6 * overall_percentile + 0.4 * segment_percentile
