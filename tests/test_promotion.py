from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import Row

from askline.operators.lookup import Lookup
from askline.plans import promotion
from askline.plans.market_run import active_model, run_market
from askline.plans.promotion import is_better, retrain_and_promote, unseen_listings
from askline.plans.refresh import CurrentListings
from tests.builders import (
    collect_column,
    make_timestamp,
    rescrapes,
    rows,
    scrape,
    generate_advert_overrides,
)


def test_better_model_is_promoted_without_modifying_saved_model(spark, outputs):
    initial_df = scrape(spark, generate_advert_overrides(150))
    price_cuts = [
        {
            **advert,
            "price_egp": advert["price_egp"] / 2,
            "listing_id": f"L{i}",
            "rescrape_id": i,
        }
        | {"received_at": make_timestamp(10 if i < 200 else 20)}
        for i, advert in enumerate(generate_advert_overrides(260))
    ]
    run_market(initial_df, outputs.root, model="baseline", stop_after="train")

    def read_model_files() -> dict:
        return {
            path: path.read_bytes()
            for path in Path(outputs.path("model")).rglob("*")
            if path.is_file()
        }

    def check_and_activate(run_outputs, name):
        assert active_model(run_outputs) == "model" and run_outputs.has("model_trial")
        original_activate(run_outputs, name)

    files_before = read_model_files()
    original_activate = promotion.activate_model
    with patch.object(promotion, "activate_model", check_and_activate):
        trial_df = retrain_and_promote(
            initial_df,
            rescrapes(spark, price_cuts),
            outputs.root,
            make_timestamp(20),
            model="baseline",
        )
    assert rows(trial_df, "model", "trial_rows", "is_active") == [
        ("retrained", 60, True),
        ("saved", 60, False),
    ]
    assert (
        rows(outputs.read_csv("model_trial")) == rows(trial_df)
        and read_model_files() == files_before
    )
    mart_df = run_market(initial_df, outputs.root, retrain=False).read("market_mart")
    assert rows(mart_df, "median(predicted_fair_price / price_egp)") == [
        (pytest.approx(0.5, abs=0.1),)
    ]


def test_unseen_listings_excludes_reposts_of_known_adverts(spark):
    adverts = [
        {},
        {"images_count": 9},
        {"agent_id": "1"},
        {"agent_id": "1"},
        {"category": "rent"},
        {"agent_id": "2"},
    ]
    known_df = scrape(spark, [{"listing_id": "L0"}, {"listing_id": "L5"}])
    assert collect_column(
        unseen_listings(scrape(spark, adverts), known_df), "source_order"
    ) == [2]


def test_holdout_selection_only_searches_blocks_with_new_adverts(
    spark, outputs, either_size
):
    adverts = generate_advert_overrides(62)
    initial_df = scrape(spark, adverts[:60])
    updates = {
        "repost": adverts[0],
        "new": adverts[60],
        "twin": adverts[60],
        "other": adverts[61],
        "L1": adverts[1],
    }
    records = (
        {
            **advert,
            "listing_id": listing_id,
            "rescrape_id": i,
            "received_at": make_timestamp(25),
        }
        for i, (listing_id, advert) in enumerate(updates.items())
    )
    captured = []

    def spy_unseen_listings(adverts_df, *args):
        holdout_df = unseen_listings(adverts_df, *args)
        captured.extend(
            [sorted(collect_column(adverts_df, "listing_id")), holdout_df.count()]
        )
        return holdout_df

    with (
        patch.object(promotion, "unseen_listings", spy_unseen_listings),
        patch.object(promotion, "run_market", side_effect=InterruptedError),
        patch.object(promotion.Manifest, "load"),
        pytest.raises(InterruptedError),
    ):
        retrain_and_promote(
            initial_df,
            rescrapes(spark, records),
            outputs.root,
            make_timestamp(20),
            model="baseline",
        )
    assert captured == [["L0", "new", "other", "repost", "twin"], 2]


def test_listings_without_updates_are_read_without_shuffle(
    spark, outputs, tight_limits
):
    current = CurrentListings(outputs)
    current.start(scrape(spark, [{}] * 600))
    price_cuts = (
        {"listing_id": f"L{i}", "rescrape_id": i, "price_egp": 1.0} for i in range(40)
    )
    current.merge(rescrapes(spark, price_cuts))
    shuffled_row_counts = []
    original_join = Lookup.join

    def spy_join(lookup, listings_df, *args):
        shuffled_row_counts.append(listings_df.count())
        return original_join(lookup, listings_df, *args)

    with patch.object(Lookup, "join", spy_join):
        latest_df = current.read()
    assert len(shuffled_row_counts) == 1 and 40 <= shuffled_row_counts[0] < 80
    assert rows(
        latest_df, "count(*)", "count(DISTINCT listing_id)", "count_if(price_egp = 1)"
    ) == [(600, 600, 40)]


@pytest.mark.parametrize(
    ("errors", "wins"),
    [
        ((9, 0.9), True),
        ((9, 1.1), False),
        ((10 - 1e-9, 0.5), False),
        ((None, None), False),
    ],
)
def test_is_better_requires_clear_improvement_on_both_metrics(errors, wins):
    Metrics = Row("median_ae_egp", "mape")
    assert is_better(Metrics(*errors), Metrics(10, 1)) == wins


def test_retraining_requires_saved_model(spark, outputs):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        retrain_and_promote(
            scrape(spark, []), rescrapes(spark, []), outputs.root, make_timestamp(20)
        )
    assert not Path(outputs.root).exists()
