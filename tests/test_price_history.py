import random
from itertools import groupby
from unittest.mock import patch

import pytest

from askline.plans.price_history import PriceHistory
from askline.sources.incremental import KeyedTable
from tests.builders import NAN, rescrapes, rows, scrape

HISTORY_COLUMNS = (
    "listing_id",
    "period_no",
    "price_egp",
    *(
        f"unix_seconds({name}) % 3600"
        for name in ("valid_from", "last_seen", "valid_to")
    ),
    "sightings",
    "price_change",
)


def seen(
    listing_id: str | None, offset_seconds: int, price: float | None, **overrides
) -> dict:
    scraped_at = f"2025-09-01T00:{offset_seconds // 60:02}:{offset_seconds % 60:02}"
    return {
        "listing_id": listing_id,
        "scraped_at": scraped_at,
        "price_egp": price,
        **overrides,
    }


def reference_price_periods(observations: list[tuple[str, int, float]]) -> list[tuple]:
    """Compute the expected price periods, keeping the last observation for each listing and timestamp."""
    periods = []
    prices = sorted(
        {(listing_id, ts): price for listing_id, ts, price in observations}.items()
    )
    for listing_id, group in groupby(prices, key=lambda item: item[0][0]):
        runs = [
            (price, [ts for (_, ts), _ in run])
            for price, run in groupby(group, key=lambda item: item[1])
        ]
        for i, (price, timestamps) in enumerate(runs):
            valid_to = runs[i + 1][1][0] if i + 1 < len(runs) else None
            change = (price - runs[i - 1][0]) / runs[i - 1][0] if i else None
            periods.append(
                (
                    listing_id,
                    i + 1,
                    price,
                    timestamps[0],
                    timestamps[-1],
                    valid_to,
                    len(timestamps),
                    change,
                )
            )
    return periods


def test_price_periods_match_reference_regardless_of_batching(
    spark, outputs, either_size
):
    rng = random.Random(1)
    prices = [1.0, 2.0, 2.0, 5.0]
    observations = [
        (rng.choice("AAAABCDEFG"), rng.randrange(120), rng.choice(prices))
        for _ in range(300)
    ]
    updates = [
        seen(*observation, rescrape_id=i)
        for i, observation in enumerate(observations[40:])
    ]
    rng.shuffle(updates)
    history = PriceHistory(outputs)
    history.start(
        scrape(spark, (seen(*observation) for observation in observations[:40]))
    )
    for batch in (updates[:30], updates[20:]):
        history.merge(rescrapes(spark, batch))
    assert rows(history.read(), *HISTORY_COLUMNS) == reference_price_periods(
        observations
    )


def test_late_arriving_record_merges_periods_and_failed_merge_changes_nothing(
    spark, outputs
):
    history = PriceHistory(outputs)
    invalid_rows = [
        seen("", 1, 5.0),
        seen("A", 2, NAN),
        seen("A", 3, 0.0),
        {"listing_id": "A", "scraped_at": "never"},
    ]
    history.start(
        scrape(
            spark,
            [seen("A", 1, 5.0), seen("A", 2, 4.0), seen("A", 3, 5.0), *invalid_rows],
        )
    )
    late_df = rescrapes(
        spark,
        [seen("A", 2, 5.0, rescrape_id=0), seen("A", 9, float("inf"), rescrape_id=1)]
        * 2,
    )
    with patch.object(KeyedTable, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        history.merge(late_df)
    assert (rows(history.read(), "price_change"), history.quarantined().count()) == (
        [(-0.2,), (0.25,), (None,)],
        4,
    )
    for _ in range(2):
        history.merge(late_df)
    assert rows(history.read(), *HISTORY_COLUMNS) == [
        ("A", 1, 5.0, 1, 3, None, 3, None)
    ]
    expected_defects = [
        "no_listing_id",
        "no_price",
        "no_price",
        "no_price",
        "no_scrape_time",
    ]
    assert rows(history.quarantined(), "defect") == list(zip(expected_defects))


def test_merge_requires_initialized_history(spark, outputs):
    with pytest.raises(FileNotFoundError, match="not started"):
        PriceHistory(outputs).merge(rescrapes(spark, []))
