"""Listing price history: the validity period of each asking price and the change from the previous one."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from askline.operators.frames import aggregate, with_columns, select_columns, union
from askline.operators.lookup import Lookup
from askline.operators.ranking import number_rows
from askline.session import task_rows
from askline.sources.workspace import materialize

RowNumberFn = Callable[[DataFrame, Sequence[str], Sequence[str], str], DataFrame]


def build_price_periods(observations: DataFrame) -> DataFrame:
    """Return one row per listing and run of consecutive observations at the same price, numbered by ``period_no``.

    ``observations`` must have non-null ``listing_id``, ``scraped_time``, ``price_egp``, ``origin`` and ``origin_id``.
    Rows are deduplicated by listing and timestamp, preferring rescrapes over raw rows, then the highest id,
    so duplicates do not affect the result. Skewed listings above the per-task row limit are sorted in chunks.
    """
    preferred_price = "max_by(price_egp, struct(origin = 'rescrape', origin_id))"
    prices = materialize(
        aggregate(
            observations, ["listing_id", "scraped_time"], price_egp=preferred_price
        )
    )
    observation_counts = aggregate(prices, ["listing_id"], times="count(*)")
    skewed_keys = Lookup.of(
        observation_counts.filter(f"times > {task_rows(observations.sparkSession)}")
    )
    if skewed_keys.frame.isEmpty():
        return _periods(prices, _add_window_row_number)
    non_skewed_prices, skewed_prices = (
        skewed_keys.join(prices, ["listing_id"], how) for how in ("anti", "semi")
    )
    return union(
        [
            _periods(non_skewed_prices, _add_window_row_number),
            _periods(skewed_prices, number_rows),
        ]
    )


def _periods(prices: DataFrame, add_row_number: RowNumberFn) -> DataFrame:
    """Find periods with gaps-and-islands: within a period, per-listing and per-price row numbers differ by a constant."""
    numbered_by_listing = add_row_number(
        prices, ["scraped_time"], ["listing_id"], "overall"
    )
    numbered_by_price = add_row_number(
        numbered_by_listing, ["scraped_time"], ["listing_id", "price_egp"], "at_price"
    )
    runs = aggregate(
        with_columns(numbered_by_price, run="overall - at_price"),
        ["listing_id", "price_egp", "run"],
        valid_from="min(scraped_time)",
        last_seen="max(scraped_time)",
        sightings="count(*)",
    )
    # Emulate lag/lead by replicating each period to the previous and next period numbers.
    exploded = with_columns(
        add_row_number(runs, ["valid_from"], ["listing_id"], "own_no"),
        period="struct(price_egp, valid_from, last_seen, sightings)",
        step="explode(array(-1, 0, 1))",
    )
    pivot_exprs = {
        name: f"max(IF(step = {offset}, period, NULL))"
        for name, offset in (("own", 0), ("before", 1), ("after", -1))
    }
    pivoted = aggregate(
        with_columns(exploded, period_no="INT(own_no + step)"),
        ["listing_id", "period_no"],
        **pivot_exprs,
    )
    return select_columns(
        pivoted.filter("own IS NOT NULL"),
        "listing_id",
        "period_no",
        "own.price_egp",
        "own.valid_from",
        "own.last_seen",
        valid_to="after.valid_from",
        sightings="own.sightings",
        price_change="(own.price_egp - before.price_egp) / before.price_egp",
    )


def _add_window_row_number(
    rows: DataFrame, order: Sequence[str], by: Sequence[str], name: str
) -> DataFrame:
    return with_columns(
        rows,
        **{
            name: f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {', '.join(order)})"
        },
    )
