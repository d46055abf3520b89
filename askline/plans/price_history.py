"""Incrementally maintain each advert's asking price history as new scrapes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.functions.sql import case_when
from askline.functions.values import parse_timestamp
from askline.market.price_periods import build_price_periods
from askline.operators.frames import with_columns, select_columns, union
from askline.operators.lookup import Lookup
from askline.schemas import require_columns
from askline.session import run_concurrently
from askline.sources.incremental import BatchTable, KeyedTable
from askline.sources.tables import Outputs
from askline.sources.workspace import stage

_PERIOD_KEYS = ["listing_id", "period_no"]
_SIGHTING_SCHEMA = "origin string, origin_id bigint, listing_id string, scraped_time timestamp, price_egp double"
_REJECTION_REASONS = {
    "coalesce(listing_id, '') = ''": "'no_listing_id'",
    "scraped_time IS NULL": "'no_scrape_time'",
    "(price_egp > 0 AND price_egp < DOUBLE('inf')) IS NOT TRUE": "'no_price'",
}


class PriceHistory:
    """Price periods built from all sightings to date, independent of arrival order and batching.

    The sightings are also stored, because late-arriving data can split, shift or merge existing periods.
    A merge is committed by its final write, so it is safe to retry or interrupt.
    """

    def __init__(self, outputs: Outputs) -> None:
        spark = outputs.spark
        self._periods = KeyedTable(spark, outputs.path("price_history"), _PERIOD_KEYS)
        self._sightings = BatchTable(
            spark, outputs.path("priced_sightings"), _SIGHTING_SCHEMA
        )
        self._quarantine = BatchTable(
            spark,
            outputs.path("unpriced_sightings"),
            f"{_SIGHTING_SCHEMA}, defect string",
        )

    def start(self, scrape: DataFrame) -> None:
        """Load the initial scrape, unless the history is already initialized."""
        if not self._periods.changes.batches():
            self._apply(_sightings(scrape, "raw", "source_order"))

    def merge(self, rescrapes: DataFrame) -> None:
        """Merge new sightings, recomputing and upserting periods only for the affected listings."""
        if not self._periods.changes.batches():
            raise FileNotFoundError(
                f"the price history at {self._periods.path} was not started"
            )
        self._apply(_sightings(rescrapes, "rescrape", "rescrape_id").distinct())

    def read(self) -> DataFrame:
        return self._periods.read().filter("sightings > 0")

    def quarantined(self) -> DataFrame:
        """Return the distinct sightings that lack a listing ID, scrape time or valid price, with their ``defect``."""
        return self._quarantine.read(self._periods.changes.batches()).distinct()

    def _apply(self, incoming: DataFrame) -> None:
        committed_batches = self._periods.changes.batches()
        batch = self._periods.changes.next_batch()
        flagged = stage(
            with_columns(incoming, defect=case_when(_REJECTION_REASONS.items()))
        )
        new_sightings, _ = run_concurrently(
            flagged.sparkSession,
            lambda: self._sightings.write(
                batch, flagged.filter("defect IS NULL").drop("defect")
            ),
            lambda: self._quarantine.write(batch, flagged.filter("defect IS NOT NULL")),
        )
        if not committed_batches:
            self._periods.upsert(batch, build_price_periods(new_sightings))
            return
        affected_ids = Lookup.of(new_sightings.select("listing_id").distinct())
        existing_sightings = affected_ids.sifted_join(
            self._sightings.read(committed_batches), "listing_id", "inner"
        )
        updated_periods = stage(
            build_price_periods(union([existing_sightings, new_sightings]))
        )
        # Merging periods leaves stale period numbers. Write a tombstone (sightings = 0) for each.
        existing_keys = affected_ids.sifted_join(
            self.read().select(_PERIOD_KEYS), "listing_id", "inner"
        )
        self._periods.upsert(
            batch,
            union(
                [
                    updated_periods,
                    with_columns(
                        existing_keys.join(updated_periods, _PERIOD_KEYS, "anti"),
                        sightings="0L",
                    ),
                ]
            ),
        )


def _sightings(adverts: DataFrame, origin: str, id_column: str) -> DataFrame:
    return select_columns(
        require_columns(adverts, [id_column, "listing_id", "scraped_at", "price_egp"]),
        origin=f"'{origin}'",
        origin_id=id_column,
        listing_id="listing_id",
        scraped_time=parse_timestamp("scraped_at"),
        price_egp="price_egp",
    )
