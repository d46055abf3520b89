"""Incremental table updates from rescrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, CleaningRules
from askline.functions.values import parse_timestamp, to_utc_date
from askline.market.cleaning import (
    clean_listings,
    build_exclusion_audit,
    screen_adverts,
)
from askline.market.summaries import by_location
from askline.operators.frames import aggregate, with_columns, select_columns, union
from askline.operators.lookup import Lookup
from askline.operators.ranking import top_n_single_shuffle
from askline.schemas import ADVERT_SCHEMA, SCRAPE_SCHEMA, require_columns
from askline.session import run_concurrently
from askline.sources.incremental import BatchTable, KeyedTable, exclude_existing_keys
from askline.sources.tables import Outputs
from askline.sources.workspace import stage

_HAS_ID = "coalesce(listing_id, '') <> ''"
_ORIGIN_ID_COLUMNS = {"raw": "source_order", "rescrape": "rescrape_id"}


class CurrentListings:
    """One row per ``listing_id``, with its most recently scraped state and its ``sightings`` count.

    The result does not depend on how rescrapes are batched or ordered. A merge is committed
    by its last write and records the ``rescrape_id`` values it processed, so it is idempotent.
    """

    def __init__(self, outputs: Outputs) -> None:
        self._table = KeyedTable(
            outputs.spark, outputs.path("current_listings"), ["listing_id"]
        )
        self._merged = BatchTable(
            outputs.spark, outputs.path("merged_rescrapes"), "origin_id bigint"
        )
        self._quarantine = BatchTable(
            outputs.spark, outputs.path("sightings_without_id")
        )

    def start(self, scrape: DataFrame) -> None:
        """Load the initial scrape. Does nothing if the table is already initialized."""
        if not self._table.changes.batches():
            sightings = _sightings(scrape, "raw")
            rows_with_id = sightings.filter(_HAS_ID)
            counts = aggregate(rows_with_id, ["listing_id"], seen="count(*)")
            duplicate_ids, _ = run_concurrently(
                scrape.sparkSession,
                lambda: Lookup.of(counts.filter("seen > 1").drop("seen")),
                lambda: self._quarantine.write(0, sightings.filter(f"NOT {_HAS_ID}")),
            )
            # Nearly all listings occur only once in a scrape and can skip deduplication.
            unique_rows, duplicate_rows = (
                duplicate_ids.join(rows_with_id, ["listing_id"], how)
                for how in ("anti", "semi")
            )
            self._table.upsert(0, union([unique_rows, _latest(duplicate_rows)]))

    def merge(self, rescrapes: DataFrame) -> None:
        """Upsert rescrapes by ``listing_id``. Only the listings in the batch are written."""
        committed_batches = self._table.changes.batches()
        current = self.read()
        batch_id = committed_batches[-1] + 1
        incoming = _sightings(_deduplicate_rescrapes(rescrapes), "rescrape")
        new_rows = stage(
            incoming.join(self._merged.read(committed_batches[1:]), "origin_id", "anti")
        )
        listing_ids, *_ = run_concurrently(
            new_rows.sparkSession,
            lambda: Lookup.of(new_rows.selectExpr("listing_id").distinct()),
            lambda: self._merged.write(batch_id, new_rows.selectExpr("origin_id")),
            lambda: self._quarantine.write(batch_id, new_rows.filter(f"NOT {_HAS_ID}")),
        )
        existing_rows = listing_ids.sifted_join(
            current, "listing_id", "semi", balanced=True
        )
        self._table.upsert(batch_id, _latest(union([existing_rows, new_rows])))

    def read(self) -> DataFrame:
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for a missing ``listing_id``."""
        return self._quarantine.read(self._table.changes.batches())


class ExclusionLog:
    """Append-only exclusion audit across runs. A logged advert is never reinserted or updated."""

    def __init__(
        self, outputs: Outputs, rules: CleaningRules = DEFAULTS.cleaning
    ) -> None:
        self._table = BatchTable(outputs.spark, outputs.path("exclusion_log"))
        self._rules = rules

    def start(self, scrape: DataFrame) -> None:
        """Log all rejected adverts of the initial scrape. Does nothing if the log is already initialized."""
        if not self._table.batches():
            self._table.write(0, self._rejects(scrape, "raw", run_date="date(NULL)"))

    def append(self, rescrapes: DataFrame) -> None:
        """Append new exclusions from ``rescrapes``, which must cover whole UTC days of ``received_at``.

        Each advert is logged with its lowest failing ``rescrape_id`` on the first day it fails.
        """
        rejected = self._rejects(
            rescrapes.filter(_HAS_ID), "rescrape", run_date=to_utc_date("received_at")
        )
        first_rejections = aggregate(
            rejected,
            ["listing_id"],
            entry="min_by(struct(*), struct(run_date, origin_id))",
        )
        new_entries = exclude_existing_keys(
            first_rejections.select("entry.*"), self.read(), "listing_id"
        )
        self._table.write(self._table.next_batch(), new_entries)

    def read(self) -> DataFrame:
        return self._table.read()

    def _rejects(self, adverts: DataFrame, origin: str, run_date: str) -> DataFrame:
        lineage_columns = {
            "origin": f"'{origin}'",
            "origin_id": _ORIGIN_ID_COLUMNS[origin],
            "run_date": run_date,
        }
        return build_exclusion_audit(
            screen_adverts(with_columns(adverts, **lineage_columns), self._rules),
            self._rules,
            ids=list(lineage_columns),
        )


def get_latest_rescrapes(scrape: DataFrame, rescrapes: DataFrame) -> DataFrame:
    """Return rescrapes that are their listing's latest record, in the scrape schema with ``rescrape_id`` as ``source_order``."""
    recency_columns = ["listing_id", "scraped_at", "origin", "origin_id", "sightings"]
    latest = _latest(
        union(
            [_sightings(scrape, "raw"), _sightings(rescrapes, "rescrape")]
        ).selectExpr(*recency_columns)
    )
    latest_ids = latest.filter("origin = 'rescrape'").selectExpr(
        "origin_id AS rescrape_id"
    )
    return with_columns(
        _deduplicate_rescrapes(rescrapes).join(latest_ids, "rescrape_id", "semi"),
        source_order="rescrape_id",
    ).selectExpr(*SCRAPE_SCHEMA)


def publish_location_summary(
    current: CurrentListings, outputs: Outputs, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Overwrite ``location_summary`` from the current listings and return it.

    This is a full refresh: exact medians cannot be updated incrementally, and every batch affects the large towns.
    """
    input_columns = (
        "market_region",
        "town",
        "property_type",
        "price_egp",
        "price_per_sqm",
        "area_sqm",
    )
    listings = stage(
        clean_listings(current.read(), rules).selectExpr("origin_id", *input_columns)
    )
    return outputs.write_summary(
        "location_summary", by_location(listings), ["list_rank"]
    )


def location_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare listing counts and median prices for every location in either summary."""
    join_keys = ["market_region", "town"]
    previous = select_columns(
        before,
        *join_keys,
        listings_before="listings",
        median_price_per_sqm_before="median_price_per_sqm",
    )
    return previous.join(after, join_keys, "full").selectExpr(
        *join_keys,
        "coalesce(listings_before, 0) AS listings_before",
        "coalesce(listings, 0) AS listings",
        "median_price_per_sqm_before",
        "median_price_per_sqm",
        "median_price",
        "median_price_per_sqm / median_price_per_sqm_before AS price_ratio",
    )


def _deduplicate_rescrapes(rescrapes: DataFrame) -> DataFrame:
    """Keep one row per ``rescrape_id``. Rows that share an ID are duplicate deliveries."""
    return top_n_single_shuffle(rescrapes, ["rescrape_id"], 1, ["rescrape_id"]).drop(
        "list_rank"
    )


def _sightings(adverts: DataFrame, origin: str) -> DataFrame:
    require_columns(adverts, [_ORIGIN_ID_COLUMNS[origin], *ADVERT_SCHEMA])
    column_exprs = {
        name: f"nanvl({name}, NULL)" if sql_type == "double" else name
        for name, sql_type in ADVERT_SCHEMA.items()
    }
    return select_columns(
        adverts,
        origin=f"'{origin}'",
        origin_id=_ORIGIN_ID_COLUMNS[origin],
        sightings="1L",
        **column_exprs,
    )


def _latest(sightings: DataFrame) -> DataFrame:
    """Return the latest record per listing. Invalid timestamps rank last; ties prefer rescrapes, then the higher ID."""
    state_columns = ", ".join(name for name in sightings.columns if name != "sightings")
    with_recency = with_columns(
        sightings.filter(_HAS_ID),
        recency=f"struct({parse_timestamp('scraped_at')}, origin = 'rescrape', origin_id)",
    )
    latest = aggregate(
        with_recency,
        ["listing_id"],
        state=f"max_by(struct({state_columns}), recency)",
        sightings="sum(sightings)",
    )
    return latest.selectExpr("state.*", "sightings")
