"""Structured Streaming job definitions.

A sighting (one scrape of an advert) may be redelivered or arrive arbitrarily late and must still
be counted exactly once. The jobs therefore deduplicate without a watermark. Seen IDs stay in the
state store indefinitely, which is why ``build_session`` keeps it on disk in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, Settings
from askline.functions.values import to_utc_date
from askline.market.cleaning import (
    build_clean_listings,
    clean_listings,
    build_exclusion_audit,
    screen_adverts,
)
from askline.market.marts import LISTING_DISPLAY_COLUMNS, opportunities
from askline.models.fair_price import (
    CONFIDENCE_COLUMNS,
    FAIR_PRICE_COLUMNS,
    FairPriceModel,
)
from askline.operators.frames import aggregate, with_columns, select_columns, union
from askline.operators.lookup import Lookup
from askline.operators.quantiles import median, summarize
from askline.plans.preparation import ANALYTICAL_COLUMNS
from askline.reposts.blocks import merit, with_block_key, with_copy_key
from askline.schemas import ADVERT_SCHEMA, PERSONAL_PREFIXES, SUBJECT_SCHEMA
from askline.session import run_concurrently, whole_file_bytes
from askline.sources import scrape_files
from askline.sources.incremental import KeyedTable
from askline.sources.tables import Outputs
from askline.sources.workspace import cached, materialize
from askline.streaming.feeds import FolderStream
from askline.valuation.facts import MarketStats
from askline.valuation.subjects import (
    complete,
    rejected_subjects,
    with_estimate,
    with_suggested_tier,
    with_warnings,
)

_CLEANED_COLUMNS = ("rescrape_id", *ANALYTICAL_COLUMNS[1:], "title", "detail_url")


class ExportIngestion(FolderStream):
    """Parses each new CSV export into ``adverts`` and ``quarantine``, with metrics in ``file_quality``."""

    def deliver(self, df: DataFrame) -> None:
        scrape_files.write_landing_files(df, self.inbox)

    def stream(self) -> DataFrame:
        return scrape_files.read_landing_files(
            self.reader(), self.inbox, whole_file_bytes(self.spark)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            scrape_files.cast_records(scrape_files.parse_landing_records(batch_df))
        ) as typed_df:
            self.table("adverts").write(
                batch_id, scrape_files.filter_well_formed(typed_df)
            )
            run_concurrently(
                self.spark,
                lambda: self.table("quarantine").write(
                    batch_id, scrape_files.quarantined(typed_df)
                ),
                lambda: self.table("file_quality").write(
                    batch_id, scrape_files.file_quality(typed_df)
                ),
            )

    def result(self) -> DataFrame:
        return self.table("file_quality", scrape_files.FILE_QUALITY_SCHEMA).read()


class ListingCleaning(FolderStream):
    """Routes each sighting to ``cleaned_listings`` or ``exclusion_audit``."""

    def stream(self) -> DataFrame:
        unused_columns = [
            name
            for name in ADVERT_SCHEMA
            if name.startswith(("description", *PERSONAL_PREFIXES))
        ]
        return (
            screen_adverts(self.arrivals(), self.settings.cleaning)
            .drop(*unused_columns)
            .dropDuplicates(["rescrape_id"])
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rules = self.settings.cleaning
        with cached(batch_df):
            self.table("cleaned_listings").write(
                batch_id,
                build_clean_listings(batch_df, rules).selectExpr(*_CLEANED_COLUMNS),
            )
            self.table("exclusion_audit").write(
                batch_id, build_exclusion_audit(batch_df, rules, ids=["rescrape_id"])
            )

    def result(self) -> DataFrame:
        """Return each sighting's ``outcome``: either ``kept``, with its cleaned values, or its exclusion reason."""
        excluded_df = select_columns(
            self.table("exclusion_audit").read(),
            "rescrape_id",
            "listing_id",
            outcome="exclusion_reason",
        )
        return union(
            [
                with_columns(self.table("cleaned_listings").read(), outcome="'kept'"),
                excluded_df,
            ]
        )


class ListingScoring(FolderStream):
    """Scores each valid sighting with a saved price model, writing ``scored_listings`` and ``opportunities``."""

    def __init__(
        self,
        outputs: Outputs,
        model_path: str,
        inbox: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(outputs, inbox, settings)
        self.model = FairPriceModel.load(self.spark, model_path)

    def stream(self) -> DataFrame:
        return (
            clean_listings(self.arrivals(), self.settings.cleaning)
            .selectExpr(*_CLEANED_COLUMNS)
            .dropDuplicates(["rescrape_id"])
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        output_columns = (
            "rescrape_id",
            *LISTING_DISPLAY_COLUMNS,
            "title",
            "detail_url",
            *FAIR_PRICE_COLUMNS,
            *CONFIDENCE_COLUMNS,
        )
        with cached(batch_df):
            scored_df = self.model.score(batch_df, self.settings.confidence).selectExpr(
                *output_columns
            )
            stored_df = self.table("scored_listings").write(batch_id, scored_df)
        self.table("opportunities").write(
            batch_id, opportunities(stored_df, "rescrape_id")
        )

    def result(self) -> DataFrame:
        return self.table("scored_listings").read()


class RepostRemoval(FolderStream):
    """Deduplicates adverts by exact text, upserting each group's best advert and size into ``canonical_adverts``."""

    output_mode = "update"

    @property
    def canonical(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.outputs.path("canonical_adverts"), ["copy_key"]
        )

    def stream(self) -> DataFrame:
        ranking_expr = merit(
            "rescrape_id",
            listing_id="listing_id",
            title="title",
            price_egp="nanvl(price_egp, NULL)",
        )
        keyed_df = with_copy_key(
            with_block_key(with_columns(self.arrivals(), merit=ranking_expr))
        )
        candidates_df = keyed_df.selectExpr("rescrape_id", "copy_key", "merit")
        return aggregate(
            candidates_df.dropDuplicates(["rescrape_id"]),
            ["copy_key"],
            best="max(merit)",
            group_size="count(*)",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        output_columns = (
            f"best.{name}"
            for name in ("rescrape_id", "listing_id", "title", "price_egp")
        )
        self.canonical.upsert(
            batch_id, batch_df.selectExpr("copy_key", *output_columns, "group_size")
        )

    def result(self) -> DataFrame:
        return self.canonical.read().drop("copy_key")


class DailyMarket(FolderStream):
    """Maintains supply and price aggregates per day, town and property type in ``daily_market``.

    An exact median needs all of a day's values, so they are stored in the ``sightings`` table,
    partitioned by day, instead of in per-key streaming state. Each micro-batch reads only the
    affected day partitions and recomputes only the keys it contains.
    """

    keys = ("scrape_date", "town", "property_type")

    @property
    def figures(self) -> KeyedTable:
        return KeyedTable(self.spark, self.outputs.path("daily_market"), self.keys)

    def stream(self) -> DataFrame:
        listings_df = with_columns(
            clean_listings(self.arrivals(), self.settings.cleaning),
            scrape_date=to_utc_date("scraped_time"),
        )
        prices_df = listings_df.selectExpr(
            "rescrape_id", *self.keys, "listing_id", "price_egp", "price_per_sqm"
        )
        return prices_df.filter("scrape_date IS NOT NULL").dropDuplicates(
            ["rescrape_id"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        folder = self.outputs.path("sightings")
        new_df = materialize(
            with_columns(batch_df, day="unix_date(scrape_date)", batch=str(batch_id))
        )
        writer = new_df.hint("rebalance", "day").write.partitionBy("day", "batch")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            folder, mode="overwrite"
        )
        affected_keys = Lookup.of(new_df.selectExpr(*self.keys).distinct())
        partition_paths = (
            f"{folder}/day={day}"
            for (day,) in new_df.select("day").distinct().collect()
        )
        affected_days_df = self.spark.read.schema(batch_df.schema).parquet(
            *partition_paths, recursiveFileLookup=True
        )
        aggregates_df = summarize(
            affected_keys.join(affected_days_df, self.keys, "semi"),
            self.keys,
            sightings="count(*)",
            distinct_listings="count(DISTINCT listing_id)",
            mean_price="avg(price_egp)",
            median_price_per_sqm=median("price_per_sqm"),
        )
        self.figures.upsert(batch_id, aggregates_df)

    def result(self) -> DataFrame:
        return self.figures.read()


class SubjectValuation(FolderStream):
    """Writes a response to each valuation request to ``answers``, using a saved model and static market data."""

    layout = SUBJECT_SCHEMA

    def __init__(
        self,
        outputs: Outputs,
        model_path: str,
        market: DataFrame,
        inbox: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(outputs, inbox, settings)
        self.model, self.facts = run_concurrently(
            self.spark,
            lambda: FairPriceModel.load(self.spark, model_path),
            lambda: MarketStats(market),
        )

    def stream(self) -> DataFrame:
        return self.arrivals()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        settings = self.settings
        request_columns = ("subject_id", "requested_at")
        rejected_df = select_columns(
            rejected_subjects(batch_df, settings.valuation),
            *request_columns,
            "rejection_reason",
            accepted="false",
        )
        with cached(
            with_estimate(complete(batch_df, self.facts, settings), self.model)
        ) as estimated_df:
            tiered_df = with_suggested_tier(estimated_df, self.facts, settings.tiers)
            accepted_df = with_warnings(
                tiered_df, self.model.profile, settings.confidence
            ).selectExpr(
                *request_columns,
                "true AS accepted",
                "predicted_price",
                "lower_price",
                "upper_price",
                "market_tier",
                "model_confidence",
                "warnings",
            )
            self.table("answers").write(batch_id, union([accepted_df, rejected_df]))

    def result(self) -> DataFrame:
        return self.table("answers").read()
