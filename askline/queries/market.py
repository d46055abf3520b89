"""Market summary and chart data queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from askline.market import charts, summaries
from askline.market.marts import convert_to_usd
from askline.operators.ranking import sample_rows
from askline.plans import publishing
from askline.queries import inputs
from askline.schemas import FEATURES
from askline.session import run_concurrently
from askline.sources.workspace import materialize, stage

_PRICE_COLUMNS = ("property_type", "price_egp", "price_per_sqm", "area_sqm")
_LOCATION_PRICE_COLUMNS = ("market_region", "town", *_PRICE_COLUMNS)


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for price, area, price per square metre and room counts."""
    return summaries.describe(
        inputs.market(spark, data_dir, *summaries.DESCRIBED_MEASURES)
    )


def property_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise listing count, price, price per square metre and area by property type."""
    return summaries.by_property_type(inputs.market(spark, data_dir, *_PRICE_COLUMNS))


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume and prices by region and town, ranked by descending listing count."""
    return summaries.by_location(
        inputs.market(spark, data_dir, *_LOCATION_PRICE_COLUMNS)
    )


def busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 locations by listing count, with prices in USD, for the dashboard's location table."""
    return convert_to_usd(location_summary(spark, data_dir).filter("list_rank <= 100"))


def submarket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume and prices by town and submarket or compound."""
    return summaries.by_submarket(
        inputs.market(spark, data_dir, "town", "submarket_or_compound", *_PRICE_COLUMNS)
    )


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, market share and typical listing of each market tier."""
    return summaries.by_tier(inputs.tiered_market(spark, data_dir, *_PRICE_COLUMNS))


def feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate of each model feature."""
    return summaries.missing_features(inputs.listings(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing counts and market share by region, by tier and by pricing status."""
    return summaries.compute_market_shares(inputs.priced_tiered_market(spark, data_dir))


def top_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 15 towns by price per square metre, at minimum listing counts of 50 and 30."""
    return summaries.top_towns_by_price_per_sqm(
        inputs.market(spark, data_dir, *_LOCATION_PRICE_COLUMNS)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between price, area, room counts and listing age."""
    return summaries.compute_correlations(inputs.listings(spark, data_dir))


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asking price histograms on linear and logarithmic scales."""
    return charts.price_distribution(inputs.market(spark, data_dir, "price_egp"))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles and whiskers of price per square metre by type, and by compound and type."""
    return charts.rate_boxes(
        inputs.market(
            spark, data_dir, "submarket_or_compound", "property_type", "price_per_sqm"
        )
    )


def town_type_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot median price per square metre by property type for the top 20 towns by listing count."""
    return summaries.pivot_town_by_property_type(
        inputs.market(spark, data_dir, "town", "property_type", "price_per_sqm")
    )


def frequent_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300 submarkets or compounds by listing count, as candidates for comparison."""
    return summaries.top_compounds_by_listing_count(inputs.listings(spark, data_dir))


def area_price_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, uniform sample of 4,000 listings for the area vs. price chart."""
    points = inputs.listings(spark, data_dir).selectExpr(
        "source_order", "property_type", "area_sqm", "price_egp"
    )
    return sample_rows(points, 4_000, "source_order", seed=42)


def approx_location_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price per square metre overall, by region and by town in a single scan."""
    return summaries.approximate_price_per_sqm_quantiles(
        inputs.listings(spark, data_dir)
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key metrics, including the most expensive town and type, and write a report with the tier summary."""
    tiered = stage(
        inputs.tiered_market(
            spark, data_dir, "submarket_or_compound", *_LOCATION_PRICE_COLUMNS
        )
    )
    summary_names = ("location_summary", "property_type_summary", "tier_summary")

    def build_summary(name: str) -> DataFrame:
        return materialize(publishing.SUMMARIES[name].build(tiered))

    tables = dict(
        zip(
            summary_names,
            run_concurrently(
                spark, *(partial(build_summary, name) for name in summary_names)
            ),
        )
    )
    return publishing.write_report(
        tiered, tables, inputs.create_outputs(spark, "overview")
    )


def publish_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six summary tables as CSV for the dashboard, and read back their numeric values."""
    outputs = inputs.create_outputs(spark, "summaries")
    publishing.write_summaries(
        stage(inputs.tiered_market(spark, data_dir, *_PRICE_COLUMNS, *FEATURES)),
        outputs,
    )
    return publishing.read_summary_cells(outputs)
