"""Published data marts. Columns are selected explicitly to keep personal data out of the output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.config import CONFIDENCE_LEVELS
from askline.functions.sql import number, string_array
from askline.models.evaluation import with_errors
from askline.models.fair_price import CONFIDENCE_COLUMNS, FAIR_PRICE_COLUMNS
from askline.operators.frames import select_columns, sort_keys

# The default exchange rate.
EGP_PER_USD = 48.0

# Output columns of the market mart, in order.
MART_COLUMNS = (
    "source_order",
    "listing_id",
    "detail_url",
    "property_type",
    "market_region",
    "town",
    "district",
    "submarket_or_compound",
    "lat",
    "lon",
    "bedrooms_num",
    "bathrooms_num",
    "area_sqm",
    "area_original",
    "area_recovery_source",
    "price_egp",
    "price_per_sqm",
    "furnished",
    "payment_method",
    "completion_status",
    "listing_level",
    "listed_date",
    "listing_age_days",
    "amenities_count",
    "images_count",
    "is_premium",
    "is_featured",
    "has_view_360",
    "new_city_indicator",
    "compound_status",
    "luxury_location_indicator",
    "market_tier",
    "tier_score",
    "data_split",
    "split_group",
    "title",
    *FAIR_PRICE_COLUMNS,
    *CONFIDENCE_COLUMNS,
)
# Descriptive listing columns shared by the smaller tables.
LISTING_DISPLAY_COLUMNS = (
    "listing_id",
    "property_type",
    "market_region",
    "town",
    "district",
    "submarket_or_compound",
    "area_sqm",
    "bedrooms_num",
    "bathrooms_num",
    "price_egp",
)
# The columns of published tables that hold an amount in EGP.
MONEY_COLUMNS = frozenset(
    (
        "price",
        "price_egp",
        "price_per_sqm",
        "mean_price",
        "median_price",
        "median_price_per_sqm",
        "predicted_fair_price",
        "lower_fair_price",
        "upper_fair_price",
        "predicted_fair_price_per_sqm",
        "predicted_price",
        "lower_price",
        "upper_price",
        "predicted_price_per_sqm",
        "median_fair_price",
        "absolute_error",
        "mae_egp",
        "rmse_egp",
        "median_ae_egp",
    )
)

_FAIR_RANGE_COLUMNS = ("predicted_fair_price", "lower_fair_price", "upper_fair_price")


def market_mart(scored: DataFrame) -> DataFrame:
    """Build the mart of scored listings. Partitions are sorted by location so location filters skip most row groups."""
    return scored.selectExpr(*MART_COLUMNS).sortWithinPartitions(
        "market_region", "town"
    )


def opportunities(scored: DataFrame, id_col: str = "source_order") -> DataFrame:
    """Return listings priced outside their fair price range, with the magnitude of the mispricing."""
    return select_columns(
        scored.filter("pricing_status <> 'Fairly priced'"),
        id_col,
        *LISTING_DISPLAY_COLUMNS,
        *_FAIR_RANGE_COLUMNS,
        "actual_vs_fair_pct",
        "pricing_status",
        "model_confidence",
        "detail_url",
        "title",
        opportunity_magnitude="abs(actual_vs_fair_pct)",
    )


def sort_by_confidence(opportunities_df: DataFrame) -> DataFrame:
    """Sort opportunities by confidence from High to Low, then by descending magnitude."""
    confidence_rank = (
        f"array_position({string_array(CONFIDENCE_LEVELS)}, model_confidence)"
    )
    return opportunities_df.orderBy(
        *sort_keys([confidence_rank, "opportunity_magnitude DESC", "source_order"])
    )


def build_holdout_predictions(predictions: DataFrame) -> DataFrame:
    """Return each listing's predicted fair price, asking price and prediction error."""
    return with_errors(predictions).selectExpr(
        "source_order",
        *LISTING_DISPLAY_COLUMNS,
        "price_per_sqm",
        "market_tier",
        *_FAIR_RANGE_COLUMNS,
        "absolute_error",
        "absolute_percentage_error",
        "pricing_status",
    )


def convert_to_usd(df: DataFrame, egp_per_usd: float = EGP_PER_USD) -> DataFrame:
    """Convert a published table's ``MONEY_COLUMNS`` to USD and rename them with a ``_usd`` suffix."""
    if not egp_per_usd > 0:
        raise ValueError(f"the exchange rate must be positive, not {egp_per_usd}")
    return df.selectExpr(
        *(
            (
                f"{name} / {number(egp_per_usd)} AS {name.removesuffix('_egp')}_usd"
                if name in MONEY_COLUMNS
                else name
            )
            for name in df.columns
        )
    )
