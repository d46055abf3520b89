"""Input table schemas and the list of model features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# The columns of a scraped advert with their SQL types, in file order.
ADVERT_SCHEMA = {
    "listing_id": "string",
    "internal_id": "string",
    "category": "string",
    "listing_type": "string",
    "detail_url": "string",
    "property_type": "string",
    "offering_type": "string",
    "completion_status": "string",
    "title": "string",
    "price_egp": "double",
    "price_period": "string",
    "price_currency": "string",
    "location_full": "string",
    "city": "string",
    "town": "string",
    "district": "string",
    "subdistrict": "string",
    "lat": "double",
    "lon": "double",
    "bedrooms": "string",
    "bathrooms": "string",
    "area_value": "double",
    "area_unit": "string",
    "furnished": "string",
    "listing_level": "string",
    "is_premium": "boolean",
    "is_verified": "boolean",
    "is_featured": "boolean",
    "is_new_construction": "boolean",
    "is_direct_from_dev": "boolean",
    "is_exclusive": "boolean",
    "listed_date": "string",
    "images_count": "int",
    "has_view_360": "boolean",
    "video_url": "string",
    "reference": "string",
    "rera": "string",
    "description": "string",
    "amenities": "string",
    "payment_method": "string",
    "agent_id": "string",
    "agent_name": "string",
    "agent_email": "string",
    "agent_is_super": "boolean",
    "agent_languages": "string",
    "broker_id": "string",
    "broker_name": "string",
    "broker_email": "string",
    "broker_phone": "string",
    "contact_phone": "string",
    "contact_whatsapp": "string",
    "contact_email": "string",
    "scraped_at": "string",
}
# Digit strings that the scraper often writes as floats, such as "700.0".
DIGIT_COLUMNS = (
    "internal_id",
    "agent_id",
    "broker_id",
    "broker_phone",
    "contact_phone",
    "contact_whatsapp",
)
# Columns with these prefixes contain PII, and their values never appear in reports.
PERSONAL_PREFIXES = ("agent_", "broker_", "contact_")

# The columns that identify a row of the input tables.
ROW_ID_COLUMNS = ("source_order", "rescrape_id", "subject_id")

SCRAPE_SCHEMA = {"source_order": "bigint", **ADVERT_SCHEMA}
RESCRAPE_SCHEMA = {"rescrape_id": "bigint", **ADVERT_SCHEMA, "received_at": "timestamp"}
SUBJECT_SCHEMA = {
    "subject_id": "bigint",
    "market_region": "string",
    "town": "string",
    "district": "string",
    "submarket_or_compound": "string",
    "property_type": "string",
    "furnished": "string",
    "payment_method": "string",
    "completion_status": "string",
    "listing_level": "string",
    "area_sqm": "double",
    "bedrooms_num": "double",
    "bathrooms_num": "double",
    "requested_at": "timestamp",
}

# Input features for all price models. None is derived from a price, an ID or a contact field.
FLAG_FEATURES = ("is_premium", "is_featured", "has_view_360")
NUMERIC_FEATURES = (
    "area_sqm",
    "bedrooms_num",
    "bathrooms_num",
    "lat",
    "lon",
    "images_count",
    "listing_age_days",
    "amenities_count",
    "bedrooms_per_100_sqm",
    "bathrooms_per_100_sqm",
    *FLAG_FEATURES,
)
CATEGORICAL_FEATURES = (
    "market_region",
    "town",
    "district",
    "submarket_or_compound",
    "property_type",
    "completion_status",
    "payment_method",
    "furnished",
    "listing_level",
    "new_city_indicator",
    "compound_status",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or fail fast with ``MissingColumnsError`` if any of ``columns`` is missing."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"required columns are absent: {', '.join(missing_columns)}"
        )
    return df
