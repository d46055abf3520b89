"""Builders for small test DataFrames. All adverts, places and agents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from askline.operators.frames import create_local_df
from askline.schemas import RESCRAPE_SCHEMA, SCRAPE_SCHEMA, SUBJECT_SCHEMA, to_ddl

NAN = float("nan")

DEFAULT_ADVERT = {
    "category": "buy",
    "listing_type": "property",
    "property_type": "Apartment",
    "title": "Flat for sale",
    "description": "A quiet street.",
    "price_egp": 3_000_000.0,
    "price_currency": "EGP",
    "area_value": 100.0,
    "city": "North",
    "town": "Ashby",
    "district": "Centre",
    "subdistrict": "Elm Park",
    "bedrooms": "2",
    "bathrooms": "1",
    "listed_date": "2025-08-01T00:00:00Z",
    "scraped_at": "2025-09-01T00:00:00",
}


def make_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 9, day, hour, tzinfo=UTC)


def table(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[dict]
) -> DataFrame:
    rows = list(rows)
    assert all(row.keys() <= schema.keys() for row in rows)
    return create_local_df(
        spark, ([row.get(name) for name in schema] for row in rows), to_ddl(schema)
    )


def scrape(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build one advert per dict of overrides to ``DEFAULT_ADVERT``, numbered from 0."""
    rows = (
        {**DEFAULT_ADVERT, "source_order": n, "listing_id": f"L{n}", **override}
        for n, override in enumerate(overrides)
    )
    return table(spark, SCRAPE_SCHEMA, rows)


def rescrapes(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    return table(
        spark,
        RESCRAPE_SCHEMA,
        (
            {**DEFAULT_ADVERT, "received_at": make_timestamp(10), **override}
            for override in overrides
        ),
    )


def subjects(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    defaults = {
        "town": "Ashby",
        "property_type": "Apartment",
        "area_sqm": 100.0,
        "requested_at": make_timestamp(10),
    }
    return table(
        spark,
        SUBJECT_SCHEMA,
        (
            {**defaults, "subject_id": n, **override}
            for n, override in enumerate(overrides)
        ),
    )


def generate_advert_overrides(count: int, seed: int = 1) -> list[dict]:
    """Generate overrides for a small, skewed market where price depends on area, town and property type."""
    rng = random.Random(seed)
    sqm_price_by_town = {
        "Ashby": 30_000,
        "Brook": 55_000,
        "Cliff": 90_000,
        "Dale": 20_000,
    }
    adverts = []
    for _ in range(count):
        town = rng.choices(list(sqm_price_by_town), [12, 5, 3, 0.4])[0]
        property_type = rng.choices(["Apartment", "Villa", "Chalet"], [6, 3, 1])[0]
        area = float(rng.randint(40, 400))
        price = (
            area
            * sqm_price_by_town[town]
            * (1.5 if property_type == "Villa" else 1)
            * rng.lognormvariate(0, 0.15)
        )
        adverts.append(
            {
                "city": "North" if town < "C" or rng.random() < 0.2 else "South",
                "town": town,
                "district": f"District {rng.randint(1, 3)}",
                "subdistrict": rng.choice(
                    [None, *(f"{town} Park {n}" for n in range(12))]
                ),
                "property_type": property_type,
                "area_value": area,
                "price_egp": round(price, -5),
                "bedrooms": rng.choice(
                    [None, "studio", *[str(int(area // 70) + 1)] * 12]
                ),
                "bathrooms": str(rng.randint(1, 2)),
                "furnished": rng.choice(["YES", "NO", None]),
                "images_count": rng.choice([None, *range(12)]),
                "lat": rng.choice([NAN, 30 + rng.random(), 30.5]),
            }
        )
    return adverts


def collect_column(df: DataFrame, column: str, order: str = "source_order") -> list:
    """Collect one column or expression into a list, sorted by ``order``."""
    return [row[0] for row in df.orderBy(order).selectExpr(column).collect()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.selectExpr(*columns or "*").collect()),
        key=lambda row: [(x is None, x) for x in row],
    )
