"""Data quality metrics for a scrape and the issue report derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.functions.adverts import IS_PLACEHOLDER, is_room_keyword
from askline.functions.sql import text
from askline.functions.values import parse_timestamp, null_if_missing, full_match
from askline.operators.frames import (
    aggregate,
    explode_variants,
    create_local_df,
    collect_single_row,
)
from askline.quality.profile import profile_duplicate_keys
from askline.reposts.blocks import block_sizes, with_block_key
from askline.schemas import ADVERT_SCHEMA, SCRAPE_SCHEMA, require_columns
from askline.session import run_concurrently

_EXPECTED_FIELDS = (
    "price_egp",
    "area_value",
    "property_type",
    "bedrooms",
    "bathrooms",
    "district",
    "subdistrict",
    "completion_status",
    "payment_method",
    "furnished",
)
_URL_PATTERN = r"(?i:https?)://(?U:[^/?#\s]\S*)"

# Maps each metric name to the SQL predicate for the rows it counts.
METRICS = {
    "rows": "true",
    "placeholder_rows": IS_PLACEHOLDER,
    **{
        f"missing_{name}": f"{null_if_missing(name, ADVERT_SCHEMA[name])} IS NULL"
        for name in _EXPECTED_FIELDS
    },
    "nonpositive_price": "price_egp <= 0",
    "nonpositive_area": "area_value <= 0",
    "bedrooms_studio": is_room_keyword("bedrooms", "studio"),
    "bathrooms_none": is_room_keyword("bathrooms", "none"),
    "bedrooms_7plus": is_room_keyword("bedrooms", "7+"),
    "bathrooms_7plus": is_room_keyword("bathrooms", "7+"),
    "malformed_urls": f"detail_url <> '' AND NOT {full_match('detail_url', _URL_PATTERN)}",
    "invalid_listed_date": f"{parse_timestamp('listed_date')} IS NULL",
    "invalid_scraped_at": f"{parse_timestamp('scraped_at')} IS NULL",
}

_ISSUE_SCHEMA = (
    "issue_id string, issue string, affected_records bigint, affected_percent double, "
    "min_price double, max_price double, min_area double, max_area double, constant_columns string"
)


def quality_metrics(scrape: DataFrame) -> DataFrame:
    """Count the rows matching each predicate in ``METRICS`` in a single scan."""
    counts = aggregate(require_columns(scrape, ADVERT_SCHEMA), **_metric_counts())
    return explode_variants(
        counts, [], ({"metric": text(name), "records": f"`{name}`"} for name in METRICS)
    )


def constant_columns(scrape: DataFrame) -> list[str]:
    """Return the advert columns with at most one distinct non-missing value."""
    column_exprs = {
        name: null_if_missing(name, sql_type)
        for name, sql_type in ADVERT_SCHEMA.items()
    }
    is_constant = collect_single_row(
        aggregate(
            scrape,
            **{
                name: f"min({expr}) <=> max({expr})"
                for name, expr in column_exprs.items()
            },
        )
    )
    return [name for name in ADVERT_SCHEMA if is_constant[name]]


def list_issues(scrape: DataFrame) -> DataFrame:
    """Report the ten known data quality issues, Q001 to Q010, and how much of the scrape each affects."""
    require_columns(scrape, SCRAPE_SCHEMA)
    min_max_exprs = {
        f"{agg_func}_{column}": f"{agg_func}({null_if_missing(column, 'double')})"
        for column in ("price_egp", "area_value")
        for agg_func in ("min", "max")
    }
    stats, block_stats, reference_stats, constant_names = run_concurrently(
        scrape.sparkSession,
        lambda: collect_single_row(
            aggregate(scrape, **_metric_counts(), **min_max_exprs)
        ),
        lambda: collect_single_row(
            aggregate(
                block_sizes(with_block_key(scrape)),
                members="coalesce(sum(block_size), 0)",
            )
        ),
        lambda: collect_single_row(profile_duplicate_keys(scrape, ["reference"])),
        lambda: constant_columns(scrape),
    )

    def compute_impact(*metrics: str, records: int = 0) -> tuple[int, float | None]:
        records += sum(stats[name] for name in metrics)
        return records, 100 * records / stats["rows"] if stats["rows"] else None

    issues = {
        "Placeholders that advertise no property": compute_impact("placeholder_rows"),
        "Adverts that may be reposts": compute_impact(records=block_stats["members"]),
        "Advertiser codes used more than once": compute_impact(
            records=reference_stats["rows_involved"]
        ),
        "Bedrooms not given as a number": compute_impact(
            "missing_bedrooms", "bedrooms_studio", "bedrooms_7plus"
        ),
        "Bathrooms not given as a number": compute_impact(
            "missing_bathrooms", "bathrooms_none", "bathrooms_7plus"
        ),
        "No completion status": compute_impact("missing_completion_status"),
        "No payment method": compute_impact("missing_payment_method"),
        "No furnishing stated": compute_impact("missing_furnished"),
        "Prices and areas span implausible ranges": (
            None,
            None,
            *(stats[name] for name in min_max_exprs),
        ),
        "Columns with a single value or none": (
            len(constant_names),
            None,
            *(None for _ in min_max_exprs),
            ", ".join(constant_names),
        ),
    }
    issue_rows = (
        (f"Q{number:03}", title, *issues[title])
        for number, title in enumerate(issues, start=1)
    )
    return create_local_df(scrape.sparkSession, issue_rows, _ISSUE_SCHEMA)


def _metric_counts() -> dict[str, str]:
    return {
        f"`{name}`": f"count_if({condition})" for name, condition in METRICS.items()
    }
