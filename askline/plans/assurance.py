"""Reconciliation and data quality checks on a run's published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.functions.sql import text
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    create_local_df,
    select_columns,
    union,
)
from askline.plans.market_run import LISTING_TABLES, tables_of_last_run
from askline.sources.tables import Outputs

# Each rule is a predicate on an advert's row counts across the tables.
_RECONCILIATION_RULES = {
    "every advert is kept or audited as a repost": "scrape = deduplicated_listings + repost_audit",
    "every kept advert is cleaned or excluded": "deduplicated_listings = cleaned_listings + exclusion_audit",
    "every cleaned listing is in the mart once": "cleaned_listings = market_mart AND market_mart <= 1",
    "the opportunities are the mart's mispriced rows": "opportunities = mispriced",
}
_MART_RULES = {
    "every listing has a positive fair price": "nanvl(predicted_fair_price, 0) > 0",
    "every fair range is in order": "lower_fair_price <= upper_fair_price",
    "every listing has a tier": "market_tier IS NOT NULL",
}


def compute_control_totals(outputs: Outputs) -> DataFrame:
    """Compute control totals for a run's ``LISTING_TABLES``, for comparison across runs."""
    listing_dfs = [
        select_columns(
            outputs.read(name), "source_order", "price_egp", output_name=text(name)
        )
        for name in LISTING_TABLES
    ]
    table_names_df = create_local_df(
        outputs.spark, zip(LISTING_TABLES), "output_name string"
    )
    return aggregate(
        union([*listing_dfs, table_names_df]),
        ["output_name"],
        records="count(source_order)",
        distinct_records="count(DISTINCT source_order)",
        total_price="sum(IF(nanvl(price_egp, 0) > 0, price_egp, 0))",
    )


def check_run(scrape: DataFrame, outputs: Outputs) -> DataFrame:
    """Validate a run and return one row per check, with ``checked`` and ``failures`` counts.

    A run without training has no train/test split, so its test predictions check is skipped.
    """
    mart = outputs.read("market_mart")
    reconciliation_rules = dict(_RECONCILIATION_RULES)
    published_tables = list(LISTING_TABLES)
    if "test_predictions" not in tables_of_last_run(outputs):
        published_tables.remove("test_predictions")
    else:
        reconciliation_rules["the test predictions are the mart's test rows"] = (
            "test_predictions = held_out"
        )
    tables = {
        **{name: outputs.read(name) for name in published_tables},
        "scrape": scrape,
        "held_out": mart.filter("data_split = 'test'"),
        "mispriced": mart.filter("pricing_status <> 'Fairly priced'"),
    }
    occurrences = union(
        select_columns(table, "source_order", holder=text(name))
        for name, table in tables.items()
    )
    advert_counts = aggregate(
        occurrences,
        ["source_order"],
        **{name: f"count_if(holder = {text(name)})" for name in tables},
    )
    split_groups = aggregate(
        mart, ["split_group"], undivided="min(data_split) <=> max(data_split)"
    )
    results = [
        _count_check_failures(advert_counts, reconciliation_rules),
        _count_check_failures(mart, _MART_RULES),
        _count_check_failures(
            split_groups, {"no compound spans two splits": "undivided"}
        ),
    ]
    return with_columns(union(results), passed="failures = 0")


def _count_check_failures(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    failure_aggs = {
        f"failed_{index}": f"count_if(({condition}) IS NOT TRUE)"
        for index, condition in enumerate(checks.values())
    }
    rows = (
        {"check_name": text(name), "checked": "checked", "failures": failure_col}
        for name, failure_col in zip(checks, failure_aggs)
    )
    return explode_variants(aggregate(df, checked="count(*)", **failure_aggs), [], rows)
