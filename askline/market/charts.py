"""Histogram and box plot data for the market charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from askline.functions.sql import number
from askline.operators.frames import aggregate, explode_variants, collect_single_row
from askline.operators.histogram import BinSpec, compute_histograms
from askline.operators.lookup import Lookup
from askline.operators.quantiles import Quantile, summarize

PRICE_BINS = {
    "price": BinSpec("price_egp", 55),
    "log10_price": BinSpec("log10(price_egp)", 45),
}


def price_distribution(listings: DataFrame) -> DataFrame:
    """Compute asking price histograms on linear and logarithmic scales."""
    return compute_histograms(listings, PRICE_BINS)


def box_stats(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute quartiles per group, with whiskers at the most extreme values within 1.5 IQR of the box."""
    quartiles = summarize(
        df, group_cols, **{f"q{n}": Quantile(value_col, n / 4) for n in (1, 2, 3)}
    )
    max_whisker_length = "1.5D * (q3 - q1)"
    return aggregate(
        Lookup.of(quartiles).join(df, group_cols, "inner"),
        group_cols,
        listings="count(*)",
        whisker_low=f"min(IF({value_col} >= q1 - {max_whisker_length}, least({value_col}, q1), q1))",
        q1="min(q1)",
        q2="min(q2)",
        q3="min(q3)",
        whisker_high=f"max(IF({value_col} <= q3 + {max_whisker_length}, greatest({value_col}, q3), q3))",
    )


def view_price_distribution(matches: DataFrame) -> DataFrame:
    """Compute an asking price histogram for each saved view."""
    return compute_histograms(
        matches, {"price": PRICE_BINS["price"]}, ["filter_id"]
    ).drop("measure")


def view_rate_boxes(matches: DataFrame) -> DataFrame:
    """Compute price per sqm box plot statistics by saved view and property type, excluding each view's top 1%."""
    cutoffs = Lookup.of(
        summarize(matches, ["filter_id"], cap=Quantile("price_per_sqm", 0.99))
    )
    trimmed = cutoffs.join(matches, ["filter_id"], "inner").filter(
        "price_per_sqm <= cap"
    )
    return box_stats(trimmed, "price_per_sqm", ["filter_id", "property_type"])


def rate_boxes(listings: DataFrame) -> DataFrame:
    """Compute price per sqm box plot statistics by type, by type excluding the top 1%, and by compound and type."""
    cutoff = collect_single_row(
        summarize(listings, cap=Quantile("price_per_sqm", 0.99))
    )["cap"]
    compound_col = "submarket_or_compound"
    scopes = (
        {"scope": "'type'", compound_col: "''", "shown": "true"},
        {
            "scope": "'type_trimmed'",
            compound_col: "''",
            "shown": f"price_per_sqm <= {number(cutoff)}",
        },
        {
            "scope": "'compound'",
            compound_col: compound_col,
            "shown": f"{compound_col} <> 'Unknown'",
        },
    )
    prices_by_scope = explode_variants(
        listings, ["source_order", "property_type", "price_per_sqm"], scopes
    ).filter("shown")
    return box_stats(
        prices_by_scope, "price_per_sqm", ["scope", compound_col, "property_type"]
    )
