"""Evaluate predicted fair prices against asking prices: overall and per-slice metrics, largest errors and histograms.

Every function expects a DataFrame with ``price_egp`` and ``predicted_fair_price`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from askline.functions.pricing import difference
from askline.functions.sql import number, text
from askline.operators.frames import (
    with_columns,
    explode_variants,
    collect_single_row,
    select_columns,
)
from askline.operators.histogram import BinSpec, compute_histograms
from askline.operators.quantiles import Quantile, median, summarize
from askline.operators.ranking import top_n_per_group

SLICE_DIMENSIONS = ("property_type", "market_region", "market_tier", "town")
COVERAGE = "avg(IF(pricing_status = 'Fairly priced', 1, 0))"

_ABSOLUTE_ERROR = "abs(price_egp - predicted_fair_price)"
_RESIDUAL = difference("price_egp", "predicted_fair_price")
_MEASURES = {
    "records": "count(*)",
    "mae_egp": f"avg({_ABSOLUTE_ERROR})",
    "rmse_egp": f"sqrt(avg({_ABSOLUTE_ERROR} * {_ABSOLUTE_ERROR}))",
    "r2": f"IF(min(price_egp) < max(price_egp), 1 - try_divide(avg({_ABSOLUTE_ERROR} * {_ABSOLUTE_ERROR}), var_pop(price_egp)), NULL)",
    "median_ae_egp": median(_ABSOLUTE_ERROR),
    "mape": f"avg({_ABSOLUTE_ERROR} / greatest(price_egp, 1))",
    "smape": f"avg(2 * {_ABSOLUTE_ERROR} / greatest(price_egp + predicted_fair_price, 1))",
}
# Per-slice error metrics. Residuals within rounding tolerance count as zero.
SLICE_MEASURES = {
    "mae_egp": f"avg(abs({_RESIDUAL}))",
    "median_ae_egp": median(f"abs({_RESIDUAL})"),
    "mape": f"avg(abs({_RESIDUAL}) / price_egp)",
}


def compute_error_metrics(
    predictions_df: DataFrame, group_by: Sequence[str] = (), /, **extra_metrics: str
) -> DataFrame:
    """Compute MAE, RMSE and median absolute error in EGP, plus R-squared, MAPE and SMAPE, per group."""
    return summarize(predictions_df, group_by, **_MEASURES, **extra_metrics)


def error_metrics_by_split(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics and prediction interval coverage for each data split."""
    return compute_error_metrics(scored_df, ["data_split"], coverage=COVERAGE)


def with_errors(predictions_df: DataFrame) -> DataFrame:
    return with_columns(
        predictions_df,
        absolute_error=_ABSOLUTE_ERROR,
        absolute_percentage_error=f"{_ABSOLUTE_ERROR} / price_egp",
    )


def errors_by_slice(
    predictions_df: DataFrame, dimensions: Sequence[str] = SLICE_DIMENSIONS
) -> DataFrame:
    """Compute error metrics for each value of each dimension."""
    slice_exprs = ({"dimension": text(name), "level_name": name} for name in dimensions)
    slices_df = explode_variants(
        predictions_df, ["price_egp", "predicted_fair_price"], slice_exprs
    )
    return summarize(
        slices_df, ["dimension", "level_name"], sample_size="count(*)", **SLICE_MEASURES
    )


def largest_errors(predictions_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the listings with the largest absolute errors, compared at two decimal places."""
    return top_n_per_group(
        with_errors(predictions_df),
        ["round(absolute_error, 2) DESC", "source_order"],
        limit,
    )


def error_distribution(predictions_df: DataFrame) -> DataFrame:
    """Compute histograms of residuals (in millions, clipped to the central 98%) and relative errors.

    ``in_view`` is false for relative error bins that start above the 95th percentile.
    """
    errors_df = select_columns(
        predictions_df,
        residual=f"{_RESIDUAL} / 1000000",
        relative=f"abs({_RESIDUAL}) / price_egp",
    )
    quantile_aggs = {
        "low": Quantile("residual", 0.01),
        "high": Quantile("residual", 0.99),
        "seen": Quantile("relative", 0.95),
    }
    lower, upper, display_limit = map(
        number, collect_single_row(summarize(errors_df, **quantile_aggs))
    )
    bin_specs = {
        "residual_millions": BinSpec(
            f"least(greatest(residual, {lower}), {upper})", 45
        ),
        "percentage_error": BinSpec("relative", 50),
    }
    return with_columns(
        compute_histograms(errors_df, bin_specs),
        in_view=f"measure <> 'percentage_error' OR bin_low <= {display_limit}",
    )


def trim_price_outliers(predictions_df: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Keep rows whose asking and predicted prices are both at most ``cap``, the larger of the two columns' quantiles."""
    price_columns = ("price_egp", "predicted_fair_price")
    thresholds = collect_single_row(
        summarize(
            predictions_df, **{name: Quantile(name, quantile) for name in price_columns}
        )
    )
    with_cap_df = with_columns(
        predictions_df, cap=f"greatest({', '.join(map(number, thresholds))})"
    )
    return with_cap_df.filter(
        " AND ".join(f"{difference(name, 'cap')} <= 0" for name in price_columns)
    )
