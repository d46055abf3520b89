"""Monitor model drift by comparing weekly metrics on later scrapes with the model's test metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, Settings
from askline.functions.sql import number
from askline.functions.values import to_utc_date
from askline.market.cleaning import clean_listings
from askline.models.evaluation import SLICE_MEASURES
from askline.models.fair_price import FairPriceModel
from askline.operators.frames import (
    aggregate,
    with_columns,
    collect_single_row,
    select_columns,
    union,
)
from askline.operators.quantiles import median, summarize
from askline.schemas import FEATURES
from askline.sources.tables import Outputs
from askline.sources.workspace import materialize, stage

# Drift indicators, each reported as a share of a period's listings.
_RATE_CONDITIONS = {
    "coverage": "pricing_status = 'Fairly priced'",
    "out_of_range_share": "out_of_distribution_flags > 0",
    "low_confidence_share": "model_confidence = 'Low'",
    "unseen_level_share": "has_unseen_level",
}


def report_drift(
    model_path: str,
    test_rows: DataFrame,
    sightings: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish and return ``model_drift`` without retraining or modifying the saved model.

    ``period`` is ``test``, the Monday of the UTC week in which the sightings were scraped, or ``undated``.
    Duplicate deliveries of a sighting count once. A rising ``mape_ratio`` (relative to the test period) or a
    ``median_price_ratio`` drifting away from 1 indicates that the model needs retraining.
    """
    model = FairPriceModel.load(outputs.spark, model_path)
    required_columns = (*FEATURES, "price_egp")
    week_expr = (
        f"coalesce(string(trunc({to_utc_date('scraped_time')}, 'week')), 'undated')"
    )
    rescraped = select_columns(
        clean_listings(sightings, settings.cleaning),
        "rescrape_id",
        *required_columns,
        period=week_expr,
    ).distinct()
    listings = union(
        [
            select_columns(
                test_rows, "source_order", *required_columns, period="'test'"
            ),
            rescraped,
        ]
    )
    scored = model.profile.with_novelty(
        model.score(stage(listings), settings.confidence)
    )
    period_metrics = materialize(
        summarize(
            stage(
                select_columns(
                    scored,
                    "period",
                    "price_egp",
                    "predicted_fair_price",
                    **_RATE_CONDITIONS,
                )
            ),
            ["period"],
            records="count(*)",
            **SLICE_MEASURES,
            median_price_ratio=median("price_egp / predicted_fair_price"),
            **{name: f"avg(int({name}))" for name in _RATE_CONDITIONS},
        )
    )
    test_mape = collect_single_row(
        aggregate(period_metrics.filter("period = 'test'"), mape="max(mape)")
    )["mape"]
    report = with_columns(
        period_metrics, mape_ratio=f"try_divide(mape, {number(test_mape)})"
    )
    output_columns = (
        "period",
        "records",
        *SLICE_MEASURES,
        "mape_ratio",
        "median_price_ratio",
        *_RATE_CONDITIONS,
    )
    return outputs.write_summary(
        "model_drift", report.select(*output_columns), ["period"]
    )
