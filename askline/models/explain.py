"""Feature importances and contributions for the boosted model. Contributions show association, not causation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askline.config import DEFAULTS
from askline.functions.sql import array, struct, text, string_array
from askline.models.boosting import BoostedModel
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    create_local_df,
    select_columns,
    row_count,
)
from askline.operators.ranking import number_rows
from askline.schemas import FEATURES

_MIN_TASK_ROWS, _FULL_TASK_ROWS = 400, 50_000
_FEATURE_VALUES = array(f"string({name})" for name in FEATURES)
_IMPACT_COLUMNS = {
    "direction": "IF(contribution >= 0, 'Raises estimate', 'Lowers estimate')",
    "pct_impact": "expm1(contribution) * 100",
}


def rank_features(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Rank features by their percentage of the total split gain (variance reduction)."""
    gains = model.trees.gains(len(FEATURES))
    importances = sorted(
        zip(FEATURES, (100 * gains / (gains.sum() or 1)).tolist()),
        key=lambda pair: (-pair[1], pair[0]),
    )
    ranked_rows = ((*pair, rank) for rank, pair in enumerate(importances, start=1))
    return create_local_df(
        spark, ranked_rows, "feature string, importance double, list_rank bigint"
    )


def explain(model: BoostedModel, df: DataFrame, id_column: str) -> DataFrame:
    """Add per-row feature ``contributions``, repartitioning first because they cost far more than a shuffle.

    Each task rebuilds the tables for all trees, so another wave of tasks is added only once the existing tasks are full.
    """
    num_rows = row_count(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_rows // _MIN_TASK_ROWS + 1,
        num_cores * (num_rows // (num_cores * _FULL_TASK_ROWS) + 1),
    )
    return model.with_contributions(df.repartition(num_partitions, id_column))


def explode_contributions(
    explained_df: DataFrame, id_column: str = "source_order"
) -> DataFrame:
    """Explode ``contributions`` into one row per input row and feature."""
    feature_exprs = (
        {
            "feature": text(name),
            "feature_value": f"string({name})",
            "contribution": f"contributions[{index}]",
        }
        for index, name in enumerate(FEATURES)
    )
    prediction_columns = ["base_log_price", "predicted_log_price"]
    exploded_df = with_columns(
        explode_variants(explained_df, [id_column, *prediction_columns], feature_exprs),
        **_IMPACT_COLUMNS,
    )
    return exploded_df.selectExpr(
        id_column,
        "feature",
        "feature_value",
        "contribution",
        *_IMPACT_COLUMNS,
        *prediction_columns,
    )


def largest_contributions(
    explained_df: DataFrame,
    limit: int = DEFAULTS.valuation.explained_features,
    id_column: str = "subject_id",
) -> DataFrame:
    """Return each row's top features by absolute contribution, sorting within the row to avoid a shuffle."""
    entry_expr = struct(
        weakness="-abs(value)",
        feature=f"{string_array(FEATURES)}[place]",
        place="place",
        contribution="value",
    )
    top_entries_expr = f"slice(sort_array(transform(contributions, (value, place) -> {entry_expr})), 1, {limit})"
    exploded_df = explained_df.selectExpr(
        id_column,
        f"{_FEATURE_VALUES} AS shown",
        f"posexplode({top_entries_expr}) AS (position, entry)",
    )
    ranked_df = select_columns(
        exploded_df,
        id_column,
        list_rank="position + 1L",
        feature="entry.feature",
        feature_value="shown[entry.place]",
        contribution="entry.contribution",
    )
    return with_columns(ranked_df, **_IMPACT_COLUMNS)


def mean_contributions(explained_df: DataFrame) -> DataFrame:
    """Rank features by their mean absolute contribution across all rows."""
    mean_abs_aggs = {
        name: f"coalesce(avg(abs(contributions[{index}])), 0)"
        for index, name in enumerate(FEATURES)
    }
    means_df = aggregate(explained_df, records="count(*)", **mean_abs_aggs)
    feature_exprs = (
        {"feature": text(name), "test_rows": "records", "mean_abs_contribution": name}
        for name in FEATURES
    )
    return number_rows(
        explode_variants(means_df, [], feature_exprs),
        ["mean_abs_contribution DESC", "feature"],
        at_most=len(FEATURES),
    )
