"""Feature scaling and encoding, with statistics fitted on the training set only.

Vocabularies grow with the data, so they are stored as lookup tables and joined, not held as in-memory lists.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from askline.config import DEFAULTS
from askline.functions.sql import array, number, text
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    collect_single_row,
    select_columns,
)
from askline.operators.lookup import Lookup
from askline.operators.quantiles import Quantile, median, summarize
from askline.operators.ranking import RunningTotal, running_totals
from askline.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from askline.session import run_concurrently

LEVEL_KEYS = ["feature", "level_name"]

# Targets are summed as fixed-point integers so that the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**20
_NUM_FOLDS = 5
_PRIOR_ROWS = 10
# Locations are encoded relative to their parent location, so an unseen one falls back to the parent's mean.
_PARENT_FEATURES = {"district": ["town"], "submarket_or_compound": ["town", "district"]}


def unpivot_categorical_features(
    df: DataFrame, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the categorical features into ``feature`` and ``level_name`` columns."""
    return explode_variants(
        df,
        id_columns,
        ({"feature": text(name), "level_name": name} for name in CATEGORICAL_FEATURES),
    )


@dataclass(frozen=True)
class RobustScaler:
    """Imputes nulls with the median, then centres on it and scales by the interquartile range."""

    centres: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
    ) -> RobustScaler:
        medians = collect_single_row(
            summarize(train_df, **{name: median(name) for name in features})
        )
        centres = {name: medians[name] or 0.0 for name in features}
        imputed_exprs = {
            name: f"coalesce({name}, {number(centre)})"
            for name, centre in centres.items()
        }
        quartile_aggs = {
            f"{name}_{quartile}": Quantile(imputed_exprs[name], quartile / 4)
            for name in features
            for quartile in (1, 3)
        }
        quartiles = collect_single_row(summarize(train_df, **quartile_aggs))
        iqrs = {
            name: (quartiles[f"{name}_3"] or 0.0) - (quartiles[f"{name}_1"] or 0.0)
            for name in features
        }
        return cls(centres, {name: iqr or 1.0 for name, iqr in iqrs.items()})

    def scaled(self) -> dict[str, str]:
        """Return a SQL expression for each scaled feature."""
        return {
            name: f"coalesce(({name} - {number(centre)}) / {number(self.spreads[name])}, 0D)"
            for name, centre in self.centres.items()
        }


@dataclass(frozen=True)
class CategoryEncoder:
    """Assigns ordinal and one-hot indices to the levels seen in training, in code point order.

    Infrequent levels share the last one-hot index. Unseen levels get ordinal -1 and no one-hot index.
    """

    vocabulary: Lookup

    @classmethod
    def fit(
        cls, train_df: DataFrame, min_level_rows: int = DEFAULTS.ridge.min_level_rows
    ) -> CategoryEncoder:
        levels_df = aggregate(
            unpivot_categorical_features(train_df),
            LEVEL_KEYS,
            frequent=f"count(*) >= {min_level_rows}",
        )
        ranked_df = running_totals(
            levels_df,
            "level_name",
            ["feature"],
            seen=RunningTotal(),
            common=RunningTotal("int(frequent)"),
        )
        one_hot_expr = "int(IF(frequent, common_upto - 1, common_total))"
        return cls(
            Lookup.of(
                select_columns(
                    ranked_df,
                    *LEVEL_KEYS,
                    ordinal_index="int(seen_upto - 1)",
                    one_hot_index=one_hot_expr,
                )
            )
        )

    def long_codes(
        self, df: DataFrame, id_columns: Sequence[str] = ("source_order",)
    ) -> DataFrame:
        """Return the ordinal and one-hot indices in long format, one row per input row and feature."""
        return with_columns(
            self.vocabulary.join(
                unpivot_categorical_features(df, id_columns), LEVEL_KEYS
            ),
            ordinal_index="coalesce(ordinal_index, -1)",
        )

    def with_codes(self, df: DataFrame, code_column: str) -> DataFrame:
        """Add each feature's ``code_column`` value as ``<feature>_code``, which is null for unseen levels."""
        return join_level_codes(df, self.vocabulary, code_column)

    def indicator_counts(self) -> dict[str, int]:
        """Return the number of one-hot indicators for each feature."""
        return dict(
            aggregate(
                self.vocabulary.frame, ["feature"], indicators="max(one_hot_index) + 1"
            ).collect()
        )


@dataclass(frozen=True)
class Preprocessor:
    """The scaler and category encoder shared by the ridge and random forest models."""

    scaler: RobustScaler
    codes: CategoryEncoder

    @classmethod
    def fit(
        cls, train_df: DataFrame, min_level_rows: int = DEFAULTS.ridge.min_level_rows
    ) -> Preprocessor:
        fit_steps = (
            lambda: RobustScaler.fit(train_df),
            lambda: CategoryEncoder.fit(train_df, min_level_rows),
        )
        return cls(*run_concurrently(train_df.sparkSession, *fit_steps))


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each level as its premium in log price per square metre, smoothed towards 0.

    This orders high-cardinality features such as compound names by the target, so a tree can
    separate their levels in one split. Training rows use out-of-fold encoding (five folds by
    ``split_group``) to prevent target leakage from a listing and its reposts, which makes
    their encodings comparable to those of held-out rows. Unseen levels are encoded as 0.
    """

    premiums: Lookup
    seed: int = DEFAULTS.boosting.seed

    @classmethod
    def fit(
        cls, train_df: DataFrame, seed: int = DEFAULTS.boosting.seed
    ) -> TargetEncoder:
        target_expr = f"bigint(log_price_per_sqm * {_FIXED_POINT_SCALE})"
        targets_df = select_columns(
            train_df,
            "source_order",
            "split_group",
            *CATEGORICAL_FEATURES,
            rate=target_expr,
        )
        mean_expr = "sum(rate) DIV nullif(count(*), 0)"

        def compute_parent_means(name: str) -> Lookup:
            return Lookup.of(
                aggregate(
                    targets_df, _PARENT_FEATURES[name], **{f"around_{name}": mean_expr}
                )
            )

        global_mean, *parent_lookups = run_concurrently(
            train_df.sparkSession,
            lambda: collect_single_row(aggregate(targets_df, mean=mean_expr))["mean"]
            or 0,
            *(partial(compute_parent_means, name) for name in _PARENT_FEATURES),
        )
        enriched_df = with_columns(targets_df, fold=_fold_expr(seed))
        for join_keys, lookup in zip(_PARENT_FEATURES.values(), parent_lookups):
            enriched_df = lookup.join(enriched_df, join_keys)
        prior_means = {
            name: f"around_{name}" if name in _PARENT_FEATURES else f"{global_mean}L"
            for name in CATEGORICAL_FEATURES
        }
        residual_exprs = (
            {
                "feature": text(name),
                "level_name": name,
                "excess": f"rate - {prior_means[name]}",
            }
            for name in prior_means
        )
        fold_stats_df = aggregate(
            explode_variants(enriched_df, ["fold"], residual_exprs),
            [*LEVEL_KEYS, "fold"],
            excess="sum(excess)",
            records="count(*)",
        )
        # One out-of-fold premium per fold, followed by one computed from all rows.
        premiums_expr = array(
            f"sum(IF(fold = {fold}, 0, excess)) / (sum(IF(fold = {fold}, 0, records)) + {_PRIOR_ROWS}) / {_FIXED_POINT_SCALE}"
            for fold in range(_NUM_FOLDS + 1)
        )
        return cls(
            Lookup.of(aggregate(fold_stats_df, LEVEL_KEYS, premium=premiums_expr)), seed
        )

    def with_inputs(self, df: DataFrame, training: bool = False) -> DataFrame:
        """Add the ``inputs`` feature vector. Missing numeric values sort below all other values."""
        numeric_exprs = [
            f"least(greatest(nanvl(double({name}), NULL), -1e9D), 1e9D)"
            for name in NUMERIC_FEATURES
        ]
        fold_index = _fold_expr(self.seed) if training else _NUM_FOLDS
        categorical_exprs = [
            f"coalesce({name}_code[{fold_index}], 0D)" for name in CATEGORICAL_FEATURES
        ]
        encoded_df = with_columns(
            join_level_codes(df, self.premiums, "premium"),
            inputs=array([*numeric_exprs, *categorical_exprs]),
        )
        return encoded_df.drop(*(f"{name}_code" for name in CATEGORICAL_FEATURES))


def _fold_expr(seed: int) -> str:
    return f"int(pmod(xxhash64(split_group, {seed}), {_NUM_FOLDS}))"


def join_level_codes(df: DataFrame, lookup: Lookup, value_column: str) -> DataFrame:
    """Join ``lookup`` on each categorical feature, adding its ``value_column`` as ``<feature>_code``."""
    for name in CATEGORICAL_FEATURES:
        df = lookup.part(
            f"feature = {text(name)}",
            **{name: "level_name", f"{name}_code": value_column},
        ).join(df, [name])
    return df
