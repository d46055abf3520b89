"""Interpretable baseline model that predicts the median price of similar listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from askline.functions.sql import case_when, map_value, number, is_in
from askline.operators.frames import with_columns, explode_variants
from askline.operators.lookup import Lookup
from askline.operators.quantiles import median, summarize
from askline.sources.tables import Outputs

_FALLBACK_LEVELS = (
    {"level": "'town_type'", "town": "town", "property_type": "property_type"},
    {"level": "'type'", "town": "''", "property_type": "property_type"},
    {"level": "'global'", "town": "''", "property_type": "''"},
)


@dataclass(frozen=True)
class MedianBaseline:
    """Predicts the median log price by town and property type, falling back to the type, then the global median."""

    kind: ClassVar[str] = "baseline"
    features: ClassVar[Sequence[str]] = ("town", "property_type")

    medians: Lookup
    by_type: dict[str, float]
    overall: float | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> MedianBaseline:
        levels_df = explode_variants(train_df, ["log_price"], _FALLBACK_LEVELS)
        return cls._from_medians(
            Lookup.of(
                summarize(
                    levels_df, list(_FALLBACK_LEVELS[0]), log_price=median("log_price")
                )
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_log_price`` and ``fit_level``, the fallback level used for the prediction."""
        segment_medians = self.medians.part(
            "level = 'town_type'", "town", "property_type", _segment="log_price"
        )
        type_medians = {name: number(value) for name, value in self.by_type.items()}
        level_cases = [
            ("_segment IS NOT NULL", "'town_type'"),
            (is_in("property_type", type_medians), "'type'"),
        ]
        return with_columns(
            segment_medians.join(df, ["town", "property_type"]),
            predicted_log_price=f"coalesce(_segment, {map_value('property_type', type_medians, number(self.overall))})",
            fit_level=case_when(level_cases, "'global'"),
        ).drop("_segment")

    def save(self, folder: Outputs) -> None:
        folder.write("medians", self.medians.frame)

    @classmethod
    def load(cls, folder: Outputs) -> MedianBaseline:
        return cls._from_medians(Lookup.stored(folder.read("medians")))

    @classmethod
    def _from_medians(cls, medians: Lookup) -> MedianBaseline:
        # Small enough to collect: one row per in-scope property type, plus the global median.
        fallbacks = medians.frame.filter("level <> 'town_type'").collect()
        type_medians = {
            row["property_type"]: row["log_price"]
            for row in fallbacks
            if row["level"] == "type"
        }
        return cls(
            medians,
            type_medians,
            next(
                (row["log_price"] for row in fallbacks if row["level"] == "global"),
                None,
            ),
        )
