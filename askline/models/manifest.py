"""Metadata for a saved model: its training configuration and test metrics."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from askline.config import Settings
from askline.operators.frames import create_local_df
from askline.sources.tables import Outputs

_MANIFEST_FILE = "manifest.json"
_SPLIT_SIZES = ("train_rows", "validation_rows", "test_rows")
_MEASURES = (
    "q05",
    "q95",
    "mae_egp",
    "rmse_egp",
    "r2",
    "median_ae_egp",
    "mape",
    "smape",
    "rmse_log",
)


@dataclass(frozen=True)
class Manifest:
    """Model metadata. ``rounds`` is None for non-tree models, and ``settings`` holds the full training configuration."""

    kind: str
    target: str
    features: list[str]
    rounds: int | None
    settings: dict
    split_sizes: dict[str, int]
    calibration: dict
    test_metrics: dict

    @staticmethod
    def void(model_dir: Outputs) -> None:
        """Invalidate the manifest before the model's tables are overwritten."""
        model_dir.write_json(_MANIFEST_FILE, {})

    def save(self, model_dir: Outputs) -> None:
        model_dir.write_json(_MANIFEST_FILE, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load the manifest of the model at ``path`` without reading any listings or model tables."""
        try:
            return cls(**Outputs(spark, path).read_json(_MANIFEST_FILE, default={}))
        except TypeError as exc:
            reason = "its manifest is absent, unfinished or unreadable"
            raise FileNotFoundError(
                f"there is no saved model at {path}: {reason}"
            ) from exc

    def changed_cleaning(self, settings: Settings) -> dict[str, tuple]:
        """Return ``(saved, current)`` values for each cleaning rule that has changed since training."""
        saved_rules = self.settings["cleaning"]
        current_rules = json.loads(settings.to_json())["cleaning"]
        return {
            name: (saved_rules.get(name), value)
            for name, value in current_rules.items()
            if saved_rules.get(name) != value
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the manifest as a single-row DataFrame."""
        boosting_settings = {} if self.rounds is None else self.settings["boosting"]
        metrics = self.calibration | self.test_metrics
        columns = {
            "model string": self.kind,
            "target string": self.target,
            "features string": ", ".join(self.features),
            "random_seed int": boosting_settings.get("seed"),
            "max_depth int": boosting_settings.get("max_depth"),
            "learning_rate double": boosting_settings.get("learning_rate"),
            "rounds int": self.rounds,
            **{f"{name} bigint": self.split_sizes[name] for name in _SPLIT_SIZES},
            **{f"{name} double": metrics[name] for name in _MEASURES},
        }
        return create_local_df(spark, [columns.values()], ", ".join(columns))
