"""The fair-price model: gradient-boosted trees with early stopping on a validation set.

Each tree is fitted to the residuals of all previous trees, without row or feature subsampling, and
is scaled by the learning rate. Inputs are binned once, at exact quantiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from askline.config import DEFAULTS, BoostingSettings
from askline.functions.sql import case_when, number
from askline.models.binning import BinEdges, to_bin_indices, compute_bin_edges
from askline.models.boosting_rounds import Block, Booster, Progress, Round
from askline.models.encoding import TargetEncoder
from askline.models.residual_trees import NO_SPLIT, Grower, Rows
from askline.models.trees import Trees, as_matrix
from askline.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    collect_single_row,
    select_columns,
    union,
)
from askline.operators.lookup import Lookup
from askline.schemas import FEATURES
from askline.session import task_rows, run_concurrently
from askline.sources.tables import Outputs
from askline.sources.workspace import materialize

# Below the lower bound, a pass finishes in less time than it takes to launch another task.
_ROWS_WORTH_A_TASK = 100_000
_MOST_TASK_ROWS = 4_000_000
# Approximate rows per block, chosen so that a block's columns fit in the CPU cache.
_BLOCK_ROWS = 60_000
_TREE_SCHEMA = "round int, feature array<bigint>, threshold array<double>, value array<double>, cover array<double>"
_ROUND_SCHEMA = (
    "round_no int, leaf_no array<int>, records array<bigint>, residual_sum array<double>, leaf_value array<double>,"
    " fit_rmse double, validation_rmse double, validation_mae double"
)


class FitSpec(NamedTuple):
    """Data and settings for one fit. With ``validation`` data, training stops ``patience`` rounds after the best round.

    Training also stops once the best round reaches ``enough_rounds``, for callers that only need to know whether it does.
    """

    train: DataFrame
    settings: BoostingSettings = DEFAULTS.boosting
    validation: DataFrame | None = None
    enough_rounds: float = math.inf


@dataclass(frozen=True)
class BoostedModel:
    """Predicts ``mean_log_price`` plus the output of its trees, or null if the training set was empty.

    On a newly fitted model, ``history`` holds every boosting round, including those after the best round.
    """

    kind: ClassVar[str] = "boosted"
    features: ClassVar[Sequence[str]] = FEATURES

    encoder: TargetEncoder
    mean_log_price: float | None
    trees: Trees
    history: Sequence[Round] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: BoostingSettings = DEFAULTS.boosting,
        validation_df: DataFrame | None = None,
    ) -> BoostedModel:
        """Fit ``max_rounds`` trees or, with ``validation_df``, keep those up to the first round with the lowest MAE."""
        return fit_boosted_models([FitSpec(train_df, settings, validation_df)])[0]

    def training_log(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty leaf of each round in ``history``, with the error metrics after that round."""
        rounds = []
        for round_no, (tree, leaf_values, *metrics) in enumerate(self.history, start=1):
            leaves = np.flatnonzero(tree.records)
            columns = (
                tree.records[leaves].astype(int),
                tree.residual_sum[leaves],
                leaf_values[leaves],
            )
            rounds.append(
                (round_no, list(range(1, len(leaves) + 1)), *columns, *metrics)
            )
        rounds_df = create_local_df(spark, rounds, _ROUND_SCHEMA)
        leaves = "inline(arrays_zip(leaf_no, records, residual_sum, leaf_value))"
        return rounds_df.selectExpr(
            "round_no", leaves, "fit_rmse", "validation_rmse", "validation_mae"
        )

    def predict(self, df: DataFrame) -> DataFrame:
        return self._predicted(df).drop("inputs")

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add the prediction, along with the ``base_log_price`` and per-feature ``contributions`` that sum to it."""
        trees = self.trees

        @F.arrow_udf("array<double>")
        def contributions_udf(inputs: pa.Array) -> pa.Array:
            values = trees.contributions(as_matrix(inputs))
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, values.shape[1]), values.ravel()
            )

        explained_df = (
            self._predicted(df)
            .withColumn("contributions", contributions_udf("inputs"))
            .drop("inputs")
        )
        return with_columns(
            explained_df,
            base_log_price=f"{number(self.mean_log_price)} + {number(trees.mean_output())}",
        )

    def _predicted(self, df: DataFrame) -> DataFrame:
        trees = self.trees

        @F.arrow_udf("double")
        def predict_udf(inputs: pa.Array) -> pa.Array:
            return pa.array(trees.predict(as_matrix(inputs)))

        scored_df = self.encoder.with_inputs(df).withColumn(
            "_trees", predict_udf("inputs")
        )
        return with_columns(
            scored_df, predicted_log_price=f"{number(self.mean_log_price)} + _trees"
        ).drop("_trees")

    def save(self, folder: Outputs) -> None:
        rows = (
            (tree_idx, *(array.tolist() for array in tree))
            for tree_idx, tree in enumerate(zip(*self.trees))
        )
        folder.write(
            "trees", create_local_df(folder.spark, rows, _TREE_SCHEMA).repartition(1)
        )
        folder.write("premiums", self.encoder.premiums.frame)
        folder.write_json(
            "boosting.json",
            {"mean_log_price": self.mean_log_price, "depth": self.trees.depth},
        )

    @classmethod
    def load(cls, folder: Outputs) -> BoostedModel:
        metadata = folder.read_json("boosting.json")
        rows = sorted(folder.read("trees").collect())
        trees = Trees.blank(len(rows), metadata["depth"])
        for row in rows:
            for name, array in zip(Trees._fields, trees):
                array[row["round"]] = row[name]
        return cls(
            TargetEncoder(Lookup.stored(folder.read("premiums"))),
            metadata["mean_log_price"],
            trees,
        )


def fit_boosted_models(
    fits: Sequence[FitSpec], refits: Sequence[FitSpec] = ()
) -> list[BoostedModel]:
    """Train ``fits`` and ``refits`` in shared passes and return their models in that order.

    Sharing passes does not affect the results. A refit uses the best round count of the first fit,
    clamped to its own ``min_refit_rounds`` and ``max_rounds``.
    """
    specs = [*fits, *refits]
    spark = specs[0].train.sparkSession
    encoders, means, dfs = zip(
        *run_concurrently(
            spark,
            *(partial(_prepare_training_data, *args) for args in enumerate(specs)),
        )
    )
    examples_df = materialize(union(dfs))
    edges, row_counts = run_concurrently(
        spark,
        lambda: compute_bin_edges(examples_df.filter("fitted"), "fit_no"),
        lambda: dict(aggregate(examples_df, ["fit_no"], records="count(*)").collect()),
    )

    states: list[Progress] = []
    for fit_no, (_, settings, _, enough_rounds) in enumerate(specs):
        bin_counts = np.array(
            [len(feature_edges) + 1 for feature_edges in edges.get(fit_no, ())]
        )
        tree_params = (
            settings.max_depth,
            settings.min_leaf_rows,
            settings.leaf_penalty,
            settings.learning_rate,
        )
        leader = states[0] if fit_no >= len(fits) else None
        states.append(
            Progress(Grower(bin_counts, *tree_params), settings, leader, enough_rounds)
        )
    if edges:
        blocks = _blocks(examples_df, row_counts, edges)
        Booster(
            blocks,
            sum(row_counts.values()),
            {n: states[n] for n in edges},
            task_rows(spark),
        ).run()
    return [
        BoostedModel(
            encoder,
            mean,
            _trees_to_best_round(state, edges.get(fit_no, ())),
            state.rounds,
        )
        for fit_no, (encoder, mean, state) in enumerate(zip(encoders, means, states))
    ]


def _prepare_training_data(
    fit_no: int, fit: FitSpec
) -> tuple[TargetEncoder, float | None, DataFrame]:
    """Return a fit's target encoder, its mean log price, and its encoded rows with residuals from that mean."""
    # Sum as decimals so that the result does not depend on task order.
    exact_mean_expr = "DOUBLE(avg(CAST(log_price AS DECIMAL(18, 14))))"
    encoder, (mean,) = run_concurrently(
        fit.train.sparkSession,
        lambda: TargetEncoder.fit(fit.train, fit.settings.seed),
        lambda: collect_single_row(aggregate(fit.train, mean=exact_mean_expr)),
    )
    splits = (
        {True: fit.train}
        if fit.validation is None
        else {True: fit.train, False: fit.validation}
    )
    encoded_df = union(
        with_columns(encoder.with_inputs(df, is_train), fitted=str(is_train))
        for is_train, df in splits.items()
    )
    columns = {"fit_no": str(fit_no), "residual": f"log_price - {number(mean)}"}
    return (
        encoder,
        mean,
        select_columns(encoded_df, "source_order", "inputs", "fitted", **columns),
    )


def _blocks(
    examples_df: DataFrame, row_counts: dict[int, int], edges: dict[int, BinEdges]
) -> RDD:
    """Build the RDD of binned row blocks for ``Booster``, skipping fits without ``edges``.

    In every pass, each task emits one histogram per fit in its partition. To limit their number, the tasks run
    in a single wave where the row count allows, and each fit gets a contiguous, proportional range of partitions.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (
                pa.table(batch)
                .select(["task", "fit_no", "fitted"])
                .append_column("row", [np.arange(len(batch))])
            )
            groups = keys.group_by(
                ["task", "fit_no", "fitted"], use_threads=False
            ).aggregate([("row", "list")])
            for key, row_indices in zip(
                groups.drop_columns("row_list").to_pylist(), groups["row_list"]
            ):
                if key["fit_no"] in edges:
                    group = batch.take(row_indices.values)
                    bins = to_bin_indices(
                        as_matrix(group["inputs"]), edges[key["fit_no"]]
                    )
                    columns = {
                        "bins": bins.T.tobytes(),
                        "residual": np.asarray(group["residual"]).tobytes(),
                    }
                    yield pa.RecordBatch.from_pylist([key | columns])

    def deserialize_blocks(chunks: Iterator[Row]) -> Iterator[Block]:
        for (fit_no, is_train), group in groupby(
            chunks, key=lambda chunk: (chunk.fit_no, chunk.fitted)
        ):
            buffer, remaining_capacity = [], _BLOCK_ROWS
            for chunk in group:
                if remaining_capacity <= 0:
                    yield fit_no, tuple(Rows.joined(buffer))
                    buffer, remaining_capacity = [], _BLOCK_ROWS
                residual = np.frombuffer(chunk.residual)
                buffer.append(
                    Rows(
                        np.frombuffer(chunk.bins, np.uint8).reshape(-1, len(residual)),
                        residual,
                        is_train,
                    )
                )
                remaining_capacity -= len(residual)
            yield fit_no, tuple(Rows.joined(buffer))

    num_rows = sum(row_counts.values())
    cores = examples_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(
            math.ceil(num_rows / _ROWS_WORTH_A_TASK),
            cores * math.ceil(num_rows / cores / _MOST_TASK_ROWS),
        ),
        2,
    )
    position_expr = case_when(
        (f"fit_no = {fit_no}", f"{offset}L + pmod(xxhash64(source_order), {row_count})")
        for (fit_no, row_count), offset in zip(
            row_counts.items(), accumulate(row_counts.values(), initial=0)
        )
    )
    assigned_df = with_columns(
        examples_df, task=f"({position_expr}) * {num_partitions} DIV {num_rows}"
    )
    packed_df = assigned_df.mapInArrow(
        serialize_batches,
        "task bigint, fit_no bigint, fitted boolean, bins binary, residual binary",
    )
    sorted_df = packed_df.repartitionById(
        num_partitions, F.col("task").cast("int")
    ).sortWithinPartitions("fit_no", "fitted")
    return sorted_df.rdd.mapPartitions(deserialize_blocks)


def _trees_to_best_round(fit: Progress, edges: BinEdges) -> Trees:
    """Return the trees up to the best round, with thresholds converted from bin indices to feature values."""
    upper_bounds = np.full((len(FEATURES), NO_SPLIT + 1), np.inf)
    for feature, feature_edges in enumerate(edges):
        upper_bounds[feature, : len(feature_edges)] = feature_edges
    trees = Trees.blank(fit.best_rounds, fit.settings.max_depth)
    for tree_idx, (tree, leaf_values, *_) in enumerate(fit.rounds[: fit.best_rounds]):
        for array, values in zip(
            trees,
            (
                tree.feature,
                upper_bounds[tree.feature, tree.threshold],
                leaf_values,
                tree.records,
            ),
        ):
            array[tree_idx] = values
    return trees
