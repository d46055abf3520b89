"""Linear benchmark model: ridge regression on scaled numeric and one-hot encoded categorical features.

The normal equations are solved by preconditioned conjugate gradients, with one pass over the cached rows
per iteration. A town's indicator is nearly the sum of its compounds' indicators, so without preconditioning
the iteration count would grow with the market. The preconditioner solves the numeric features and the most
frequent levels jointly and exactly, leaving only the weak correlations between rare levels to iterate on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from askline.config import DEFAULTS, RidgeSettings
from askline.functions.sql import array, number
from askline.models.encoding import LEVEL_KEYS, Preprocessor, join_level_codes
from askline.models.trees import as_matrix
from askline.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    collect_single_row,
    select_columns,
)
from askline.operators.lookup import Lookup
from askline.session import register_pickle_by_value, run_concurrently

register_pickle_by_value(__name__)

# Number of indicators the preconditioner solves jointly. Each task accumulates their Gram matrix.
_EXACT_LEVELS = 1_024
# Convergence threshold for the gradient norm, relative to the target's standard deviation.
_GRADIENT_TOLERANCE = 1e-12
_ROWS_WORTH_A_TASK = 50_000
_MOST_TASK_ROWS = 2_000_000
_REDUCE_FAN_IN = 16

# A columnar batch: numeric values (one array row per feature, starting with a constant 1 for the intercept),
# one-hot indices into the full input vector (one array row per categorical feature), and targets.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class NotConvergedError(RuntimeError):
    """Raised when the solver stops before converging."""


@dataclass(frozen=True)
class RidgeModel:
    """Minimizes squared error plus ``penalty`` times the squared weights. The intercept is not penalized.

    ``level_weights`` is None if there was nothing to learn, in which case every prediction is the ``intercept``.
    """

    preprocessor: Preprocessor
    indicators: dict[str, int]
    intercept: float | None
    number_weights: dict[str, float]
    level_weights: Lookup | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: RidgeSettings = DEFAULTS.ridge
    ) -> RidgeModel:
        preprocessor = Preprocessor.fit(train_df, settings.min_level_rows)
        scaled_exprs = preprocessor.scaler.scaled()
        non_constant_exprs = {
            name: f"min({expr}) < max({expr})" for name, expr in scaled_exprs.items()
        }
        target_aggs = {
            "records": "count(*)",
            "mean": "avg(log_price)",
            "spread": "stddev_pop(log_price)",
        }
        stats, indicator_counts = run_concurrently(
            train_df.sparkSession,
            lambda: collect_single_row(
                aggregate(train_df, **target_aggs, **non_constant_exprs)
            ),
            preprocessor.codes.indicator_counts,
        )
        # Drop constant features, which would get zero weight.
        numeric_cols = [name for name in non_constant_exprs if stats[name]]
        indicators = {
            name: count for name, count in sorted(indicator_counts.items()) if count > 1
        }
        if not (stats["spread"] and (numeric_cols or indicators)):
            return cls(preprocessor, indicators, stats["mean"], {}, None)

        *offsets, width = np.cumsum(
            [len(numeric_cols) + 1, *indicators.values()]
        ).tolist()
        encoded_df = select_columns(
            preprocessor.codes.with_codes(train_df, "one_hot_index"),
            "source_order",
            reals=array(
                [
                    "1D",
                    *map(scaled_exprs.get, numeric_cols),
                    f"log_price - {number(stats['mean'])}",
                ]
            ),
            places=array(
                [
                    "0",
                    *(
                        f"{name}_code + {offset}"
                        for name, offset in zip(indicators, offsets)
                    ),
                ]
            ),
        )
        blocks = _blocks(encoded_df, stats["records"]).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            tolerance = (
                _GRADIENT_TOLERANCE * stats["spread"] * math.sqrt(stats["records"])
            )
            bias, *weights = _solve_weights(
                blocks, len(numeric_cols) + 1, width, settings, tolerance
            ).tolist()
        finally:
            blocks.unpersist()

        by_feature = (
            (name, weights[offset - 1 :][: indicators[name]])
            for name, offset in zip(indicators, offsets)
        )
        weights_df = create_local_df(
            train_df.sparkSession, by_feature, "feature string, weights array<double>"
        )
        weights_df = weights_df.selectExpr(
            "feature", "posexplode(weights) AS (one_hot_index, weight)"
        )
        levels_df = preprocessor.codes.vocabulary.frame.join(
            weights_df.hint("broadcast"), ["feature", "one_hot_index"]
        )
        level_weights = Lookup.of(levels_df.select(*LEVEL_KEYS, "weight"))
        return cls(
            preprocessor,
            indicators,
            stats["mean"] + bias,
            dict(zip(numeric_cols, weights)),
            level_weights,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        if self.level_weights is None:
            return with_columns(df, predicted_log_price=number(self.intercept))
        scaled_exprs = self.preprocessor.scaler.scaled()
        terms = [
            number(self.intercept),
            *(
                f"{number(weight)} * {scaled_exprs[name]}"
                for name, weight in self.number_weights.items()
            ),
            *(f"coalesce({name}_code, 0D)" for name in self.indicators),
        ]
        joined_df = join_level_codes(df, self.level_weights, "weight")
        return select_columns(
            joined_df, *df.columns, predicted_log_price=" + ".join(terms)
        )


def _blocks(encoded_df: DataFrame, num_rows: int) -> RDD:
    """Return an RDD with one ``Block`` per Arrow batch, ordered deterministically by ``source_order``."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch["reals"]).T
            indices = as_matrix(batch["places"]).T[1:].astype(np.int32)
            yield pa.record_batch(
                {
                    "records": [len(batch)],
                    "reals": [values.tobytes()],
                    "places": [indices.tobytes()],
                }
            )

    def deserialize_block(row: Row) -> Block:
        values = np.frombuffer(row.reals).reshape(-1, row.records)
        return (
            values[:-1],
            np.frombuffer(row.places, np.int32).reshape(-1, row.records),
            values[-1],
        )

    num_cores = encoded_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(num_rows / _ROWS_WORTH_A_TASK),
        num_cores * math.ceil(num_rows / num_cores / _MOST_TASK_ROWS),
    )
    sorted_df = encoded_df.repartition(
        num_partitions, "source_order"
    ).sortWithinPartitions("source_order")
    return sorted_df.mapInArrow(
        serialize_batches, "records bigint, reals binary, places binary"
    ).rdd.map(deserialize_block)


def _solve_weights(
    blocks: RDD, num_numeric: int, width: int, settings: RidgeSettings, tolerance: float
) -> np.ndarray:
    """Solve for the weights of ``width`` inputs, of which the first ``num_numeric`` are numeric."""
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _REDUCE_FAN_IN)), 1
    )

    def sum_partitions(func: Callable[..., np.ndarray], *args: object) -> np.ndarray:
        return blocks.mapPartitions(
            lambda partition: [func(*args, partition)]
        ).treeReduce(np.add, reduce_depth)

    penalties = settings.penalty * (np.arange(width) > 0)
    gram_diag, residual = sum_partitions(_moments, width)
    common = np.append(
        np.arange(num_numeric),
        num_numeric
        + np.argsort(-gram_diag[num_numeric:], kind="stable")[:_EXACT_LEVELS],
    )
    gram = sum_partitions(_gram_matrix, common, width) + np.diag(penalties[common])
    precondition = partial(
        _apply_preconditioner, common, _regularized_inverse(gram), gram_diag + penalties
    )

    weights = np.zeros(width)
    direction = precondition(residual)
    iteration = 0
    norm_sq = residual @ direction
    while not norm_sq <= tolerance**2:
        if iteration == settings.max_iterations or not math.isfinite(norm_sq):
            raise NotConvergedError(
                f"the ridge fit stopped at a gradient of {norm_sq**0.5:.2g}; raise max_iterations"
            )
        hessian_product = (
            sum_partitions(_normal_product, direction) + penalties * direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        weights = weights + step_size * direction
        residual = residual - step_size * hessian_product
        iteration = iteration + 1
        preconditioned = precondition(residual)
        prev_norm_sq = norm_sq
        norm_sq = residual @ preconditioned
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return weights


def _regularized_inverse(gram: np.ndarray) -> np.ndarray:
    """Invert the Gram matrix, adding diagonal jitter to keep it nonsingular when the penalty is zero.

    The inverse is only used for preconditioning, so the jitter does not bias the solution.
    """
    scale = np.outer(*[np.diag(gram) ** -0.5] * 2)
    return np.linalg.inv(gram * scale + 1e-10 * np.eye(len(gram))) * scale


def _apply_preconditioner(
    common: np.ndarray, inverse: np.ndarray, diagonal: np.ndarray, slope: np.ndarray
) -> np.ndarray:
    solution = slope / diagonal
    solution[common] = inverse @ slope[common]
    return solution


def _add_weighted_inputs(
    sums: np.ndarray,
    numeric: np.ndarray,
    one_hot_indices: np.ndarray,
    weights: np.ndarray,
) -> None:
    sums[: len(numeric)] += numeric @ weights
    for indices in one_hot_indices:
        np.add.at(sums, indices, weights)


def _moments(width: int, blocks: Iterable[Block]) -> np.ndarray:
    """Return each input's sum of squares and its dot product with the target."""
    sums = np.zeros((2, width))
    for numeric, one_hot_indices, target in blocks:
        _add_weighted_inputs(sums[0], numeric**2, one_hot_indices, np.ones(len(target)))
        _add_weighted_inputs(sums[1], numeric, one_hot_indices, target)
    return sums


def _gram_matrix(common: np.ndarray, width: int, blocks: Iterable[Block]) -> np.ndarray:
    """Return the Gram matrix of the ``common`` inputs. All others map to a final row and column, which are dropped."""
    size = len(common) + 1
    index_map = np.full(width, len(common))
    index_map[common] = np.arange(len(common))
    gram, num_numeric = np.zeros((size, size)), 0
    for numeric, one_hot_indices, _ in blocks:
        gram_indices = index_map.take(one_hot_indices)
        num_numeric = len(numeric)
        for gram_row, values in zip(gram, numeric):
            _add_weighted_inputs(gram_row, numeric, gram_indices, values)
        for row_indices in gram_indices:
            np.add.at(gram.ravel(), (row_indices * size + gram_indices).ravel(), 1.0)
    gram[num_numeric:, :num_numeric] = gram[:num_numeric, num_numeric:].T
    return gram[:-1, :-1]


def _normal_product(weights: np.ndarray, blocks: Iterable[Block]) -> np.ndarray:
    """Compute ``X.T @ X @ weights``, where ``X`` is the design matrix."""
    sums = np.zeros(len(weights))
    for numeric, one_hot_indices, _ in blocks:
        predictions = weights[: len(numeric)] @ numeric + weights.take(
            one_hot_indices
        ).sum(axis=0)
        _add_weighted_inputs(sums, numeric, one_hot_indices, predictions)
    return sums
