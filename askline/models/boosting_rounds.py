"""The boosting loop, run on cached blocks of binned rows and their running residuals.

Trees grow one level per pass, from histograms aggregated across all tasks. The pass that builds the next
root histogram also computes the current errors, so a fit can stop after any round. Multiple fits share
each pass. Once every node at a level below the root fits in one task, rows are shuffled by node and each task
grows its branch by the same split rule (PLANET: Panda et al., 2009). This saves passes without changing the trees.

Passes run on an RDD of cached NumPy blocks: there are thousands of passes, and query planning would take
longer than most of them do. For the same reason the task code is broadcast once, and each pass ships
only the arrays of its trees.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from askline.config import BoostingSettings
from askline.models.residual_trees import Grower, Rows, Tree, derive_sibling_histograms
from askline.session import broadcast_function, register_pickle_by_value

register_pickle_by_value(__name__)

# Blocks are already serialized. With PySpark's usual storage levels, every pass would have to decompress them.
_BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Growing branches locally requires a shuffle, which is only worthwhile if it saves at least this many passes.
_MIN_LEVELS_FOR_SHUFFLE = 3
# Re-caching residuals costs a task as much as applying this many trees to its rows, plus one tree to this many rows.
_TREES_WORTH_A_COPY = 3
_ROWS_WORTH_A_WORKER = 1_500_000
# Checkpoint the residuals to shared storage after this many rounds, to bound the cost of recomputing a lost block.
_TREES_WORTH_A_CHECKPOINT = 24
# Below the root, a pass only updates residuals for the rows in its histograms, at about this fraction of the cost.
_HISTOGRAM_ROW_FRACTION = 0.3
# Rebalance the unfinished fits across all partitions once they hold less than this fraction of the rows.
_CORE_UTILIZATION = 0.6
_REDUCE_FAN_IN = 64
_GC_FREEZE_THRESHOLD = 10_000
# Non-empty once this worker has checked its GC freeze count, which takes a few milliseconds.
_GC_FROZEN: list[bool] = []

# A fit number and the fields of one ``Rows`` of that fit.
Block = tuple[int, tuple]
BranchKey = tuple[int, int]
# The fields of a ``Rows`` and its partial histogram, keyed by branch.
BranchChunk = tuple[BranchKey, tuple[tuple, np.ndarray | int]]
Totals = dict[int, tuple[np.ndarray, ...]]


class Round(NamedTuple):
    """One round's tree and the error metrics after it. Validation metrics are None without validation data."""

    tree: Tree
    leaf_values: np.ndarray
    fit_rmse: float
    validation_rmse: float | None
    validation_mae: float | None


@dataclass
class Progress:
    """Training state of one fit. A fit with a ``leader`` is a refit, which follows the leader's best round count."""

    grower: Grower
    settings: BoostingSettings
    leader: Progress | None = None
    enough_rounds: float = math.inf
    rounds: list[Round] = field(default_factory=list)
    best_rounds: int = 0

    def wants_round(self) -> bool:
        """Return whether to run another round. A leader's best round never decreases, so a refit cannot overshoot."""
        if self.leader:
            target_rounds = max(self.leader.best_rounds, self.settings.min_refit_rounds)
        else:
            target_rounds = self.best_rounds + self.settings.patience
        return self.best_rounds < self.enough_rounds and len(self.rounds) < min(
            target_rounds, self.settings.max_rounds
        )

    def is_finished(self) -> bool:
        """Return whether training is complete. An idle refit may still be waiting for its leader."""
        is_waiting = (
            self.leader
            and not self.leader.is_finished()
            and len(self.rounds) < self.settings.max_rounds
        )
        return not (is_waiting or self.wants_round())

    def record(self, tree: Tree, error_sums: np.ndarray) -> None:
        (train_count, _, train_sse), (val_count, val_abs_error, val_sse) = (
            error_sums.tolist()
        )
        rmse, mae = (
            (math.sqrt(val_sse / val_count), val_abs_error / val_count)
            if val_count
            else (None, None)
        )
        if (
            not (val_count and self.rounds)
            or mae < self.rounds[self.best_rounds - 1].validation_mae
        ):
            self.best_rounds = len(self.rounds) + 1
        self.rounds.append(
            Round(
                tree,
                self.grower.leaf_values(tree),
                math.sqrt(train_sse / train_count),
                rmse,
                mae,
            )
        )


class _Request(NamedTuple):
    """Task payload for one fit: the trees not yet applied to its cached residuals, and the tree being grown."""

    grower: Grower
    unapplied: list[Tree]
    tree: Tree | None = None
    level: int = 0

    def plain(self) -> tuple:
        """Convert the request to plain tuples and arrays, so that no class definitions are pickled with it."""
        return (
            tuple(self.grower),
            list(map(tuple, self.unapplied)),
            self.tree and tuple(self.tree),
            self.level,
        )

    @classmethod
    def from_plain(
        cls, grower: tuple, unapplied: list[tuple], tree: tuple | None, level: int
    ) -> _Request:
        return cls(
            Grower(*grower),
            list(map(Tree._make, unapplied)),
            tree and Tree(*tree),
            level,
        )


class Booster:
    """Trains fits to completion. ``blocks`` holds ``records`` rows in total, grouped by fit within each partition."""

    def __init__(
        self, blocks: RDD, records: int, fits: Mapping[int, Progress], task_rows: int
    ) -> None:
        self._fits = fits
        self._records = records
        self._task_rows = task_rows
        self._stored_rounds = dict.fromkeys(fits, 0)
        self._catch_up_cost = self._unsaved_rounds = 0
        self._tasks = blocks.getNumPartitions()
        self._code = broadcast_function(blocks.context, _run_step)
        self._blocks = self._earlier_blocks = blocks.persist(_BLOCK_STORAGE_LEVEL)
        blocks.checkpoint()

    def run(self) -> None:
        try:
            root_totals = self._totals(
                {fit_no: self._request(fit_no) for fit_no in self._fits}
            )
            while active_fits := [
                fit_no for fit_no, fit in self._fits.items() if fit.wants_round()
            ]:
                unfinished_counts = {
                    n: root_totals[n][1][:, 0].sum()
                    for n, fit in self._fits.items()
                    if not fit.is_finished()
                }
                rows_per_task = self._records / self._tasks
                recache_cost = (
                    _TREES_WORTH_A_COPY + _ROWS_WORTH_A_WORKER / rows_per_task
                )
                if (
                    sum(unfinished_counts.values()) < _CORE_UTILIZATION * self._records
                    and rows_per_task > self._task_rows
                ):
                    self._deal_again(unfinished_counts)
                elif (
                    self._catch_up_cost > recache_cost
                    or self._unsaved_rounds >= _TREES_WORTH_A_CHECKPOINT
                ):
                    self._store_residuals()
                trees, updated_totals = self._grow(
                    {fit_no: root_totals[fit_no] for fit_no in active_fits}
                )
                for fit_no, (_, error_sums) in updated_totals.items():
                    self._fits[fit_no].record(trees[fit_no], error_sums)
                root_totals |= updated_totals
                self._unsaved_rounds += 1
                self._release_earlier_blocks()
        finally:
            self._release_earlier_blocks()
            self._blocks.unpersist()

    def _grow(self, root_totals: Totals) -> tuple[dict[int, Tree], Totals]:
        """Grow one tree per fit from its root totals. Return the trees and the root totals after applying them."""
        trees = {
            fit_no: Tree.unsplit(self._fits[fit_no].grower.depth)
            for fit_no in root_totals
        }
        histograms = {
            fit_no: histogram for fit_no, (histogram, _) in root_totals.items()
        }
        eval_requests, branch_requests, level = {}, {}, 0
        while histograms:
            histogram_requests, level = {}, level + 1
            for fit_no, histogram in histograms.items():
                grower, unapplied, tree, _ = request = self._request(
                    fit_no, trees[fit_no], level
                )
                val_count = root_totals[fit_no][1][1, 0]
                if (
                    not grower.split(tree, level - 1, histogram)
                    or level == grower.depth
                ):
                    eval_requests[fit_no] = _Request(grower, [*unapplied, tree])
                elif (
                    grower.depth - level >= _MIN_LEVELS_FOR_SHUFFLE
                    and tree.sizes(level).max() + val_count <= self._task_rows
                ):
                    branch_requests[fit_no] = request
                else:
                    histogram_requests[fit_no] = request
            histograms = {
                fit_no: derive_sibling_histograms(
                    np.array(smaller_child_totals),
                    histograms[fit_no],
                    trees[fit_no],
                    level,
                )
                for fit_no, smaller_child_totals in self._totals(
                    histogram_requests
                ).items()
            }
        return trees, self._totals(eval_requests) | self._finish(branch_requests)

    def _totals(self, requests: dict[int, _Request]) -> Totals:
        """Aggregate the totals for all requests in one pass over the data."""
        if not requests:
            return {}
        self._count_catching_up(requests.values(), of_all_rows=False)
        totals_rdd = self._blocks.mapPartitionsWithIndex(
            self._step(_task_totals, requests)
        )
        if self._tasks <= _REDUCE_FAN_IN:
            return reduce(_added, totals_rdd.collect())
        return totals_rdd.treeReduce(
            _added, math.ceil(math.log(self._tasks, _REDUCE_FAN_IN))
        )

    def _finish(self, requests: dict[int, _Request]) -> Totals:
        """Finish growing the requested trees, using one task per node at each tree's current level."""
        if not requests:
            return {}
        self._count_catching_up(requests.values(), of_all_rows=True)
        branch_keys = [
            (fit_no, node_idx)
            for fit_no, request in requests.items()
            for node_idx in np.flatnonzero(request.tree.sizes(request.level)).tolist()
        ]
        keyed_rdd = self._blocks.mapPartitionsWithIndex(
            self._step(_by_branch, requests)
        )
        partitioned_rdd = keyed_rdd.partitionBy(len(branch_keys), branch_keys.index)
        results = partitioned_rdd.mapPartitionsWithIndex(
            self._step(_finish_branches, requests)
        ).collect()
        for (fit_no, node_idx), arrays, _ in results:
            requests[fit_no].tree.graft(Tree(*arrays), requests[fit_no].level, node_idx)
        return reduce(_added, (totals for *_, totals in results))

    def _step(
        self, step: Callable, requests: dict[int, _Request]
    ) -> Callable[[int, Iterable], Iterator]:
        """Return a lightweight closure that runs ``step`` on a partition using the broadcast code."""
        code = self._code
        name = step.__name__
        plain = {fit_no: request.plain() for fit_no, request in requests.items()}
        return lambda _, items: code.value(name, plain, items)

    def _release_earlier_blocks(self) -> None:
        if self._earlier_blocks is not self._blocks:
            self._earlier_blocks.unpersist()
            self._earlier_blocks = self._blocks

    def _deal_again(self, row_counts: dict[int, int]) -> None:
        """Keep only the fits in ``row_counts`` and rebalance their blocks across all partitions."""

        def assign_partition_keys(
            partition_id: int, blocks: Iterable[Block]
        ) -> Iterator[tuple[tuple[int, int], Block]]:
            retained_blocks = (block for block in blocks if block[0] in row_counts)
            return (
                ((block[0], key), block)
                for key, block in enumerate(retained_blocks, start=partition_id)
            )

        keyed_rdd = self._blocks.mapPartitionsWithIndex(assign_partition_keys)
        rebalanced_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
            self._tasks, itemgetter(1)
        ).values()
        self._blocks, self._records = rebalanced_rdd.persist(_BLOCK_STORAGE_LEVEL), sum(
            row_counts.values()
        )
        self._blocks.checkpoint()

    def _store_residuals(self) -> None:
        """Update and persist the residuals lazily. The next pass materializes the cache."""
        requests = {fit_no: self._request(fit_no) for fit_no in self._fits}
        updated_rdd = self._blocks.mapPartitionsWithIndex(
            self._step(_caught_up, requests)
        )
        self._blocks = updated_rdd.persist(_BLOCK_STORAGE_LEVEL)
        if self._unsaved_rounds >= _TREES_WORTH_A_CHECKPOINT:
            self._blocks.checkpoint()
            self._unsaved_rounds = 0
        self._stored_rounds = {
            fit_no: len(fit.rounds) for fit_no, fit in self._fits.items()
        }
        self._catch_up_cost = 0

    def _request(
        self, number: int, tree: Tree | None = None, level: int = 0
    ) -> _Request:
        fit = self._fits[number]
        return _Request(
            fit.grower,
            [result.tree for result in fit.rounds[self._stored_rounds[number] :]],
            tree,
            level,
        )

    def _count_catching_up(
        self, requests: Iterable[_Request], of_all_rows: bool
    ) -> None:
        costs = (
            len(request.unapplied)
            * (_HISTOGRAM_ROW_FRACTION if request.level and not of_all_rows else 1)
            for request in requests
        )
        self._catch_up_cost += max(costs)


def _run_step(name: str, plain: dict[int, tuple], items: Iterable) -> Iterator:
    _freeze_worker_gc()
    steps = {
        step.__name__: step
        for step in (_caught_up, _task_totals, _by_branch, _finish_branches)
    }
    return steps[name](
        {fit_no: _Request.from_plain(*fields) for fit_no, fields in plain.items()},
        items,
    )


def _freeze_worker_gc() -> None:
    """Exclude imported modules from GC, once per worker. Scanning them after each task takes longer than the task."""
    if not _GC_FROZEN:
        _GC_FROZEN.append(True)
        if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
            gc.freeze()


def _iter_updated_rows(
    requests: dict[int, _Request], blocks: Iterable[Block]
) -> Iterator[tuple[int, Rows]]:
    for fit_no, fields in blocks:
        if fit_no in requests:
            yield fit_no, requests[fit_no].grower.advanced(
                Rows(*fields), requests[fit_no].unapplied
            )


def _caught_up(
    requests: dict[int, _Request], blocks: Iterable[Block]
) -> Iterator[Block]:
    return (
        (fit_no, tuple(rows)) for fit_no, rows in _iter_updated_rows(requests, blocks)
    )


def _task_totals(
    requests: dict[int, _Request], blocks: Iterable[Block]
) -> Iterator[Totals]:
    totals: Totals = {}
    for fit_no, group in groupby(blocks, key=lambda block: block[0]):
        if fit_no in requests:
            grower, unapplied, tree, level = requests[fit_no]
            row_blocks = (Rows(*fields) for _, fields in group)
            totals = _added(
                totals, {fit_no: grower.totals(row_blocks, tree, level, unapplied)}
            )
    yield totals


def _added(first: Totals, second: Totals) -> Totals:
    add = partial(np.add, dtype=float)
    return (
        first
        | second
        | {
            n: tuple(map(add, first[n], second[n]))
            for n in first.keys() & second.keys()
        }
    )


def _by_branch(
    requests: dict[int, _Request], blocks: Iterable[Block]
) -> Iterator[BranchChunk]:
    """Key rows by branch. Build the first histogram map-side, since branch sizes are skewed and map tasks are not."""
    for fit_no, rows in _iter_updated_rows(requests, blocks):
        grower, _, tree, level = requests[fit_no]
        node_indices = tree.places(rows, level)
        for node_idx in np.flatnonzero(np.bincount(node_indices)).tolist():
            node_rows = rows.take(np.flatnonzero(node_indices == node_idx))
            yield (fit_no, node_idx), (
                tuple(node_rows),
                grower.histogram(node_rows) if node_rows.fitted else 0,
            )


def _finish_branches(
    requests: dict[int, _Request], parcels: Iterable[BranchChunk]
) -> Iterator[tuple[BranchKey, list[np.ndarray], Totals]]:
    """Grow each branch in a copy of its tree and yield its key, the tree arrays and its rows' updated root totals.

    A branch's chunks are contiguous. It is grown once all its training rows are read, without waiting for end of input.
    """
    for (fit_no, node_idx), group in groupby(parcels, key=itemgetter(0)):
        grower, _, top_tree, level = requests[fit_no]
        chunks = (
            (Rows(*fields), partial_histogram)
            for _, (fields, partial_histogram) in group
        )
        blocks = []
        histogram = 0
        remaining_rows = top_tree.sizes(level)[node_idx]
        while remaining_rows:
            rows, partial_histogram = next(chunks)
            blocks.append(rows)
            histogram = histogram + partial_histogram
            remaining_rows = remaining_rows - len(rows.residual) * rows.fitted
        tree = Tree(*map(np.copy, top_tree))
        grower.finish(blocks, tree, level, node_idx, histogram)
        all_blocks = chain(blocks, (rows for rows, _ in chunks))
        yield (fit_no, node_idx), list(tree), {
            fit_no: grower.totals(all_blocks, unapplied=[tree])
        }
