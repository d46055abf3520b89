"""Pack document pieces into fixed-capacity sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned across the leaves of a tree, and each leaf runs best-fit decreasing.
Nearly full bins are final. Underfull bins move up to the parent node, where they become the items
of another best-fit round, and so on up to the root. Packing uses only the lengths of the pieces.

Best fit leaves at most one half-empty bin per node, and every later merge requires such a bin. Few merges
can therefore happen on the path to the root, and a node's emptiest bins are sufficient for all of them.
Only those bins move up, which bounds each node's input without increasing the number of sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askline.llm.scratch import store
from askline.operators.frames import aggregate, select_columns, union
from askline.sources.workspace import materialize

_FAN_IN = 4
_BIN_SCHEMA = "bin bigint, fill bigint, members array<struct<item: bigint, offset: bigint>>, is_open boolean"


def pack_sequences(
    pieces: DataFrame, capacity: int, fill_ratio: float = 0.99, leaf_items: int = 32_768
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Existing columns with these two names are overwritten; all others pass through. Duplicate rows are packed
    separately, and empty input gives empty output. Rows whose length is null or outside 1 to ``capacity``
    get nulls in both columns. A leaf receives up to about ``leaf_items`` pieces and any other node four times
    as many. No two underfull sequences in the result would fit into one. Pieces of equal length are
    processed in read order, so which of them share a sequence depends on the input partitioning.
    """
    items = store(
        select_columns(
            pieces,
            item="monotonically_increasing_id()",
            fill="BIGINT(length)",
            row="struct(*)",
        )
    )
    needs_packing = f"fill BETWEEN 1 AND {capacity - 1}"
    packable = items.filter(needs_packing)
    full_or_invalid = items.filter(f"({needs_packing}) IS NOT TRUE")
    standalone = select_columns(
        full_or_invalid,
        "row",
        bin=f"IF(fill = {capacity}, item, NULL)",
        offset=f"IF(fill = {capacity}, 0L, NULL)",
    )
    bins = select_columns(
        packable,
        "fill",
        bin="item",
        members="array(named_struct('item', item, 'offset', 0L))",
    )
    assignments = _tree_merge_bins(bins, capacity, fill_ratio, leaf_items).selectExpr(
        "bin", "inline(members)"
    )
    packed = union(
        [standalone, packable.join(assignments.hint("shuffle_hash"), "item")]
    )
    output_row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return packed.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed token pieces into sequences: ``sequence_id``, ``ids``, and per-piece ``doc_ids`` and ``offsets``."""
    parts = aggregate(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return select_columns(
        parts,
        "sequence_id",
        ids="flatten(parts.ids)",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Place each item, largest first, in the fullest bin it fits. Return the bins as lists of indices into ``sizes``."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        position = bisect_left(open_bins, (sizes[index],))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(index)
        if free_space > sizes[index]:
            insort(open_bins, (free_space - sizes[index], bin_index))
    return bins


def _tree_merge_bins(
    bins: DataFrame, capacity: int, fill_ratio: float, leaf_items: int
) -> DataFrame:
    """Merge open bins level by level and return the final bins.

    A bin takes the ID of its first item, so rehashing over fewer nodes routes it to the parent node.
    """
    closed_bins = []
    num_nodes = _required_nodes(bins.count(), leaf_items)
    max_open_bins = max(leaf_items, _FAN_IN * num_nodes.bit_length())

    def pack_node(node: pa.Table) -> pa.Table:
        return _pack_node(node, capacity, fill_ratio * capacity, max_open_bins)

    while True:
        by_node = bins.withColumn(
            "node", F.pmod(F.xxhash64("bin"), F.lit(num_nodes))
        ).groupBy("node")
        packed = materialize(by_node.applyInArrow(pack_node, _BIN_SCHEMA))
        if num_nodes == 1:
            return union([*closed_bins, packed])
        closed_bins.append(packed.filter("NOT is_open"))
        bins = packed.filter("is_open")
        num_nodes = max(num_nodes // _FAN_IN, 1)


def _required_nodes(num_items: int, items_per_node: int) -> int:
    """Return the smallest power-of-two node count that can hold all items."""
    return 1 << max((num_items - 1) // items_per_node, 0).bit_length()


def _pack_node(
    node: pa.Table, capacity: int, fill_threshold: float, max_open_bins: int
) -> pa.Table:
    """Merge one node's bins by best fit. Up to ``max_open_bins`` of the emptiest below ``fill_threshold`` stay open."""
    items = node.sort_by("bin").to_pylist()
    merged = []
    for indices in best_fit_decreasing([item["fill"] for item in items], capacity):
        parts = [items[index] for index in indices]
        *base_offsets, fill = accumulate((part["fill"] for part in parts), initial=0)
        members = [
            {"item": member["item"], "offset": member["offset"] + base_offset}
            for part, base_offset in zip(parts, base_offsets)
            for member in part["members"]
        ]
        merged.append({"bin": parts[0]["bin"], "fill": fill, "members": members})
    for rank, merged_bin in enumerate(
        sorted(merged, key=lambda merged_bin: merged_bin["fill"])
    ):
        merged_bin["is_open"] = (
            rank < max_open_bins and merged_bin["fill"] < fill_threshold
        )
    return pa.Table.from_pylist(merged)
