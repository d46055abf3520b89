"""Many-to-many joins for keys that may be too skewed on both sides to process in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from askline.operators.frames import aggregate, with_columns, select_columns, union
from askline.operators.lookup import Lookup
from askline.session import shuffle_width

_TILE_KEYS = ("_left_tile", "_right_tile")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_exprs: Sequence[str],
    tile_rows: int,
) -> DataFrame:
    """Inner join by splitting each key's rows into tiles on both sides and distributing tile pairs across tasks.

    ``id_exprs`` holds a unique row ID expression for each side. Both sides are scanned twice, and
    unmatched rows are dropped before the shuffle.
    """
    return join_tiles(
        *_replicate_across_tiles(left, right, keys, id_exprs, tile_rows),
        [*keys, *_TILE_KEYS],
    ).drop(*_TILE_KEYS)


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_exprs: Sequence[str],
    tile_rows: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each pair of tiles that ``tiled_join`` would join. Either tile may be empty."""
    tile_keys = [*keys, *_TILE_KEYS]
    sides = (
        _repartition_by_tile(side, tile_keys).drop(*tile_keys)
        for side in _replicate_across_tiles(left, right, keys, id_exprs, tile_rows)
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    left_tiles, right_tiles = (
        side.toDF(*side.columns).groupBy("_tile") for side in sides
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(func, schema)


def tile_count(count_expr: str, tile_rows: int) -> str:
    """Build a tile count expression. It grows with the square root of very large row counts to limit replication."""
    return f"int(ceil(least({count_expr} / {tile_rows}, sqrt({count_expr}) / 4 + 1)))"


def join_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a null-safe inner join across all shuffle partitions, however small the shuffle is."""
    return (
        _repartition_by_tile(left, keys)
        .join(_repartition_by_tile(right, keys).drop(*keys).hint("merge"), "_tile")
        .drop("_tile")
    )


def _replicate_across_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_exprs: Sequence[str],
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to a tile and replicate it once per tile on the other side."""
    sides = union(
        [
            select_columns(left, *keys, is_left="true"),
            select_columns(right, *keys, is_left="false"),
        ]
    )
    count_exprs = {
        "_left_tiles": "count_if(is_left)",
        "_right_tiles": "count_if(NOT is_left)",
    }
    tile_counts = aggregate(
        sides,
        keys,
        **{name: tile_count(expr, tile_rows) for name, expr in count_exprs.items()},
    )
    tile_counts = Lookup.of(tile_counts.filter("_left_tiles > 0 AND _right_tiles > 0"))

    def assign_tiles(
        df: DataFrame, row_id: str, tile_col: str, other_tile_col: str
    ) -> DataFrame:
        tile_exprs = {
            tile_col: f"int(pmod(xxhash64({row_id}), {tile_col}s))",
            other_tile_col: f"explode(sequence(0, {other_tile_col}s - 1))",
        }
        return with_columns(tile_counts.join(df, keys, "inner"), **tile_exprs).drop(
            *count_exprs
        )

    return assign_tiles(left, id_exprs[0], *_TILE_KEYS), assign_tiles(
        right, id_exprs[1], *_TILE_KEYS[::-1]
    )


def _repartition_by_tile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    tiled = with_columns(df, _tile=f"to_json(struct({', '.join(keys)}))")
    return tiled.repartition(shuffle_width(df.sparkSession), "_tile")
