"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from askline.functions.sql import text
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    select_columns,
    union,
)
from askline.operators.lookup import Lookup


class BinSpec(NamedTuple):
    value: str
    bins: int


def compute_histograms(
    df: DataFrame, measures: Mapping[str, BinSpec], by: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram over the min-to-max range of each group and measure, in two scans overall.

    Empty bins are included and the last bin includes its upper bound. A constant measure uses
    a range of width 1 around its value; a measure with no non-null values produces no rows.
    """
    series_keys = [*by, "measure"]
    variants = (
        {"measure": text(name), "bins": str(bins), "x": expr}
        for name, (expr, bins) in measures.items()
    )
    values = explode_variants(df, by, variants).filter("x IS NOT NULL")
    margin = "IF(min(x) = max(x), 0.5D, 0D)"
    bounds = Lookup.of(
        aggregate(
            values,
            [*series_keys, "bins"],
            low=f"min(x) - {margin}",
            high=f"max(x) + {margin}",
        )
    )
    bin_edges = select_columns(
        with_columns(bounds.frame, bin_no="explode(sequence(0, bins - 1))"),
        *series_keys,
        "bin_no",
        bin_low="low + (high - low) * bin_no / bins",
        bin_high="IF(bin_no = bins - 1, high, low + (high - low) * (bin_no + 1) / bins)",
    )
    binned_values = select_columns(
        bounds.join(values.drop("bins"), series_keys, "inner"),
        *series_keys,
        bin_no="least(int(floor(bins * (x - low) / (high - low))), bins - 1)",
    )
    return aggregate(
        union([bin_edges, binned_values]),
        [*series_keys, "bin_no"],
        bin_low="max(bin_low)",
        bin_high="max(bin_high)",
        listings="count(*) - 1",
    )
