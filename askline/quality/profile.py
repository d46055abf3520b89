"""Column-by-column profiles of a scrape. Null, NaN and empty text count as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from askline.functions.sql import (
    array,
    fingerprint,
    case_when,
    is_in,
    text,
    string_array,
)
from askline.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    strip_float_suffix,
    parse_timestamp,
    null_if_missing,
    trim_whitespace,
    full_match,
)
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    create_local_df,
    select_columns,
    spread,
    union,
)
from askline.operators.ranking import top_n_single_shuffle, number_rows
from askline.schemas import (
    ADVERT_SCHEMA,
    PERSONAL_PREFIXES,
    SCRAPE_SCHEMA,
    require_columns,
)

CATEGORY_COLUMNS = (
    "category",
    "listing_type",
    "property_type",
    "offering_type",
    "completion_status",
    "price_period",
    "price_currency",
    "city",
    "area_unit",
    "furnished",
    "listing_level",
    "payment_method",
)
NUMBER_COLUMNS = ("price_egp", "lat", "lon", "area_value", "images_count")
TIME_COLUMNS = ("listed_date", "scraped_at")
# Cell texts that mean "no value", and that mean true or false, in lower case.
MISSING_TOKENS = ("", "none", "null", "nan")
BOOLEAN_TOKENS = ("true", "false", "yes", "no")

_NUM_EXAMPLES = 3
# 16,384 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14
_CELL_TYPES = ("missing", "boolean", "integer", "float", "url", "string")
_COLUMN_NAME = f"{string_array(ADVERT_SCHEMA)}[place]"


def column_profile(scrape: DataFrame) -> DataFrame:
    """Missing share, exact distinct count, longest value and first examples of every advert column.

    Columns that identify people get no examples.
    """
    require_columns(scrape, SCRAPE_SCHEMA)
    cells = array(
        f"CAST({null_if_missing(name, sql_type)} AS STRING)"
        for name, sql_type in ADVERT_SCHEMA.items()
    )
    values = aggregate(
        spread(scrape, "source_order").selectExpr(
            "source_order", f"posexplode({cells}) AS (place, cell)"
        ),
        ["place", "cell"],
        records="count(*)",
        first_seen="min(source_order)",
    )
    # Both branches keep all columns of ``values``, so that they share its one shuffle. Each
    # task passes on only its own first few values of a column.
    earliest = top_n_single_shuffle(
        values, ["cell IS NULL", "first_seen", "records"], _NUM_EXAMPLES, ["place"]
    )
    examples = {
        f"example_{n}": f"max(IF(list_rank = {n}, cell, NULL))"
        for n in range(1, _NUM_EXAMPLES + 1)
    }
    counts = aggregate(
        union([values, _column_placeholder_rows(scrape)]),
        ["place"],
        records="sum(records)",
        missing_count="coalesce(sum(IF(cell IS NULL, records, 0)), 0)",
        unique_count="count(IF(cell IS NULL, NULL, first_seen))",
        longest="coalesce(max(length(cell)), 0)",
    )
    profile = with_columns(
        counts.join(aggregate(earliest, ["place"], **examples), "place", "left"),
        column_name=_COLUMN_NAME,
    )
    texts = [name for name, sql_type in ADVERT_SCHEMA.items() if sql_type == "string"]
    quotable = is_in(
        "column_name",
        (name for name in texts if not name.startswith(PERSONAL_PREFIXES)),
    )
    return select_columns(
        profile,
        "column_name",
        column_no="place + 1",
        missing_count="missing_count",
        missing_pct="try_divide(100 * missing_count, records)",
        unique_count="unique_count",
        is_constant="unique_count <= 1",
        max_length=f"IF({is_in('column_name', texts)}, longest, NULL)",
        examples=f"IF({quotable} AND unique_count > 0, concat_ws(' | ', {', '.join(examples)}), NULL)",
    )


def approximate_cardinality(scrape: DataFrame) -> DataFrame:
    """Exact missing counts and HyperLogLog distinct counts; only the sketches are shuffled."""
    measures = {}
    for name, sql_type in ADVERT_SCHEMA.items():
        value = null_if_missing(name, sql_type)
        # The sketch takes whole numbers and text, and skips null and empty text by itself.
        item = {
            "double": f"IF({value} IS NULL, NULL, xxhash64({name}))",
            "boolean": f"int({name})",
        }.get(sql_type, name)
        measures[f"{name}_missing"] = f"count_if({value} IS NULL)"
        measures[f"{name}_sketch"] = f"hll_sketch_agg({item}, {_SKETCH_BITS})"
    # A union estimates from the registers alone, so the order and repeats of rows cannot matter.
    columns = (
        {
            "column_name": text(name),
            "missing_count": f"{name}_missing",
            "approx_unique_count": f"hll_sketch_estimate(hll_union({name}_sketch, {name}_sketch))",
        }
        for name in ADVERT_SCHEMA
    )
    return explode_variants(
        aggregate(require_columns(scrape, ADVERT_SCHEMA), **measures), [], columns
    )


def value_counts(
    scrape: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Every raw value of the categorical columns with its frequency, most frequent first."""
    cells = (
        {
            "column_name": text(name),
            "cell_value": f"coalesce(nullif({name}, ''), '<MISSING>')",
        }
        for name in columns
    )
    counts = aggregate(
        explode_variants(scrape, [], cells),
        ["column_name", "cell_value"],
        records="count(*)",
    )
    return number_rows(counts, ["records DESC", "cell_value"], by=["column_name"])


def value_ranges(scrape: DataFrame) -> DataFrame:
    """The extremes and the number of usable values of each numeric and time column."""
    readable = {
        name: f"double({null_if_missing(name, ADVERT_SCHEMA[name])})"
        for name in NUMBER_COLUMNS
    }
    readable |= {name: parse_timestamp(name) for name in TIME_COLUMNS}
    measures = {
        f"{how}_{name}": f"{how}({name})"
        for name in readable
        for how in ("min", "max", "count")
    }

    def row(name: str) -> dict[str, str]:
        own = "time" if name in TIME_COLUMNS else "number"
        extremes = {
            f"{how}_{kind}": f"{how}_{name}" if kind == own else "NULL"
            for kind in ("number", "time")
            for how in ("min", "max")
        }
        return {"column_name": text(name), **extremes, "nonmissing": f"count_{name}"}

    return explode_variants(
        aggregate(select_columns(scrape, **readable), **measures),
        [],
        map(row, readable),
    )


def profile_duplicate_keys(
    scrape: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """How often the values of each would-be key repeat; ``whole_row`` is all advert columns at once."""
    candidates = {
        "listing_id": "nullif(listing_id, '')",
        "internal_id": f"nullif({strip_float_suffix('internal_id')}, '')",
        "detail_url": "nullif(detail_url, '')",
        "reference": "nullif(reference, '')",
        "whole_row": fingerprint(
            f"{name} + 0D" if kind == "double" else name
            for name, kind in ADVERT_SCHEMA.items()
        ),
    }
    keys = keys or list(candidates)
    values = explode_variants(
        scrape,
        [],
        ({"key_name": text(key), "key_value": candidates[key]} for key in keys),
    )
    counts = aggregate(
        values.filter("key_value IS NOT NULL"),
        ["key_name", "key_value"],
        records="count(*)",
    )
    repeats = aggregate(
        union(
            [
                counts.filter("records > 1"),
                create_local_df(scrape.sparkSession, zip(keys), "key_name string"),
            ]
        ),
        ["key_name"],
        repeated_values="count(records)",
        rows_involved="coalesce(sum(records), 0)",
    )
    return with_columns(repeats, extra_rows="rows_involved - repeated_values")


def infer_types(
    records: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Each column's type, from counts of the kinds of text in the ``cells`` of well-formed records."""
    cells = records.filter("NOT malformed").selectExpr(
        "posexplode(cells) AS (place, cell)"
    )
    tests = (
        is_in("cell", missing_tokens),
        is_in("cell", BOOLEAN_TOKENS),
        full_match("cell", INTEGER_PATTERN),
        full_match("cell", DECIMAL_PATTERN),
        "startswith(cell, 'http://') OR startswith(cell, 'https://')",
    )
    kinds = select_columns(
        with_columns(cells, cell=f"lower({trim_whitespace('cell')})"),
        "place",
        kind=case_when(zip(tests, map(text, _CELL_TYPES)), "'string'"),
    )
    tallies = {f"{kind}_cells": f"count_if(kind = '{kind}')" for kind in _CELL_TYPES}
    counts = aggregate(
        union([kinds, _column_placeholder_rows(records)]),
        ["place"],
        **tallies,
        filled="count_if(kind <> 'missing')",
    )
    verdicts = {
        "filled = 0": "'string'",
        "filled = boolean_cells": "'boolean'",
        "filled = integer_cells": "'integer'",
        "filled = integer_cells + float_cells": "'float'",
        "filled = url_cells": "'url'",
    }
    return counts.selectExpr(
        f"{_COLUMN_NAME} AS column_name",
        *tallies,
        f"{case_when(verdicts.items(), text('string'))} AS inferred_type",
    )


def _column_placeholder_rows(frame: DataFrame) -> DataFrame:
    """One blank row per advert column, so that an empty input still reports every column."""
    return create_local_df(
        frame.sparkSession, zip(range(len(ADVERT_SCHEMA))), "place int"
    )
