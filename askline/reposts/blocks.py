"""Blocking for deduplication: group adverts on ten key fields. Only adverts in the same block can be duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from askline.functions.adverts import IS_PLACEHOLDER
from askline.functions.sql import array, fingerprint, struct
from askline.functions.values import (
    strip_float_suffix,
    parse_timestamp,
    normalise_text,
    null_if_missing,
)
from askline.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    select_columns,
)
from askline.operators.lookup import Lookup
from askline.schemas import ADVERT_SCHEMA, SCRAPE_SCHEMA, require_columns
from askline.sources.workspace import stage

BLOCK_FIELDS = (
    "category",
    "property_type",
    "location_full",
    "bedrooms",
    "bathrooms",
    "area_value",
    "price_egp",
    "agent_id",
    "furnished",
    "payment_method",
)
_BLOCK_VALUES = [
    null_if_missing(
        strip_float_suffix(name) if name == "agent_id" else name, ADVERT_SCHEMA[name]
    )
    for name in BLOCK_FIELDS
]
_BLOCK_HASH = f"xxhash64({', '.join(_BLOCK_VALUES)})"
_COMPARISON_COLUMNS = (
    "block_key",
    "copy_key",
    "title_text",
    "description_text",
    "specific_reference",
    "merit",
)


def with_block_key(adverts: DataFrame) -> DataFrame:
    """Filter out placeholder adverts and add ``block_key``, a fingerprint of the blocking fields."""
    return with_columns(
        adverts.filter(f"NOT {IS_PLACEHOLDER}"), block_key=fingerprint(_BLOCK_VALUES)
    )


def with_copy_key(keyed_adverts: DataFrame) -> DataFrame:
    """Add normalised text columns and ``copy_key``, the deduplication key for exact-text reposts within a block."""
    normalised = with_columns_no_pushdown(
        keyed_adverts,
        title_text=normalise_text("title"),
        description_text=normalise_text("description"),
    )
    # Normalised text never contains "|", so the delimiter is unambiguous.
    return with_columns(
        normalised,
        copy_key="sha2(concat_ws('|', block_key, title_text, description_text), 256)",
    )


def merit(id_column: str, **extra_fields: str) -> str:
    """Build a sort key struct whose maximum identifies the canonical advert and holds its ID and ``extra_fields``.

    Adverts rank by latest listing date, then most populated fields, most images,
    latest scrape time and lowest ID. Nulls rank last.
    """
    non_null_flags = array(
        f"{null_if_missing(name, sql_type)} IS NOT NULL"
        for name, sql_type in ADVERT_SCHEMA.items()
    )
    return struct(
        listed=f"unix_micros({parse_timestamp('listed_date')})",
        filled=f"size(filter({non_null_flags}, filled -> filled))",
        images="images_count",
        scraped=f"unix_micros({parse_timestamp('scraped_at')})",
        seniority=f"~{id_column}",
        **{id_column: id_column},
        **extra_fields,
    )


def block_sizes(keyed_adverts: DataFrame) -> DataFrame:
    """Return the size of each block with two or more adverts; ``block_id`` is its minimum ``source_order``."""
    blocks = aggregate(
        keyed_adverts,
        ["block_key"],
        block_id="min(source_order)",
        block_size="count(*)",
    )
    return blocks.filter("block_size > 1")


def candidate_rows(scrape: DataFrame) -> DataFrame:
    """Return adverts that share a block with at least one other advert, with the block ID and size."""
    candidates = stage(
        _prefilter_block_candidates(scrape).selectExpr(
            "source_order", "listing_id", "block_key"
        )
    )
    return (
        Lookup.of(block_sizes(candidates))
        .join(candidates, ["block_key"], "inner")
        .drop("block_key")
    )


def candidate_texts(
    scrape: DataFrame, columns: Sequence[str] = _COMPARISON_COLUMNS
) -> DataFrame:
    """Stage the adverts that may share a block, with the requested comparison columns (all by default).

    ``specific_reference`` is the advertiser's reference code if it is specific enough to identify a property:
    at least five characters, including a digit.
    """
    candidates = with_columns(
        _prefilter_block_candidates(scrape),
        specific_reference="IF(length(reference) >= 5 AND reference RLIKE '[0-9]', reference, NULL)",
        merit=merit("source_order", listing_id="listing_id"),
    )
    return stage(
        with_copy_key(candidates).selectExpr("source_order", "listing_id", *columns)
    )


def filter_to_matching_blocks(
    adverts: DataFrame, target_adverts: DataFrame
) -> DataFrame:
    """Semi-join ``adverts`` to ``target_adverts`` on block hash; no other rows affect the targets' deduplication."""
    hashes = Lookup.of(
        select_columns(target_adverts, _block_hash=_BLOCK_HASH).distinct()
    )
    return hashes.sifted_join(
        with_columns(adverts, _block_hash=_BLOCK_HASH), "_block_hash", "semi"
    ).drop("_block_hash")


def _prefilter_block_candidates(scrape: DataFrame) -> DataFrame:
    """Drop singleton blocks using a cheap hash, which removes most adverts before any text is read.

    A hash collision can only cause a false positive; ``block_key`` still distinguishes the blocks.
    """
    adverts = with_block_key(require_columns(scrape, SCRAPE_SCHEMA))
    hashed = with_columns(adverts, _block_hash=_BLOCK_HASH)
    duplicate_hashes = (
        aggregate(hashed, ["_block_hash"], members="count(*)")
        .filter("members > 1")
        .drop("members")
    )
    return (
        Lookup.of(duplicate_hashes)
        .sifted_join(hashed, "_block_hash", "inner")
        .drop("_block_hash")
    )
