"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the
search, so a group of exact duplicates costs no more than a single document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from askline.llm.batches import (
    to_bytes_and_offsets,
    map_texts,
    positions_within_runs,
    split_words,
    start_offsets,
)
from askline.llm.components import label_components
from askline.llm.documents import DOCUMENT_KEY, join_decisions, select_with_document_key
from askline.llm.hamming_balls import find_hamming_edges
from askline.llm.heavy_hitters import with_group_totals
from askline.llm.scratch import store, stored
from askline.operators.frames import aggregate, with_columns
from askline.operators.lookup import Lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is a single shingle. Nulls and texts without words have fingerprint 0.
    """
    return map_texts(
        text, partial(_fingerprints, shingle_words=shingle_words), "bigint"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    A group is a connected component of fingerprints within Hamming distance ``max_distance``; texts
    without words are linked like any other. Duplicate rows are preserved. Null ids are ignored when choosing
    ``component_id``, so it is null if all ids in the group are null. Empty input produces empty output.
    All shingles count regardless of text length, and a tie leaves the fingerprint bit at 0.
    """
    labelled = _labelled(documents, shingle_words, max_distance)
    groups = with_group_totals(labelled, "component", component_id="min(doc_id)")
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, with all its columns."""
    labelled = _labelled(documents, shingle_words, max_distance)
    representatives = aggregate(
        labelled, ["component"], first="min(struct(doc_order, text_hash))"
    ).select("first.*")
    return (
        join_decisions(documents, representatives)
        .dropDuplicates(list(DOCUMENT_KEY))
        .select("document.*")
    )


def _labelled(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's document key, ``fingerprint`` and ``component``, a representative fingerprint of its group."""
    rows = select_with_document_key(documents, "doc_id", "text").withColumn(
        "fingerprint", simhash("text", shingle_words)
    )
    with stored(rows.drop("text")) as rows, stored(
        rows.select("fingerprint").distinct()
    ) as fingerprints:
        labels = Lookup(
            label_components(find_hamming_edges(fingerprints, max_distance)),
            small=False,
        )
        joined = labels.renamed(node="fingerprint").join(rows, ["fingerprint"])
        return store(with_columns(joined, component="coalesce(component, fingerprint)"))


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_word = np.repeat(
        start_offsets(word_counts), shingle_counts
    ) + positions_within_runs(shingle_counts)
    starts = offsets[first_word]
    ends = (
        offsets[
            first_word
            + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(data[start:end], _HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(first_word)).view(np.uint8).reshape(-1, 8)
    )
    # A per-text histogram of each hash byte gives the counts for eight bits at once.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    histograms = (
        np.bincount(bin_offsets + column, minlength=256 * len(texts)).reshape(-1, 256)
        for column in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
