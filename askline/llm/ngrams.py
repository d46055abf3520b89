"""Tokenize documents into blocks of word tokens and compute 64-bit keys for their n-grams.

A document's tokens are its words, with A-Z lowercased, followed by one boundary token. The boundary also
serves as the context before a document's first word. Words and n-grams are identified only by hash:
among a trillion n-grams, about one in twenty million has a key collision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from askline.llm.batches import chunks, positions_within_runs, split_words
from askline.llm.packets import Row, ddl_to_arrow_schema, compress, decompress

BLOCK_SCHEMA = "doc_ids array<bigint>, lengths binary, words binary, tokens binary"
_BLOCK_BYTES = 8 << 20
# Words are never empty, so the empty string is safe to use as the boundary token.
_BOUNDARY_TOKEN = b""


@dataclass(frozen=True)
class TokenBlock:
    """A block of whole documents: ``tokens`` index the hashes in ``words``, and ``lengths`` counts tokens per document."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_texts(cls, doc_ids: pa.Array, texts: pa.Array) -> TokenBlock:
        words, word_counts = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        vocabulary = [
            _BOUNDARY_TOKEN,
            *encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        ]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)
        tokens = np.insert(
            encoded.indices.to_numpy().astype(np.int64) + 1, np.cumsum(word_counts), 0
        )
        return cls(doc_ids.to_pylist(), word_counts + 1, hashes, tokens)

    @classmethod
    def of_row(cls, row: Row) -> TokenBlock:
        return cls(
            row["doc_ids"],
            decompress(row["lengths"]),
            decompress(row["words"]),
            decompress(row["tokens"]),
        )

    def to_row(self) -> Row:
        """Serialize to a ``BLOCK_SCHEMA`` row. Frequent words get the smallest ids, which compress best."""
        frequency_order = np.argsort(-np.bincount(self.tokens))
        words = self.words[frequency_order]
        tokens = np.argsort(frequency_order)[self.tokens]
        arrays = {"lengths": self.lengths, "words": words, "tokens": tokens}
        return {"doc_ids": self.doc_ids} | {
            name: compress(values) for name, values in arrays.items()
        }

    def keys(self, order: int) -> np.ndarray:
        """Return the key of the n-gram of the given order that ends at each token."""
        keys = ngram_key(np.zeros_like(self.words), self.words)[self.tokens]
        for _ in range(1, order):
            keys = ngram_key(before(keys), keys)
        return keys

    def reaches(self, order: int) -> np.ndarray:
        """Return a mask of tokens with enough context in their document for ``order``, counting the leading boundary."""
        return positions_within_runs(self.lengths) + 2 >= order


def ngram_key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Compute an n-gram's key from the keys of its context (all but the last token) and suffix (all but the first)."""
    mixed = (context * np.uint64(0x9E3779B97F4A7C15) + suffix) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return mixed ^ (mixed >> 29)


def before(values: np.ndarray) -> np.ndarray:
    """Return the previous token's value for each token. The block's final boundary wraps around to precede its first."""
    return np.roll(values, 1)


def map_blocks(
    documents: DataFrame, func: Callable[[TokenBlock], Iterable[Row]], schema: str
) -> DataFrame:
    """Apply ``func`` to the documents in token blocks of a few megabytes each and return the resulting rows."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunks(batch["text"], _BLOCK_BYTES)
        ):
            yield pa.RecordBatch.from_pylist(
                list(func(TokenBlock.of_texts(*chunk.columns))), arrow_schema
            )

    return documents.select("doc_id", "text").mapInArrow(process_batches, schema)
