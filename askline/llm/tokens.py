"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from askline.llm.batches import chunks, to_bytes_and_offsets, positions_within_runs

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 2 << 20
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 200
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    piece_tokens: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of ``piece_tokens`` tokens.

    Only a document's first piece may be shorter. The output columns are ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` (over the ids as little-endian 32-bit integers) and, if ``with_ids``, ``ids``.
    A null or empty text produces only ``end_id``, and special token strings are encoded as ordinary text.
    Each row is processed independently of its id. The ``tokenizers`` file is read on the driver and broadcast.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunks(batch["text"], _CHUNK_BYTES)
        ):
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            ids, lengths = encoder.encode(chunk["text"])
            pieces = _split_into_pieces(
                chunk["doc_id"],
                np.insert(ids, np.cumsum(lengths), end_id),
                lengths + 1,
                piece_tokens,
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return documents.selectExpr("CAST(doc_id AS BIGINT)", "text").mapInArrow(
        tokenize_batches, schema
    )


class CachingEncoder:
    """A tokenizer that caches token ids per distinct word when doing so cannot change the result.

    Byte-level BPE never merges across the boundary before a space or newline that is followed by
    non-whitespace. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._token_bytes is None:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _is_word_start(data[:-1], data[1:])
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids, word_offsets = to_bytes_and_offsets(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return (
            ids.view(_TOKEN_ID_DTYPE),
            np.diff(word_offsets[np.searchsorted(boundaries, text_offsets)])
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding any cache misses."""
        if len(self._known_words) > _WORD_CACHE_SIZE:
            self._forget()
        # The cache is much larger, so build the hash table on the distinct words and probe it with the cached ones.
        matches = (
            pc.index_in(self._known_words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
            self._learn(distinct_words.take(misses))
        return self._known_ids.take(cache_indices)

    def _forget(self) -> None:
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def _learn(self, words: pa.Array) -> None:
        """Encode words in batches and cache their ids, using token byte lengths to recover word boundaries."""
        data, offsets = to_bytes_and_offsets(words)
        starts = offsets[:-1]
        continues_batch = (np.diff(offsets) > 1) & _is_word_start(
            data[starts], data.take(starts + 1, mode="clip")
        )
        continues_batch[::_WORDS_PER_CALL] = False
        batch_ranges = pairwise([*starts[~continues_batch], len(data)])
        ids = np.concatenate(
            [
                self._ids(data[start:end].tobytes().decode())
                for start, end in batch_ranges
            ]
        )
        bounds = (
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right")
            * _TOKEN_ID_DTYPE.itemsize
        )
        encoded = pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(bounds), pa.py_buffer(ids)],
        )
        self._known_words = pa.concat_arrays([self._known_words, words])
        self._known_ids = pa.concat_arrays([self._known_ids, encoded])

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


def _is_word_start(first_byte: np.ndarray, second_byte: np.ndarray) -> np.ndarray:
    return ((first_byte == ord(" ")) | (first_byte == ord("\n"))) & ~_MAY_BEGIN_SPACE[
        second_byte
    ]


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
    )
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(not token["special"] for token in config["added_tokens"]),
    )
    if not is_byte_level or any(unsupported_options):
        return None
    return np.bincount(
        list(model["vocab"].values()), [len(token) for token in model["vocab"]]
    ).astype(np.int64)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, piece_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // piece_tokens)
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_index = positions_within_runs(piece_counts)
    end = (
        lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * piece_tokens
    )
    start = np.maximum(end - piece_tokens, 0)
    offsets = np.append(0, np.cumsum(end - start))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids_crc32": [
                crc32(ids[begin:stop]) for begin, stop in pairwise(offsets.tolist())
            ],
            "ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            ),
        }
    )
