"""Exact BM25 search over a full corpus for a table of queries.

A single scan of the texts counts the query terms in every document, and those counts are aggregated into
corpus statistics. Documents are then searched within their partitions, in shards of bounded size, using
the Best Position Algorithm. Only each shard's top-k results are shuffled and merged, so even a term that
occurs in every document never produces a group larger than a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from askline.llm.batches import to_bytes_and_offsets, map_texts, split_words
from askline.llm.best_position import ImpactLists
from askline.llm.scratch import store, stored
from askline.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    collect_single_row,
    select_columns,
    union,
)
from askline.operators.ranking import top_n_single_shuffle
from askline.session import broadcast_bytes

# Byte translation table: lowercases A-Z and maps non-alphanumeric ASCII to a space, which separates terms.
_CASE_FOLD_TABLE = bytes(
    ord(chr(n).lower()) if chr(n).isalnum() else 32 for n in range(128)
) + bytes(range(128, 256))
TOP_K_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation (higher is slower), and ``b_percent`` controls document
    length normalization. Scores are about 10^9 times standard BM25 without its k1 + 1 factor.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def impacts(
        self, weights: np.ndarray, counts: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        return weights * (10**9 * counts // (1000 * counts + self.k1_tenths * norms))

    def norm(self, length_expr: str, documents: int, total_terms: int) -> str:
        """Return a SQL expression for a document's length normalization factor, in hundredths."""
        scaled_length_expr = (
            f"CAST({length_expr} AS DECIMAL(19)) * {self.b_percent * documents}BD"
        )
        return (
            f"{100 - self.b_percent} + {scaled_length_expr} DIV {max(total_terms, 1)}"
        )

    @staticmethod
    def weight(doc_freq_expr: str, documents: int) -> str:
        """Return a SQL expression for a term's inverse document frequency (IDF), in thousandths."""
        return f"floor(1000 * ln({2 * documents + 2}D / (2 * {doc_freq_expr} + 1)))"


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries whose ``terms`` index into ``vocabulary``, with the terms' IDF ``weights`` once computed."""

    item_ids: pa.ChunkedArray
    terms: pa.Array
    vocabulary: pa.Array
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, queries: pa.Table) -> QueryBlock:
        term_lists = queries["terms"].combine_chunks()
        encoded = term_lists.flatten().dictionary_encode()
        return cls(
            queries["item_id"],
            pa.ListArray.from_arrays(term_lists.offsets, encoded.indices),
            encoded.dictionary,
        )

    def weighed(self, weights_df: DataFrame) -> QueryBlock:
        """Return a copy with the ``weight`` of each ``term`` id that occurs in the corpus."""
        weights_table = weights_df.toArrow()
        weights_by_term = np.zeros(len(self.vocabulary), np.int64)
        weights_by_term[weights_table["term"].to_numpy()] = weights_table[
            "weight"
        ].to_numpy()
        return replace(self, weights=weights_by_term)

    def fields(self) -> tuple:
        """Return the fields as a plain tuple for broadcasting, since a worker may be unable to import the class."""
        return self.item_ids, self.terms, self.vocabulary, self.weights

    def leaders(
        self,
        doc_ids: pa.Array,
        norms: np.ndarray,
        postings: tuple[np.ndarray, ...],
        k: int,
        scoring: Bm25,
    ) -> pa.Table:
        """Return each query's top k documents in one shard, as ``TOP_K_SCHEMA`` rows.

        ``postings`` holds parallel arrays of document indices, term ids and counts.
        """
        doc_indices, term_ids, counts = postings
        impacts = scoring.impacts(
            self.weights[term_ids], counts.astype(np.int64), norms[doc_indices]
        )
        impact_lists = ImpactLists(
            *(values[impacts > 0] for values in (doc_indices, term_ids, impacts))
        )
        top_docs, scores, _ = zip(
            *(
                impact_lists.best(np.sort(query.values.to_numpy()), k)
                for query in self.terms
            )
        )
        item_ids = self.item_ids.take(
            np.repeat(np.arange(len(self.terms)), list(map(len, top_docs)))
        )
        columns = [
            item_ids,
            doc_ids.take(np.concatenate(top_docs)),
            np.concatenate(scores),
        ]
        return pa.table(columns, ["item_id", "doc_id", "score"])


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    shard_postings: int = 1 << 21,
) -> DataFrame:
    """Return the top k documents per query: ``item_id``, 1-based ``rank``, ``doc_id`` and a positive ``score``.

    ``queries`` has an integer ``item_id`` and a ``text``. Terms are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased, and are deduplicated per query. Ties are broken by ascending
    ``doc_id``, nulls last. Query rows with the same id, including null, are combined into one query.

    A null or empty text has no terms, so it never matches and is excluded from the corpus statistics.
    Texts are never truncated. Document rows are not deduplicated, so a duplicated one can occupy two
    ranks. If either table is empty, so is the result. Queries are broadcast in blocks sized against
    ``spark.askline.broadcastBytes``; neither that setting nor ``shard_postings`` changes the result.
    """
    return rank_queries(
        queries, k, partial(_shard_leaders, documents, k, scoring, shard_postings)
    )


def rank_queries(
    queries: DataFrame, k: int, search_block: Callable[[QueryBlock], DataFrame]
) -> DataFrame:
    """Split the queries into broadcast-sized blocks and merge each block's materialized ``TOP_K_SCHEMA`` results."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = queries.sparkSession
    tokenized_df = queries.select(
        "item_id", map_texts("text", _term_lists, "array<string>").alias("terms")
    )
    exploded_df = select_columns(
        tokenized_df, item_id="BIGINT(item_id)", term="explode(terms)"
    )
    with stored(
        aggregate(exploded_df, ["item_id"], terms="collect_set(term)")
    ) as query_terms_df:
        size_estimate = collect_single_row(
            aggregate(
                query_terms_df,
                size="sum(octet_length(concat_ws('', terms)) + 8 * size(terms) + 16)",
            )
        )
        num_blocks = math.ceil((size_estimate["size"] or 1) / broadcast_bytes(spark))
        blocks = (
            query_terms_df.filter(
                f"pmod(xxhash64(item_id), {num_blocks}) = {block_no}"
            ).toArrow()
            for block_no in range(num_blocks)
        )
        block_results = [
            search_block(QueryBlock.of(block)) for block in blocks if len(block)
        ]
    candidates_df = union(block_results or [create_local_df(spark, [], TOP_K_SCHEMA)])
    top_k_df = top_n_single_shuffle(
        candidates_df, ["score DESC", "doc_id IS NULL", "doc_id"], k, ["item_id"]
    )
    return select_columns(
        top_k_df, "item_id", rank="INT(list_rank)", doc_id="doc_id", score="score"
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of terms and the number of terms in each text."""
    data, offsets = to_bytes_and_offsets(texts)
    normalized = pa.py_buffer(data.tobytes().translate(_CASE_FOLD_TABLE))
    terms, lengths = split_words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )
    return terms.cast(pa.string()), lengths


def count_terms(term_ids: np.ndarray, lengths: np.ndarray) -> list[pa.Array]:
    """Return each text's distinct term ids and their counts, given a flat array of ids. Negative ids are skipped."""
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    postings, counts = np.unique(
        (doc_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(postings >> 32, np.arange(len(lengths) + 1))
    return [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (postings, counts)
    ]


def split_into_shards(
    batches: Iterator[pa.RecordBatch], postings: int
) -> Iterator[pa.Table]:
    """Yield shards of whole documents sorted by id, flushing each once its posting count reaches ``postings``."""
    buffered, remaining = [], postings
    for batch in batches:
        while len(batch):
            cumulative_postings = np.cumsum(
                pc.list_value_length(batch["terms"]).to_numpy()
            )
            num_rows = min(
                int(np.searchsorted(cumulative_postings, remaining)) + 1, len(batch)
            )
            buffered = [*buffered, batch[:num_rows]]
            remaining = remaining - cumulative_postings[num_rows - 1]
            batch = batch[num_rows:]
            if remaining <= 0:
                yield pa.Table.from_batches(buffered).sort_by("doc_id")
                buffered, remaining = [], postings
    if buffered:
        yield pa.Table.from_batches(buffered).sort_by("doc_id")


def _shard_leaders(
    documents: DataFrame, k: int, scoring: Bm25, shard_postings: int, block: QueryBlock
) -> DataFrame:
    """Return a materialized table of each shard's top k documents for each query in the block."""
    sc = documents.sparkSession.sparkContext
    vocabulary_broadcast = sc.broadcast(block.vocabulary)
    count_fn = partial(_term_counts, vocabulary=vocabulary_broadcast)
    counts = map_texts(
        "text", count_fn, "length bigint, terms array<int>, counts array<int>"
    ).alias("counts")
    with stored(
        documents.select("doc_id", counts).select("doc_id", "counts.*")
    ) as term_counts_df:
        corpus_stats = collect_single_row(
            aggregate(
                term_counts_df,
                documents="count_if(length > 0)",
                terms="coalesce(sum(length), 0)",
            )
        )
        doc_terms_df = select_columns(term_counts_df, term="explode(terms)")
        weights_df = aggregate(
            doc_terms_df,
            ["term"],
            weight=scoring.weight("count(*)", corpus_stats["documents"]),
        )
        query_broadcast = sc.broadcast(block.weighed(weights_df).fields())
        matched_df = with_columns(
            term_counts_df,
            doc_id="BIGINT(doc_id)",
            norm=scoring.norm("length", *corpus_stats),
        ).filter("size(terms) > 0")
        rank_fn = partial(
            _rank_shards,
            asked=query_broadcast,
            k=k,
            scoring=scoring,
            shard_postings=shard_postings,
        )
        top_k_df = store(matched_df.mapInArrow(rank_fn, TOP_K_SCHEMA))
    vocabulary_broadcast.destroy()
    query_broadcast.destroy()
    return top_k_df


def _term_lists(texts: pa.Array) -> pa.Array:
    terms, lengths = split_terms(texts)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), terms)


def _term_counts(texts: pa.Array, vocabulary: Broadcast) -> pa.Array:
    """Return each text's ``length`` in terms, and the ids and ``counts`` of its in-vocabulary terms."""
    terms, lengths = split_terms(texts)
    term_ids = pc.index_in(terms, vocabulary.value).fill_null(-1).to_numpy()
    return pa.StructArray.from_arrays(
        [lengths, *count_terms(term_ids, lengths)], ["length", "terms", "counts"]
    )


def _rank_shards(
    batches: Iterator[pa.RecordBatch],
    asked: Broadcast,
    k: int,
    scoring: Bm25,
    shard_postings: int,
) -> Iterator[pa.RecordBatch]:
    block = QueryBlock(*asked.value)
    for shard in split_into_shards(batches, shard_postings):
        term_ids, counts = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("terms", "counts")
        )
        doc_indices = np.repeat(
            np.arange(len(shard), dtype=np.int32),
            pc.list_value_length(shard["terms"]).to_numpy(),
        )
        top_k = block.leaders(
            shard["doc_id"],
            shard["norm"].to_numpy(),
            (doc_indices, term_ids, counts),
            k,
            scoring,
        )
        yield from top_k.to_batches()
