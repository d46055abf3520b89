"""A persisted inverted index for exact BM25 search, so later queries do not rescan the texts.

The index is a single sharded Parquet table. Each shard has one row listing its documents and one posting list
row per term. Only counts are stored. IDF weights and impact scores are computed at query time, so the scoring
parameters can change and documents can be added without rewriting existing data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askline.llm.batches import map_texts
from askline.llm.lexical_search import (
    TOP_K_SCHEMA,
    Bm25,
    QueryBlock,
    count_terms,
    split_into_shards,
    rank_queries,
    split_terms,
)
from askline.llm.scratch import store, stored, write_table
from askline.operators.frames import (
    aggregate,
    with_columns,
    collect_single_row,
    select_columns,
)

_POSTINGS_SCHEMA = (
    "shard string, term string, documents array<bigint>, counts array<bigint>"
)


@dataclass(frozen=True)
class LexicalIndex:
    """``lists`` holds a posting list per ``shard`` and ``term``: shard-local ``documents`` indices and term ``counts``.

    Each shard also has a row with a null term, which holds the ids and lengths of all its documents instead.
    """

    lists: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, shard_postings: int = 1 << 21
    ) -> LexicalIndex:
        """Index the full text of every document into a new table, in one scan and without a shuffle.

        Null, empty and duplicate rows are handled as in ``lexical_search.search``.
        """
        counts = map_texts(
            "text",
            _count_all_terms,
            "length bigint, terms array<string>, counts array<int>",
        ).alias("counts")
        term_counts_df = select_columns(
            documents.select("doc_id", counts), "counts.*", doc_id="BIGINT(doc_id)"
        )
        return cls(
            write_table(
                term_counts_df.mapInArrow(
                    partial(_build_posting_lists, postings=shard_postings),
                    _POSTINGS_SCHEMA,
                ),
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> LexicalIndex:
        """Load separately built indexes as one, which ranks as if it had been built from all their documents."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(*paths))

    def search(
        self, queries: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
    ) -> DataFrame:
        """Return the same results as ``lexical_search.search`` on the indexed documents."""
        shard_docs_df = self.lists.filter("term IS NULL")
        stat_exprs = {
            "documents": "size(counts)",
            "terms": "aggregate(counts, 0L, (sum, count) -> sum + count)",
        }
        corpus_stats = collect_single_row(
            aggregate(
                shard_docs_df,
                **{
                    name: f"coalesce(sum({expr}), 0)"
                    for name, expr in stat_exprs.items()
                },
            )
        )
        norms_expr = (
            f"transform(counts, length -> {scoring.norm('length', *corpus_stats)})"
        )
        shard_docs_df = with_columns(
            shard_docs_df, number="-1", counts=norms_expr
        ).drop("term")
        return rank_queries(
            queries,
            k,
            partial(
                self._shard_leaders,
                shard_docs_df,
                corpus_stats["documents"],
                k,
                scoring,
            ),
        )

    def _shard_leaders(
        self,
        shard_docs_df: DataFrame,
        num_documents: int,
        k: int,
        scoring: Bm25,
        block: QueryBlock,
    ) -> DataFrame:
        """Return each shard's top k documents per query, shuffling only the posting lists of the block's terms.

        The block is sized against the broadcast limit, so its terms are safe to broadcast.
        """
        spark = self.lists.sparkSession
        terms = block.vocabulary
        term_ids_df = spark.createDataFrame(
            pa.table({"term": terms, "number": np.arange(len(terms), dtype=np.int32)})
        )
        with stored(
            self.lists.join(F.broadcast(term_ids_df), "term").drop("term")
        ) as postings_df:
            weights_df = aggregate(
                postings_df,
                ["number AS term"],
                weight=scoring.weight("sum(size(documents))", num_documents),
            )
            query_broadcast = spark.sparkContext.broadcast(
                block.weighed(weights_df).fields()
            )

            def rank_group(shard: pa.Table) -> pa.Table:
                return _rank_shard(shard, query_broadcast, k, scoring)

            top_k_df = store(
                shard_docs_df.unionByName(postings_df)
                .groupBy("shard")
                .applyInArrow(rank_group, TOP_K_SCHEMA)
            )
        query_broadcast.destroy()
        return top_k_df


def _count_all_terms(texts: pa.Array) -> pa.Array:
    terms, lengths = split_terms(texts)
    encoded = terms.dictionary_encode()
    term_ids, counts = count_terms(encoded.indices.to_numpy(), lengths)
    decoded_terms = pa.ListArray.from_arrays(
        term_ids.offsets, encoded.dictionary.take(term_ids.flatten())
    )
    return pa.StructArray.from_arrays(
        [lengths, decoded_terms, counts], ["length", "terms", "counts"]
    )


def _build_posting_lists(
    batches: Iterator[pa.RecordBatch], postings: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's posting lists. A shard never spans tasks, so a retried task can safely generate new shard ids."""
    for shard in split_into_shards(
        (batch.filter(pc.field("length") > 0) for batch in batches), postings
    ):
        encoded = pc.list_flatten(shard["terms"]).combine_chunks().dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        term_order = np.argsort(term_ids, kind="stable")
        doc_indices = np.repeat(
            np.arange(len(shard)), pc.list_value_length(shard["terms"]).to_numpy()
        )
        documents = pa.concat_arrays(
            [*shard["doc_id"].chunks, pa.array(doc_indices[term_order])]
        )
        counts = np.append(
            shard["length"].to_numpy(),
            pc.list_flatten(shard["counts"]).to_numpy()[term_order],
        )
        offsets = np.cumsum(np.append([0, len(shard)], np.bincount(term_ids)))
        terms = pa.concat_arrays([pa.nulls(1, pa.string()), encoded.dictionary])
        list_columns = (
            pa.ListArray.from_arrays(offsets, values) for values in (documents, counts)
        )
        shard_ids = pa.repeat(uuid4().hex, len(terms))
        yield pa.record_batch(
            [shard_ids, terms, *list_columns], ["shard", "term", "documents", "counts"]
        )


def _rank_shard(shard: pa.Table, asked: Broadcast, k: int, scoring: Bm25) -> pa.Table:
    shard_docs = shard.filter(pc.field("number") < 0)
    posting_lists = shard.filter(pc.field("number") >= 0)
    doc_ids, norms = (shard_docs[name][0].values for name in ("documents", "counts"))
    doc_indices, counts = (
        pc.list_flatten(posting_lists[name]).to_numpy()
        for name in ("documents", "counts")
    )
    term_ids = np.repeat(
        posting_lists["number"].to_numpy(),
        pc.list_value_length(posting_lists["documents"]).to_numpy(),
    )
    return QueryBlock(*asked.value).leaders(
        doc_ids, norms.to_numpy(), (doc_indices, term_ids, counts), k, scoring
    )
