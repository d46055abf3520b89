import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from askline.llm.best_position import ImpactLists
from askline.llm.lexical_index import LexicalIndex
from askline.llm.lexical_search import Bm25, search
from askline.operators.frames import create_local_df
from askline.session import BROADCAST_BYTES
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    lowered,
    generate_text,
)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))


def brute_force_search(
    rows: list[tuple], queries: list[tuple], k: int, scoring: Bm25
) -> list[tuple]:
    corpus = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in corpus for term in tf)
    total_terms = sum(tf.total() for _, tf in corpus)

    def score_document(tf: Counter, terms: set[str]) -> int:
        length_norm = (
            100
            - scoring.b_percent
            + scoring.b_percent * tf.total() * len(corpus) // total_terms
        )
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        saturation = scoring.k1_tenths * length_norm
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + saturation))
            for term in terms
        )

    ranked = []
    for item_id in {item_id for item_id, _ in queries}:
        terms = {
            term
            for query_id, text in queries
            if query_id == item_id
            for term in extract_terms(text)
        }
        scored = [
            (doc_id, score)
            for doc_id, tf in corpus
            if (score := score_document(tf, terms & tf.keys())) > 0
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        ranked += [
            (item_id, rank, *pair) for rank, pair in enumerate(scored[:k], start=1)
        ]
    return ranked


def items(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string").selectExpr(
        "*", "1 AS terms", "2 AS doc_id"
    )


@pytest.fixture(scope="module")
def corpus_and_queries():
    rng = random.Random(1)
    rows = [(n, generate_text(rng, rng.randint(1, 120))) for n in range(300)]
    rows += [
        *((n, rows[7][1]) for n in range(-20, 0)),
        (400, f"{generate_text(rng, 50_000)} needle"),
        *EDGE_CASE_ROWS,
    ]
    queries = [(n, generate_text(rng, rng.randint(1, 25))) for n in range(20)]
    queries += [
        (20, rows[7][1]),
        (21, "NEEDLE!"),
        (22, None),
        (23, " ,. "),
        (24, "unheard"),
        (25, "ÉCOLE 🙂 5678"),
    ]
    return rows, [*queries, (26, "twice"), (26, "twice given"), (None, "no id at all")]


def test_rankings_match_brute_force(spark, corpus_and_queries):
    rows, queries = corpus_and_queries
    actual = sort_rows(search(documents(spark, rows), items(spark, queries)))
    assert actual == sort_rows(brute_force_search(rows, queries, 10, Bm25()))
    assert sorted(doc_id for item_id, _, doc_id, _ in actual if item_id == 20) == list(
        range(-20, -10)
    )


def test_rankings_are_independent_of_block_and_shard_size(
    spark, corpus_and_queries, tight_limits
):
    spark.conf.set(BROADCAST_BYTES, "2500")
    (rows, queries), scoring = corpus_and_queries, Bm25(k1_tenths=12, b_percent=75)
    result_df = search(
        documents(spark, rows), items(spark, queries), 3, scoring, shard_postings=150
    )
    assert sort_rows(result_df) == sort_rows(
        brute_force_search(rows, queries, 3, scoring)
    )


def test_separately_built_indexes_rank_as_one_corpus_with_custom_scoring(
    spark, corpus_and_queries, tmp_path
):
    (rows, queries), scoring = corpus_and_queries, Bm25(k1_tenths=12, b_percent=75)
    rows_by_path = {
        f"{tmp_path}/{name}": subset
        for name, subset in (("even", rows[::2]), ("odd", rows[1::2]), ("none", []))
    }
    for path, subset in rows_by_path.items():
        LexicalIndex.build(documents(spark, subset), path, shard_postings=700)
    index = LexicalIndex.load(spark, *rows_by_path)
    for query_batch in (queries, [(1, "needle")]):
        result_df = index.search(items(spark, query_batch), 4, scoring)
        assert sort_rows(result_df) == sort_rows(
            brute_force_search(rows, query_batch, 4, scoring)
        )


def test_index_without_terms_returns_no_results(spark, tmp_path):
    index = LexicalIndex.build(
        documents(spark, [(1, None), (2, " ,")]), f"{tmp_path}/index"
    )
    assert index.search(items(spark, [(1, "a")])).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_shard_returns_exact_top_k_with_many_ties(seed):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 4, (200, 6)) * (rng.random((200, 6)) < rng.random(6))
    impact_lists = ImpactLists(*np.nonzero(impacts), impacts[impacts > 0])
    for k in (1, 5, 300):
        scores = impacts[:, [0, 2, 3, 5]].sum(axis=1)
        expected = [n for n in np.argsort(-scores, kind="stable")[:k] if scores[n]]
        top_k = impact_lists.best(np.array([0, 2, 3, 5, 9]), k)
        assert (top_k.documents.tolist(), top_k.scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_best_position_bound_terminates_before_sorted_access_bound():
    # Each list's top document ranks second in the other. The sorted-access bound is 20; the first unseen impacts sum to 2.
    impacts = np.array([[10, 9], [9, 10], *[[1, 1]] * 50])
    top_k = ImpactLists(*np.nonzero(impacts), impacts.ravel()).best(np.array([0, 1]), 1)
    assert (top_k.documents.tolist(), top_k.scores.tolist(), top_k.scored) == (
        [0],
        [19],
        2,
    )


def test_search_continues_when_bound_equals_kth_score():
    impacts = np.array([[5, 5], [10, 0], [0, 10]])
    top_k = ImpactLists(*np.nonzero(impacts), impacts[impacts > 0]).best(
        np.array([0, 1]), 1
    )
    assert top_k.documents.tolist() == [0]


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, None), (2, "")], [(1, "a")]), ([(1, "a")], [])],
)
def test_search_without_terms_returns_no_results(spark, rows, queries):
    result_df = search(documents(spark, rows), items(spark, queries))
    assert result_df.isEmpty() and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]
