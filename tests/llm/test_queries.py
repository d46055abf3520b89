"""Check the corpus queries against simple reference calculations on a realistically sized sample."""

import random
from base64 import b32encode
from hashlib import sha1, sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from askline.llm import queries
from askline.llm.personal_data import PII_KINDS, find_plain_spans
from tests.llm.corpora import lowered, words_of
from tests.llm.test_simhash import reference_fingerprint


@pytest.fixture(scope="module")
def corpus(small_dir):
    return (
        pq.read_table(f"{small_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


def collect_by_doc_id(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas().set_index("doc_id").sort_index()


def hash_buckets(corpus, num_buckets: int) -> list[int]:
    return [crc32(str(doc_id).encode()) % num_buckets for doc_id in corpus.index]


def test_archived_pages_match_source_pages(spark, tiny_dir):
    pages = (
        pq.read_table(f"{tiny_dir}/pages.parquet")
        .to_pandas()
        .set_index("page_id")
        .sort_index()
    )
    actual = (
        queries.archived_pages(spark, tiny_dir)
        .toArrow()
        .to_pandas()
        .set_index("page_id")
        .sort_index()
    )
    assert actual.payload_digest.tolist() == [
        b32encode(sha1(html.encode()).digest()).decode() for html in pages.html
    ]
    assert (
        actual.record_type == "revisit"
    ).tolist() == pages.html.duplicated().tolist()


def test_identifies_language_of_held_out_documents(spark, small_dir, corpus):
    actual = collect_by_doc_id(queries.predicted_languages, spark, small_dir)
    assert actual.held_out.tolist() == [
        bucket == 2 for bucket in hash_buckets(corpus, 4)
    ]
    assert (actual.lang_pred == corpus.lang)[actual.held_out].mean() > 0.98
    assert (actual.score[corpus.n_chars > 200] > 0.5).mean() > 0.995


def test_backoff_model_outperforms_unigrams_on_held_out_text(spark, small_dir, corpus):
    actual = collect_by_doc_id(queries.language_model_scores, spark, small_dir)
    assert actual.held_out.tolist() == [
        bucket == 1 for bucket in hash_buckets(corpus, 5)
    ]
    assert actual.n_tokens.tolist() == [len(words_of(text)) + 1 for text in corpus.text]
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    assert (
        actual.base_score[actual.held_out].sum()
        < actual.score[actual.held_out].sum()
        < 0
    )


def test_pii_query_returns_exactly_the_plain_spans(spark, small_dir, corpus):
    actual = collect_by_doc_id(queries.personal_data_spans, spark, small_dir)
    expected = [
        ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in find_plain_spans(text)
        )
        for text in corpus.text
    ]
    assert actual.spans.tolist() == expected
    assert actual.base_sha256.tolist() == [
        sha256(spans.encode()).hexdigest() for spans in expected
    ]
    assert all(
        actual[f"n_{kind}"].sum() == "".join(expected).count(kind) > 0
        for kind in PII_KINDS
    )


def test_exact_duplicates_are_also_near_duplicates(spark, small_dir, corpus):
    exact = collect_by_doc_id(queries.exact_duplicates, spark, small_dir)
    near = collect_by_doc_id(queries.near_duplicate_groups, spark, small_dir)
    assert (
        exact.kept.sum()
        == corpus.text.map(lowered).nunique()
        > near.component_id.nunique()
    )
    assert near.component_id[exact.keep_id].tolist() == near.component_id.tolist()
    for doc_id in random.Random(1).sample(list(corpus.index), 20):
        assert (
            near.fingerprint[doc_id]
            == f"{reference_fingerprint(corpus.text[doc_id]) % 2**64:016x}"
        )


def test_packed_sequences_are_nearly_full(spark, small_dir, corpus):
    chunks = collect_by_doc_id(queries.packed_sequences, spark, small_dir)
    assert chunks.index.unique().equals(corpus.index)
    assert (
        chunks.length.sum()
        > 0.99 * queries.SEQUENCE_TOKENS * chunks.sequence_id.nunique()
    )
