"""Test the corpus queries against their reference SQL, on a sample with null and blank texts and null sources added."""

from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from askline.llm import definitions, queries
from askline.llm.__main__ import main
from tests.comparison import assert_same_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "École\xa0ONE two",
    "École\xa0one TWO",
    "école\xa0one two",
]


@pytest.fixture(scope="module")
def data_dir(tiny_dir, tmp_path_factory) -> str:
    sample = pq.read_table(f"{tiny_dir}/documents.parquet")
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = pa.Table.from_pylist(
        [{"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)],
        sample.schema,
    )
    pq.write_table(
        pa.concat_tables([sample, edge_cases]), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{tiny_dir}/benchmark.parquet"), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_duplicates, definitions.EXACT_DUPLICATES_SQL, id="copies"
        ),
        pytest.param(queries.source_mix, definitions.SOURCE_TARGETS_SQL, id="targets"),
        pytest.param(
            queries.language_model_scores, definitions.UNIGRAM_SCORES_SQL, id="unigrams"
        ),
        pytest.param(
            queries.benchmark_matches, definitions.BM25_RANKING_SQL, id="ranking"
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_duckdb_query(sql, data_dir)
    assert_same_table(
        query(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


def test_cli_writes_output_and_refuses_to_overwrite(spark, data_dir, tmp_path):
    arguments = [
        "exact_duplicates",
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/copies",
    ]
    assert main(arguments) == 0
    with pytest.raises(SystemExit, match="already exists"):
        main(arguments)
    assert_same_table(
        pq.read_table(tmp_path / "copies"),
        run_duckdb_query(definitions.EXACT_DUPLICATES_SQL, data_dir),
    )
