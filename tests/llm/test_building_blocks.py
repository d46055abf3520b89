import os
import random
from threading import Barrier, Event
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrameWriter

from askline.llm.batches import chunks, to_bytes_and_offsets, split_words
from askline.llm.components import label_components
from askline.llm.heavy_hitters import aggregate_heavy_hitters
from askline.llm.scratch import RollingCheckpoint, store, stored
from askline.operators.frames import create_local_df
from askline.session import run_concurrently
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, lowered, words_of

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_on_disk(df) -> bool:
    return all(os.path.exists(urlparse(uri).path) for uri in df.inputFiles())


def test_chunks_cover_every_text_once():
    texts = pa.array([None, "", "x" * 500, "ab", "c" * 40, None, "d" * 70])
    batches = [texts[row_slice].to_pylist() for row_slice in chunks(texts, 64)]
    assert sum(batches, []) == texts.to_pylist() and all(batches) and len(batches) > 2


def test_word_splitting_and_byte_conversion_handle_sliced_arrays():
    texts = [text and lowered(text) for _, text in EDGE_CASE_ROWS]
    words, counts = split_words(pa.array(texts)[1:])
    assert counts.tolist() == [len(words_of(text)) for text in texts[1:]]
    assert words.to_pylist() == [word for text in texts[1:] for word in words_of(text)]
    assert (
        to_bytes_and_offsets(pa.array(texts)[1:])[0].tobytes()
        == "".join(filter(None, texts[1:])).encode()
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    key_expr = "IF(id < 10000, -1, IF(id % 100 = 0, -2, id)) AS k"
    skewed_df = spark.range(0, 30_000, numPartitions=7).selectExpr("id", key_expr)
    assert sort_rows(
        aggregate_heavy_hitters(skewed_df, "k", size="count(*)", last="max(id)")
    ) == [(-1, 10_000, 9_999), (-2, 200, 29_900)]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, leaf) for leaf in range(1_001, 1_400)),
        (7_000, 7_000),
    ]
    labels = dict(
        label_components(
            create_local_df(spark, edges, "left_node bigint, right_node bigint")
        ).collect()
    )
    assert labels.keys() == {*chain, *range(1_000, 1_400)}
    assert {(node < 100, label) for node, label in labels.items()} == {
        (True, labels[0]),
        (False, labels[1_000]),
    }
    assert labels[0] < 100 <= labels[1_000]


def test_stored_deletes_files_on_context_exit(spark):
    with stored(spark.range(3)) as df:
        paths = [urlparse(uri).path for uri in df.inputFiles()]
        assert paths and all(map(os.path.exists, paths))
    assert not any(map(os.path.exists, paths))


def test_nodes_with_only_self_loops_are_not_labelled(spark):
    labels = label_components(
        create_local_df(spark, [(1, 1)], "left_node bigint, right_node bigint")
    )
    assert (
        labels.dtypes == [("node", "bigint"), ("component", "bigint")]
        and labels.isEmpty()
    )


def test_rolling_checkpoint_deletes_previous_table_after_next_write(spark):
    with RollingCheckpoint() as checkpoint:
        first = checkpoint.store(spark.range(3))
        second = checkpoint.store(first.selectExpr("id + 1 AS id"))
        assert not is_on_disk(first) and sort_rows(second) == [(1,), (2,), (3,)]
    assert not is_on_disk(second)


def test_shuffle_cleanup_stays_enabled_until_concurrent_writes_finish(spark):
    both_started = Barrier(2)
    first_finished = Event()
    observed_settings = []
    original_write = DataFrameWriter.parquet

    def overlapping_write(writer, path):
        if both_started.wait(60):
            assert first_finished.wait(60)
        observed_settings.append(spark.conf.get(SHUFFLE_CLEANUP_KEY))
        original_write(writer, path)

    def store_table():
        store(spark.range(3))
        first_finished.set()

    with patch.object(DataFrameWriter, "parquet", overlapping_write):
        run_concurrently(spark, store_table, store_table)
    assert (
        observed_settings == ["true", "true"]
        and spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    )
