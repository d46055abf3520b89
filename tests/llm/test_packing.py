import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from askline.llm.packing import assemble_sequences, best_fit_decreasing, pack_sequences
from askline.llm.tokens import (
    CachingEncoder,
    default_tokenizer_path,
    tokenize_into_pieces,
)
from askline.operators.frames import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, generate_text

FRAGMENTS = [
    *" \n  \t\r.,'7éß中🙂\xa0 　\x85\x1c—",
    "the",
    "'s",
    "'ll",
    "Word",
    "<|endoftext|>",
    "\n\n",
]


def reference_token_ids(path: Path | str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(packed_rows: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    end_offsets = {}
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets.get(row.sequence_id, 0)
        end_offsets[row.sequence_id] = row.offset + row.length
    return list(end_offsets.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    path = Path(default_tokenizer_path()).with_name(name)
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(1_500)]
        for _ in range(2)
    ]
    batches += [[None], ["", ""], ["a"], [" "]]
    encoder = CachingEncoder(path.read_text("utf-8"))
    actual = []
    for texts in batches:
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        actual += (
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        )
    assert actual == reference_token_ids(path, sum(batches, []))


def test_best_fit_chooses_the_fullest_bin_that_fits():
    assert best_fit_decreasing([5, 7, 1, 4], 10) == [[1], [0, 3, 2]]


def test_packs_every_token_exactly_once(spark):
    rng = random.Random(2)
    rows = [
        *((n, generate_text(rng, rng.randint(1, 60))) for n in range(60)),
        (70, generate_text(rng, 9_000)),
        (71, " a" * 63),
    ]
    rows += EDGE_CASE_ROWS
    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(default_tokenizer_path(), [text for _, text in rows])
    ):
        ids = [*ids, 2]
        for piece_idx, end in enumerate(reversed(range(len(ids), 0, -64))):
            piece = ids[max(end - 64, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece_idx,
                    end - len(piece),
                    len(piece),
                    crc32(np.array(piece, "<u4")),
                    piece,
                )
            )
    packed_df = pack_sequences(
        tokenize_into_pieces(
            documents(spark, rows), default_tokenizer_path(), 64, end_id=2
        ),
        64,
    )
    pieces = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sort_rows(row[:6] for row in pieces) == sort_rows(expected)
    assert max(sequence_lengths(pieces)) == 64
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in pieces
    )


def test_merges_underfilled_bins_across_leaves(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, 12) for _ in range(600)]
    df = create_local_df(
        spark, zip(lengths), "length int, item string, fill string, offset string"
    )
    packed_lengths = sorted(
        sequence_lengths(pack_sequences(df, 1_000, leaf_items=10).collect())
    )
    assert sum(packed_lengths) == sum(lengths) and packed_lengths[-1] <= 1_000
    assert packed_lengths[0] + packed_lengths[1] > 1_000


def test_unmergeable_bins_do_not_accumulate_in_one_node(spark):
    packed_rows = pack_sequences(
        create_local_df(spark, [[6]] * 300, "length int"), 10, leaf_items=10
    ).collect()
    assert sequence_lengths(packed_rows) == [6] * 300


def test_small_bins_propagate_to_root_despite_many_unmergeable_bins(spark):
    lengths = [*[900] * 600, *[125] * 8]
    packed_rows = pack_sequences(
        create_local_df(spark, zip(lengths), "length int"), 1_000, leaf_items=10
    ).collect()
    assert sorted(sequence_lengths(packed_rows)) == [*[900] * 600, 1_000]


def test_merges_the_only_two_pieces_that_fit_in_one_bin(spark):
    lengths = [600, *[900] * 600, 350]
    packed_rows = pack_sequences(
        create_local_df(spark, zip(lengths), "length int"), 1_000, leaf_items=10
    ).collect()
    assert sorted(sequence_lengths(packed_rows)) == [*[900] * 600, 950]


def test_rows_with_invalid_length_get_null_offset(spark):
    packed_df = pack_sequences(
        create_local_df(spark, zip([None, 0, 10, 11]), "length int"), 10
    )
    assert sort_rows(packed_df.select("length", "offset")) == sort_rows(
        [(None, None), (0, None), (10, 0), (11, None)]
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(
        tokenize_into_pieces(
            documents(spark, []), default_tokenizer_path(), 64, end_id=2
        ),
        64,
    ).isEmpty()
