import random

import pytest
from xxhash import xxh64_intdigest

from askline.llm.hamming_balls import find_hamming_edges
from askline.llm.simhash import drop_near_duplicates, group_near_duplicates
from askline.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    brute_force_components,
    generate_text,
    min_ids_by_group,
    words_of,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def generate_near_duplicates() -> list[tuple]:
    """Return rows with a chain of small edits, many exact duplicates, unrelated texts of varied length and edge cases."""
    rng = random.Random(1)
    words, texts = generate_text(rng, 300).split(), []
    for _ in range(25):
        words[rng.randrange(300)] = "edited"
        texts.append(" ".join(words))
    texts += [
        *["Hot  TEXT copied", "hot text\ncopied"] * 25,
        *(generate_text(rng, size) for size in [*range(1, 9), 8_000]),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("max_distance", "task_variants"), [(4, 1 << 21), (4, 30_000), (3, 1 << 21), (2, 1)]
)
def test_hamming_edge_components_match_brute_force(spark, max_distance, task_variants):
    rng = random.Random(max_distance)
    fingerprints = {0, -1, 0b1111, to_signed_int64(0b1111 << 60)}
    for centre, count in (
        ((rng.getrandbits(64), 60), (0, 20)) if task_variants > 1 else ((0, 6),)
    ):
        bit_flips = (
            rng.sample(range(64), rng.randint(0, max_distance)) for _ in range(count)
        )
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = set(
        map(frozenset, find_hamming_edges(df, max_distance, task_variants).collect())
    )
    assert edges and all(hamming_distance(*edge) <= max_distance for edge in edges)
    expected = brute_force_components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= max_distance
    )
    assert (
        brute_force_components(fingerprints, lambda left, right: {left, right} in edges)
        == expected
    )


def test_grouping_and_deduplication_match_brute_force(spark):
    rows = generate_near_duplicates()
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = brute_force_components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 4
    )
    assert any(
        hamming_distance(left, right) > 4
        for left, group in groups.items()
        for right in group
    )
    min_ids = min_ids_by_group(
        ids, [groups[fingerprint] for fingerprint in fingerprints]
    )
    df = documents(spark, rows)
    assert sort_rows(group_near_duplicates(df)) == sort_rows(
        zip(ids, fingerprints, min_ids)
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(
        zip(dict(zip(map(groups.get, fingerprints), min_ids)).values())
    )


def test_empty_input_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
