import random
from functools import cache
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from askline.llm import crowds, line_dedup, queries, relative_join, segment_cells
from askline.llm.edit_distance import banded_distance, banded_distances, parity_sketch
from askline.llm.line_dedup import LineRule, dedup_lines, drop_repeated_lines
from askline.llm.relative_join import RelativeIndex
from askline.llm.scratch import store
from askline.operators.frames import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, generate_text


@cache
def plain_distance(left: str, right: str, limit: int) -> int:
    """Return the edit distance, capped at limit + 1, by recursively trying each edit at the first mismatch."""
    mismatch = next(
        (pos for pos, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if mismatch is None or limit == 0:
        return min(abs(len(left) - len(right)), limit + 1) if mismatch is None else 1
    offsets = ((1, 0), (0, 1), (1, 1))
    return 1 + min(
        plain_distance(left[mismatch + a :], right[mismatch + b :], limit - 1)
        for a, b in offsets
    )


def reference_edit_distance(left: str, right: str) -> int:
    """Return the edit distance by computing the full dynamic programming matrix."""
    indices = np.arange(len(right) + 1)
    distances = indices
    code_points = np.array([ord(char) for char in right], int)
    for pos, char in enumerate(left, start=1):
        without_insertions = np.minimum(
            distances[1:] + 1, distances[:-1] + (code_points != ord(char))
        )
        distances = (
            np.minimum.accumulate(np.append(pos, without_insertions) - indices)
            + indices
        )
    return int(distances[-1])


def edit_distance_within_threshold(left: str, right: str, rule: LineRule) -> int | None:
    if (distance := plain_distance(left, right, rule.max_edits)) <= rule.max_edits:
        return distance
    threshold = max(len(left), len(right)) * rule.edit_percent // 100
    if threshold > rule.max_edits and abs(len(left) - len(right)) <= threshold:
        return (
            distance
            if (distance := reference_edit_distance(left, right)) <= threshold
            else None
        )
    return None


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_line_dedup(rows: list[tuple], rule: LineRule) -> list[tuple]:
    seen, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines = []
        near_duplicates = []
        n_lines = 0
        n_exact = 0
        for line_no, line in enumerate((text or "").split("\n")):
            stripped = line.strip(" \t\r")
            n_lines += bool(stripped)
            candidates = (
                other
                for other in seen
                if min(len(other), len(stripped)) >= rule.min_fuzzy_chars
            )
            matches = (
                other
                for other in candidates
                if edit_distance_within_threshold(other, stripped, rule) is not None
            )
            if stripped and stripped in seen:
                n_exact += 1
            elif match := next(matches, None):
                near_duplicates.append(
                    (
                        line_no,
                        *seen[match],
                        edit_distance_within_threshold(match, stripped, rule),
                    )
                )
            else:
                retained_lines.append(line)
            seen.setdefault(stripped, (doc_id, line_no))
        results[doc_id, text] = (
            doc_id,
            n_lines,
            n_exact,
            len(near_duplicates),
            near_duplicates,
            text and "\n".join(retained_lines),
        )
    return [results[row] for row in rows]


def found(spark, rows: list[tuple], rule: LineRule) -> list[tuple]:
    results = dedup_lines(documents(spark, rows), rule).collect()
    return sort_rows(
        (*row[:4], list(map(tuple, row.near_copies)), row.text) for row in results
    )


@pytest.mark.parametrize("limit", range(5))
def test_banded_distance_matches_recursive_reference(limit):
    rng = random.Random(limit)
    for _ in range(1_500):
        left = "".join(rng.choices("ab", k=rng.randint(0, 14)))
        right = add_typos(rng, left, rng.randint(0, 6))
        distance = plain_distance(left, right, limit)
        assert banded_distance(left, right, limit) == distance
        assert (
            distance > limit
            or int(parity_sketch(left) ^ parity_sketch(right)).bit_count()
            <= 2 * distance
        )


@pytest.mark.parametrize("rule", [LineRule(), LineRule(max_edits=3, min_fuzzy_chars=1)])
def test_line_dedup_matches_brute_force(spark, rule):
    rng = random.Random(5)
    base_lines = [
        *(generate_text(rng, rng.randint(1, 9)) for _ in range(20)),
        "-" * 20,
        "",
        "  Subscribe to our letter\r",
    ]
    lines = [
        add_typos(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(300)
    ]
    long_text = generate_text(rng, 20_000)
    rows = [
        *((n, "\n".join(lines[n::50])) for n in range(50)),
        (9_500, long_text),
        (9_501, f"x{long_text}y"),
        *EDGE_CASE_ROWS,
    ]
    expected = brute_force_line_dedup(rows, rule)
    assert sum(row[3] for row in expected) > 50
    assert found(spark, rows, rule) == sort_rows(expected)


@pytest.mark.parametrize("limit", [0, 3, 4, 7, 11, 31, 40, 63, 64, 150])
def test_batched_distances_match_full_matrix_reference(limit):
    rng = random.Random(limit)
    lefts = [
        "".join(rng.choices("ab\0", k=rng.randint(0, 90 + 3 * limit)))
        for _ in range(300)
    ]
    rights = [add_typos(rng, left, rng.randint(0, 2 * limit + 2)) for left in lefts]
    expected = [
        min(reference_edit_distance(*pair), limit + 1) for pair in zip(lefts, rights)
    ]
    assert banded_distances(lefts, rights, limit).tolist() == expected


def test_long_line_with_one_word_replaced_is_near_duplicate(spark):
    line = generate_text(random.Random(7), 60).replace("\n", " ")
    rows = [(1, f"{line} north {line}"), (2, f"{line} seaside {line}")]
    assert (2, 1, 0, 1, [(0, 1, 0, 7)], "") in found(spark, rows, LineRule())


@pytest.mark.parametrize("is_cramped", [False, True])
def test_long_line_dedup_matches_brute_force(spark, monkeypatch, is_cramped):
    if is_cramped:
        monkeypatch.setattr(
            line_dedup,
            "RelativeIndex",
            lambda percent, _: RelativeIndex(percent, 8, tile_chars=100),
        )
        for name, value in {
            "SMALL_BUCKET": 4,
            "_ENTRIES_AT_ONCE": 8,
            "_CHUNK_BYTES": 200,
        }.items():
            monkeypatch.setattr(segment_cells, name, value)
    # Synthetic lines, with typos that put them on both sides of their edit distance thresholds.
    rng = random.Random(8)
    base_lines = [
        "".join(rng.choices("abcdeé ", k=size))
        for size in (56, 58, 60, 71, 90, 113, 180, 300)
    ] + ["la " * 30]
    lines = [
        add_typos(rng, line, rng.randint(0, len(line) // 12))
        for line in base_lines
        for _ in range(16)
    ]
    lines += [base_lines[6] + "x" * extra for extra in (10, 0, 9)] + [
        f"{'=' * 60} {n * 7919:06}" for n in range(80)
    ]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    expected = brute_force_line_dedup(rows, LineRule())
    assert sum(duplicate[3] > 2 for row in expected for duplicate in row[4]) > 50
    assert found(spark, rows, LineRule()) == sort_rows(expected)


@pytest.mark.parametrize("cell_segments", [1_000_000, 20])
def test_detects_evenly_spaced_edits_at_any_cell_size(spark, cell_segments):
    # Synthetic lines; each variant inserts one character per 19, putting it exactly at the edit distance threshold.
    rng, rows, expected = random.Random(9), [], []
    for size in range(57, 400):
        line = "".join(rng.choices("abcdefgh", k=size))
        variant = "".join(
            char + "#" * (n % 19 == 9 and n < size // 19 * 19)
            for n, char in enumerate(line)
        )
        rows += [
            (n, n, len(text), text)
            for n, text in enumerate(rng.sample([line, variant], 2), start=2 * size)
        ]
        expected.append((2 * size + 1, 2 * size, size // 19))
    strings_df = create_local_df(
        spark, rows, "id bigint, rank bigint, size int, string string"
    )
    assert sort_rows(
        RelativeIndex(5, cell_segments=cell_segments).earlier_matches(strings_df)
    ) == sort_rows(expected)


def lines_with_shared_prefix(count: int) -> list[str]:
    """Generate lines with a common 48-character prefix. Only the last two are near-duplicates."""
    rng = random.Random(10)
    prefix, *suffixes = (
        "".join(rng.choices(ascii_lowercase, k=size))
        for size in [48, *[70] * (count - 1)]
    )
    return [prefix + suffix for suffix in (*suffixes, add_typos(rng, suffixes[-1], 5))]


def test_lines_with_shared_prefix_are_reindexed_instead_of_paired(spark):
    rows = (
        (n, len(line), line) for n, line in enumerate(lines_with_shared_prefix(1_600))
    )
    strings_df = create_local_df(spark, rows, "id bigint, size int, string string")
    pairs_df, members_df = RelativeIndex(5, bucket_rows=300)._candidates(
        strings_df, store
    )
    assert [sorted(pair) for pair in pairs_df.collect()] == [
        [1_598, 1_599]
    ] and members_df.count() < 100


@pytest.mark.parametrize("count", [400, 1_600])
def test_bucket_sharing_only_a_prefix_avoids_pairwise_verification(count):
    bucket_fields = {
        "crowd": 0,
        "meeting": 0,
        "crowds": [0],
        "is_seeker": True,
        "is_rival": True,
    }
    table = pa.Table.from_pylist(
        [
            {"id": n, "string": line, **bucket_fields}
            for n, line in enumerate(lines_with_shared_prefix(count))
        ]
    )
    with patch.object(crowds, "banded_distances", wraps=banded_distances) as spy:
        (match,) = crowds.find_first_matches(table, 5).to_pylist()
    assert (match["id"], match["match_id"]) == (count - 1, count - 2)
    assert sum(len(call.args[0]) for call in spy.call_args_list) < count / 10


def family(count: int, size: int, num_edits: int) -> list[str]:
    """Generate variants of one synthetic line, each with independent random typos."""
    rng = random.Random(12)
    line = "".join(rng.choices(ascii_lowercase, k=size))
    return [add_typos(rng, line, num_edits) for _ in range(count)]


def ranked_strings(spark, lines: list[str]):
    rows = ((n, n, len(line), line) for n, line in enumerate(lines))
    return create_local_df(
        spark, rows, "id bigint, rank bigint, size int, string string"
    )


def brute_force_earliest_matches(lines: list[str]) -> list[tuple]:
    expected = []
    for n, line in enumerate(lines[1:], start=1):
        limits = np.array([max(len(line), len(other)) // 20 for other in lines[:n]])
        distances = banded_distances([line] * n, lines[:n], limits)
        expected += [
            (n, int(match_id), int(distances[match_id]))
            for match_id in np.flatnonzero(distances <= limits)[:1]
        ]
    return expected


def test_near_duplicates_are_assigned_to_few_buckets(spark):
    _, members_df = RelativeIndex(5)._candidates(
        ranked_strings(spark, family(600, 200, 8)), store
    )
    assert (
        members_df.select("id").distinct().count() == 600
        and members_df.count() <= 2 * 600
    )


def test_index_shuffled_in_batches_matches_brute_force(spark):
    lines = [line for size in (70, 400) for line in family(12, size, size // 30)]
    strings_df = ranked_strings(spark, lines)
    assert len(list(segment_cells.meetings(strings_df, 5, 1, 50, wave_bytes=1))) > 2
    index = RelativeIndex(5, cell_segments=50, wave_bytes=1)
    assert sort_rows(index.earlier_matches(strings_df)) == sort_rows(
        brute_force_earliest_matches(lines)
    )


@pytest.mark.parametrize(("wave_bytes", "rounds"), [(1, 4), (1 << 20, 2)])
def test_large_bucket_is_searched_in_rounds_of_bounded_size(spark, wave_bytes, rounds):
    lines = family(128, 200, 9)
    strings_df = ranked_strings(spark, lines).selectExpr("*", "array(0L) AS crowds")
    match_dfs = list(
        crowds.find_earliest_matches(strings_df, 5, 100, wave_bytes, store)
    )
    expected = brute_force_earliest_matches(lines)
    assert len(match_dfs) == rounds and max(match_id for _, match_id, _ in expected) > 8
    latest_first = sorted(
        (row for df in match_dfs for row in df.collect()), reverse=True
    )
    assert sort_rows({row.id: row for row in latest_first}.values()) == sort_rows(
        expected
    )


def test_larger_bucket_increases_block_size_not_block_count(spark):
    lines = family(400, 200, 9)
    strings_df = ranked_strings(spark, lines).selectExpr("*", "array(0L) AS crowds")
    match_dfs = list(crowds.find_earliest_matches(strings_df, 5, 100, 1, store))
    expected = brute_force_earliest_matches(lines)
    assert len(match_dfs) == 4 and max(match_id for _, match_id, _ in expected) > 32
    assert sort_rows(row for df in match_dfs for row in df.collect()) == sort_rows(
        expected
    )


def test_near_duplicates_are_verified_without_shuffling_text_per_pair(spark):
    lines = family(40, 300, 8)
    strings_df = ranked_strings(spark, lines)
    id_pairs = [(n, other) for n in range(40) for other in range(n)]
    longer_first = (sorted(pair, key=lambda n: -len(lines[n])) for pair in id_pairs)
    pairs_df = create_local_df(spark, longer_first, "id bigint, other bigint")
    assert relative_join._batch_candidate_pairs(
        pairs_df, strings_df, 5
    ).count() <= 4 * len(lines)
    limits = np.array([max(len(lines[n]) for n in pair) // 20 for pair in id_pairs])
    distances = banded_distances(
        *([lines[n] for n in side] for side in zip(*id_pairs)), limits
    )
    expected = [
        (*pair, int(distance))
        for pair, distance, limit in zip(id_pairs, distances, limits)
        if distance <= limit
    ]
    assert 0 < len(expected) < len(id_pairs) and sort_rows(
        RelativeIndex(5)._verified(pairs_df, strings_df)
    ) == sort_rows(expected)


def test_query_deduplicates_lines_from_parquet(spark, tmp_path):
    line = generate_text(random.Random(11), 40_000)
    rows = [(1, f"{line}\nShort"), (2, f"Short\n{line[:99_000]}#{line[99_000:]}\nOwn")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    deduped_df = queries.deduplicated_lines(spark, str(tmp_path)).select(
        "doc_id", "n_exact", "n_near", "text"
    )
    assert sort_rows(deduped_df) == [(1, 0, 0, rows[0][1]), (2, 1, 1, "Own")]


def test_splitting_buckets_of_templated_lines_preserves_matches(spark):
    rng = random.Random(6)
    rule = LineRule(bucket_rows=25)
    lines = (
        f"Posted in the open forum by user {rng.randrange(10**5)} on a rainy day"
        for _ in range(150)
    )
    rows = [(n, add_typos(rng, line, n % 10 == 0)) for n, line in enumerate(lines)]
    assert found(spark, rows, rule) == sort_rows(brute_force_line_dedup(rows, rule))


def test_drops_documents_with_only_duplicate_lines(spark):
    df = documents(
        spark,
        [(1, "One\n\nTwo"), (2, "Two\n\n One"), (3, "Two\nThree"), (4, None), (5, "")],
    )
    deduped_df = drop_repeated_lines(df)
    assert deduped_df.columns == df.columns
    assert sort_rows(deduped_df.select("doc_id", "text")) == [
        (1, "One\n\nTwo"),
        (3, "Three"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
