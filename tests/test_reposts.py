import random
from contextlib import contextmanager
from functools import cache
from itertools import combinations
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import pytest

from askline.operators.lookup import Lookup
from askline.queries.reposts import approx_repost_pairs
from askline.reposts import similarity as pair_search
from askline.reposts.blocks import candidate_rows, candidate_texts
from askline.reposts.exact import canonical_adverts, mark_reposts
from askline.reposts.families import cluster_members, rule_impact
from askline.reposts.rules import STRONG
from askline.reposts.similarity import DIRECT_BLOCK_TEXTS, TextMatches
from askline.reposts.spanning import spanning_matches
from askline.reposts.subsequences import BitPackedStrings
from askline.sources.workspace import stage
from tests.builders import NAN, collect_column, rows, scrape

ALPHABET = "abcdefghéشقة𐐨"


@cache
def similarity(first: str, second: str) -> float:
    offsets = np.arange(len(second) + 1)
    distances = offsets
    code_points = np.array([ord(char) for char in second], int)
    for position, char in enumerate(first, start=1):
        without_insertions = np.minimum(
            distances[1:] + 1, distances[:-1] + (code_points != ord(char))
        )
        distances = (
            np.minimum.accumulate(np.append(position, without_insertions) - offsets)
            + offsets
        )
    return 100 * (1 - int(distances[-1]) / max(len(first), len(second), 1))


def brute_force_matching_pairs(adverts: list[dict]) -> list[tuple]:
    pairs = []
    for (left, a), (right, b) in combinations(enumerate(adverts), 2):
        scores = [similarity(a[field], b[field]) for field in ("title", "description")]
        low, high = sorted(scores)
        same_reference = a["reference"] == b["reference"] and a["reference"].startswith(
            "REF-"
        )
        if low == 100:
            pairs.append((left, right, *scores, "exact"))
        elif low >= 95 or (high == 100 and low >= 90) or (same_reference and low >= 80):
            pairs.append((left, right, *scores, "strong"))
        elif (
            low >= 90 or (high == 100 and low >= 80) or (same_reference and high >= 70)
        ):
            pairs.append((left, right, *scores, "balanced"))
    return pairs


def reference_clusters(pairs: list[tuple]) -> list[tuple]:
    """Compute connected components from all pairs, returning (rule, advert, lowest advert in its component)."""
    members = []
    for rule, accepted_rules in (
        ("strong", {"exact", "strong"}),
        ("balanced", {"exact", "strong", "balanced"}),
    ):
        clusters = {}
        for left, right, *_ in (pair for pair in pairs if pair[-1] in accepted_rules):
            if right not in clusters.setdefault(left, {left}):
                merged = clusters[left] | clusters.get(right, {right})
                clusters |= dict.fromkeys(merged, merged)
        members += [
            (rule, advert, min(cluster)) for advert, cluster in clusters.items()
        ]
    return sorted(members)


@contextmanager
def comparisons():
    """Yield a function that counts the pairs scored by edit distance inside the context."""
    with patch.object(pair_search, "_score", wraps=pair_search._score) as score_spy:
        yield lambda: sum(call.args[0].count() for call in score_spy.call_args_list)


def random_words(rng: random.Random, count: int) -> str:
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))) for _ in range(count)
    )


@pytest.fixture(scope="module")
def crowded_block():
    """One block of made-up gibberish, deliberately corrupted to land on both sides of every threshold."""
    rng = random.Random(11)

    def apply_random_edits(text: str, num_edits: int) -> str:
        for _ in range(num_edits):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", rng.choice(ALPHABET)])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    adverts = []
    for lengths in [(30, 100), (20, 60), (40, 40), (10, 0), (0, 30), (2, 120)]:
        title, description = (
            "".join(rng.choices(ALPHABET, k=length)) for length in lengths
        )
        for _ in range(25):
            adverts.append(
                {
                    "title": apply_random_edits(title, rng.choice([0, 0, 1, 2, 6])),
                    "description": apply_random_edits(
                        description, rng.choice([0, 0, 2, 5, 12, 30])
                    ),
                    "reference": rng.choice(
                        ["REF-1", "REF-2", "sale", "A1", "no digits"]
                    ),
                }
            )
    return adverts, brute_force_matching_pairs(adverts)


def test_blocking_treats_all_missing_values_as_equal(spark, either_size):
    adverts = [
        {"agent_id": "7.0", "furnished": "", "price_egp": NAN, "area_value": 0.0},
        {
            "agent_id": "7",
            "furnished": None,
            "price_egp": None,
            "area_value": -0.0,
            "listing_type": None,
        },
        {"furnished": "YES"},
        {"payment_method": "YES"},
        {"furnished": "YES "},
        {"furnished": "YES", "listing_type": "project_recommendation"},
    ]
    assert rows(candidate_rows(scrape(spark, adverts))) == [
        (0, "L0", 0, 2),
        (1, "L1", 0, 2),
    ]


def test_canonical_advert_is_selected_by_priority(spark, either_size):
    duplicate_pairs = [
        (
            {"listed_date": "never", "rera": "x"},
            {"listed_date": "2020-01-01T00:00:00Z"},
        ),
        ({"images_count": 30, "rera": ""}, {"images_count": 1, "rera": "x"}),
        ({"images_count": 1, "scraped_at": "2026-01-01T00:00:00"}, {"images_count": 2}),
        ({"scraped_at": "2025-09-01T02:00:00+03:00"}, {"title": "  FLAT, for sale!"}),
    ]
    adverts = [
        {**advert, "agent_id": str(n)}
        for n, pair in enumerate(duplicate_pairs)
        for advert in pair
    ]
    adverts += [
        {},
        {},
        {"description": "Another street."},
        {"listing_type": "project_recommendation"},
    ]
    marked_df = mark_reposts(scrape(spark, adverts))
    assert collect_column(marked_df, "canonical_source_order") == [
        1,
        1,
        3,
        3,
        5,
        5,
        7,
        7,
        8,
        8,
        10,
        None,
    ]
    assert collect_column(marked_df, "outcome")[6:] == [
        "repost",
        "kept",
        "kept",
        "repost",
        "kept",
        "placeholder",
    ]
    assert set(
        collect_column(mark_reposts(canonical_adverts(marked_df)), "outcome")
    ) == {"kept"}


@pytest.mark.parametrize("direct_block_texts", [1_000, 4])
def test_pairs_match_brute_force(spark, crowded_block, either_size, direct_block_texts):
    adverts, expected = crowded_block
    matches = TextMatches.find(
        candidate_texts(scrape(spark, adverts)), direct_block_texts=direct_block_texts
    )
    assert {pair[-1] for pair in expected} == {"exact", "strong", "balanced"}
    assert rows(matches.advert_pairs()) == expected


@pytest.mark.parametrize("direct_block_texts", [1_000, 4])
def test_strong_search_finds_all_and_only_strong_pairs(
    spark, crowded_block, direct_block_texts
):
    adverts, expected = crowded_block
    matches = TextMatches.find(
        candidate_texts(scrape(spark, adverts)), STRONG, direct_block_texts
    )
    assert rows(matches.advert_pairs()) == [
        pair for pair in expected if pair[-1] != "balanced"
    ]


def test_short_numbered_titles_match_brute_force_across_block_sizes(spark):
    titles = [
        f"apt b{tower} f{floor} u{unit}"
        for tower in range(1, 21)
        for floor in range(5)
        for unit in range(5)
    ]
    largest_block = [
        {"title": title, "description": "", "reference": "sale"} for title in titles
    ]
    pairs, adverts, expected = brute_force_matching_pairs(largest_block), [], []
    for size in (99, 100, 101, DIRECT_BLOCK_TEXTS, DIRECT_BLOCK_TEXTS + 1, 500):
        expected += [
            (left + len(adverts), right + len(adverts), *rest)
            for left, right, *rest in pairs
            if right < size
        ]
        adverts += [
            {**advert, "description": None, "agent_id": str(size)}
            for advert in largest_block[:size]
        ]
    texts_df = candidate_texts(scrape(spark, adverts))
    assert rows(TextMatches.find(texts_df).advert_pairs()) == expected
    assert rows(TextMatches.find(texts_df, STRONG, 0).advert_pairs()) == [
        p for p in expected if p[-1] == "strong"
    ]


@pytest.mark.parametrize(
    ("same", "varied"), [("title", "description"), ("description", "title")]
)
def test_candidates_sharing_one_field_are_pruned_by_the_other(spark, same, varied):
    rng, adverts, expected = random.Random(5), [], []
    for order in range(5_000):
        text = f"call us today {random_words(rng, 14)}"
        if order % 25 == 1:
            # Change every fifth character to reach the maximum edit distance the balanced rule allows.
            text = "".join(
                "0" if n % 5 == 4 else char
                for n, char in enumerate(adverts[-1][varied])
            )
            expected.append((order - 1, order, "balanced"))
        adverts.append({same: "flat for sale", varied: text})
    with comparisons() as count_comparisons:
        pairs_df = TextMatches.find(
            candidate_texts(scrape(spark, adverts))
        ).advert_pairs()
    assert rows(pairs_df, "left_order", "right_order", "match_rule") == expected
    assert count_comparisons() < 2 * len(expected)


def test_bit_packed_lcs_matches_dynamic_programming():
    def compute_lcs_length(first: str, second: str) -> int:
        lengths = [0] * (len(second) + 1)
        for char in first:
            prev_lengths, lengths = lengths, [0]
            for i, other_char in enumerate(second):
                lengths.append(
                    prev_lengths[i] + 1
                    if char == other_char
                    else max(prev_lengths[i + 1], lengths[-1])
                )
        return lengths[-1]

    rng = random.Random(7)
    strings = [
        "",
        " ",
        "a" * 70,
        "",
        *("".join(rng.choices("aab 𐐨\0", k=rng.randint(1, 70))) for _ in range(30)),
    ]
    packed = BitPackedStrings(strings)
    for string in [*strings, "xyz"]:
        assert packed.common_lengths(string).tolist() == [
            compute_lcs_length(string, other) for other in strings
        ]


def test_small_vocabulary_texts_are_prefiltered_before_scoring(spark):
    rng, adverts, expected = random.Random(8), [], []
    vocabulary = [random_words(rng, 1) for _ in range(12)]
    for order in range(1_200):
        text = " ".join(rng.choices(vocabulary, k=30))
        if order % 25 == 1:
            # Change every fifth character to reach the maximum edit distance the balanced rule allows.
            text = "".join(
                "0" if n % 5 == 4 else char
                for n, char in enumerate(adverts[-1]["description"])
            )
            expected.append((order - 1, order, "balanced"))
        adverts.append({"description": text})
    with comparisons() as count_comparisons:
        pairs_df = TextMatches.find(
            candidate_texts(scrape(spark, adverts))
        ).advert_pairs()
    assert rows(pairs_df, "left_order", "right_order", "match_rule") == expected
    assert count_comparisons() < len(adverts)


def test_spanning_clusters_match_all_pairs_clusters(spark, crowded_block, either_size):
    adverts, pairs = crowded_block
    members_df = cluster_members(
        spanning_matches(candidate_texts(scrape(spark, adverts)), direct_block_texts=4)
    )
    assert rows(
        members_df, "match_rule", "source_order", "component_id"
    ) == reference_clusters(pairs)


@pytest.mark.parametrize("towers", [1, 4])
def test_near_duplicates_need_about_one_comparison_each(spark, towers):
    rng = random.Random(6)
    templates = [random_words(rng, 20) for _ in range(towers)]
    adverts_df = scrape(
        spark,
        [{"description": f"unit {n} {templates[n % towers]}"} for n in range(5_000)],
    )
    with comparisons() as count_comparisons:
        matches = spanning_matches(candidate_texts(adverts_df))
    assert count_comparisons() < 5_500 and matches.links.count() < 5_500
    extra_rows = dict(
        rows(rule_impact(adverts_df, matches), "match_rule", "extra_rows")
    )
    assert extra_rows == {
        "exact": 0,
        "strong": 5_000 - towers,
        "balanced": 5_000 - towers,
        "broad": 4_999,
    }


def test_single_template_block_avoids_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(3)
    adverts = []
    expected = set()
    for order in range(5_000):
        unit, view, finish = (
            "".join(rng.choices(ascii_lowercase, k=12)) for _ in range(3)
        )
        description = f"Unit {unit} in our new tower has a view of {view}, comes with {finish} and is ready for you."
        if order % 25 == 1:
            description = adverts[-1]["description"].replace(
                "tower", "towers" if order % 50 == 1 else "Tower"
            )
            expected.add((order - 1, order, "strong" if order % 50 == 1 else "exact"))
        adverts.append({"description": description})
    # These are so close to the unfilled template that they match on the template text alone.
    adverts[-3:] = (
        {
            "description": description.replace(unit, n)
            .replace(view, "")
            .replace(finish, "")
        }
        for n in "123"
    )
    expected |= {(*pair, "strong") for pair in combinations(range(4_997, 5_000), 2)}
    comparison_counts = {}
    for size in (1_250, 5_000):
        scrape(spark, adverts[:size]).write.parquet(
            f"{tmp_path}/{size}/raw_listings.parquet"
        )
        with comparisons() as count_comparisons:
            actual = set(rows(approx_repost_pairs(spark, f"{tmp_path}/{size}")))
        comparison_counts[size] = count_comparisons()
    assert actual == expected
    assert comparison_counts[5_000] < min(8 * comparison_counts[1_250], 5_000)


def test_approx_search_finds_all_strong_pairs_in_numbered_templates(spark, tmp_path):
    # Synthetic adverts with the unit number in both fields, only in the title, or only in the description.
    units = [f"{floor}{door:02}" for floor in range(10, 19) for door in range(1, 13)]
    unit_pairs = [
        *zip(units, units),
        *((unit, "") for unit in units[::11]),
        *(("", unit) for unit in units[::11]),
    ]
    adverts = [
        {
            "title": f"unit {title_unit or 'one'} flat for sale in velmora gardens",
            "description": f"unit {description_unit or 'one'} has a view of the lake and is ready",
            "reference": "sale",
        }
        for title_unit, description_unit in unit_pairs
    ]
    expected = [
        (*pair[:2], pair[-1])
        for pair in brute_force_matching_pairs(adverts)
        if pair[-1] != "balanced"
    ]
    scrape(spark, adverts).write.parquet(f"{tmp_path}/raw_listings.parquet")
    actual = rows(approx_repost_pairs(spark, str(tmp_path)))
    assert len(actual) == len(expected) > 3_000
    assert actual == expected


def test_singleton_adverts_are_not_shuffled_when_broadcast_is_unavailable(
    spark, tight_limits
):
    adverts_df = scrape(spark, [{"agent_id": str(n % 900)} for n in range(1_000)])
    with patch.object(
        Lookup, "join", autospec=True, side_effect=Lookup.join
    ) as join_spy:
        assert mark_reposts(adverts_df).filter("outcome = 'repost'").count() == 100
    shuffled_dfs = [
        call.args[1] for call in join_spy.call_args_list if not call.args[0].small
    ]
    candidate_count, repost_count = (
        df.count() for df in shuffled_dfs if "description" in df.columns
    )
    assert 200 <= candidate_count < 230 and 100 <= repost_count < 130


def test_large_duplicate_group_emits_each_pair_once(spark):
    adverts = [{"description": "a" * 30}] * 300 + [{"description": "a" * 29}] * 3
    pairs_df = TextMatches.find(candidate_texts(scrape(spark, adverts))).advert_pairs()
    assert rows(
        pairs_df,
        "count(*)",
        "count(DISTINCT left_order, right_order)",
        "count_if(match_rule = 'strong')",
    ) == [(303 * 302 // 2, 303 * 302 // 2, 900)]


def test_clusters_include_transitive_matches(spark, either_size):
    chained_adverts = [
        {"description": "b" * edits + "a" * (100 - edits)}
        for edits in (0, 0, 8, 16, 32, 90)
    ]
    chained_adverts[2]["images_count"] = 3
    adverts_df = scrape(spark, chained_adverts)
    matches = TextMatches.find(candidate_texts(adverts_df))
    actual = rows(
        cluster_members(matches),
        "match_rule",
        "source_order",
        "component_size",
        "canonical_source_order",
    )
    assert actual == [
        *(("balanced", n, 5, 2) for n in range(5)),
        *(("strong", n, 4, 2) for n in range(4)),
    ]
    extra_rows = dict(
        rows(rule_impact(adverts_df, matches), "match_rule", "extra_rows")
    )
    assert extra_rows == {"exact": 1, "strong": 3, "balanced": 4, "broad": 5}


def test_rules_without_components_report_zeros(spark):
    adverts_df = scrape(spark, [{}])
    impact_df = rule_impact(adverts_df, TextMatches.find(candidate_texts(adverts_df)))
    assert rows(impact_df.drop("match_rule")) == [(0, 0, 0, 0)] * 4


def test_exact_reposts_are_marked_without_staging_text_columns(spark):
    advert = {"title": "Flat by the park", "description": "Bright and quiet"}
    with patch("askline.reposts.blocks.stage", wraps=stage) as stage_spy:
        marked_df = mark_reposts(scrape(spark, [advert, advert]))
    assert sorted(row.outcome for row in marked_df.collect()) == ["kept", "repost"]
    assert not {"title_text", "description_text"} & set(
        stage_spy.call_args.args[0].columns
    )
