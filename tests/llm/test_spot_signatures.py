import random

import pytest
import regex
from xxhash import xxh64_intdigest

from askline.llm.jaccard_join import cluster_similar_sets
from askline.llm.spot_signatures import (
    COMMON_WORDS,
    SpotRule,
    group_similar,
    jaccard_similarity,
    signatures,
)
from askline.operators.frames import create_local_df, select_columns
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    brute_force_components,
    generate_text,
    min_ids_by_group,
)


def reference_signatures(text: str | None, rule: SpotRule = SpotRule()) -> frozenset:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    anchor_words = {
        word
        for word in words
        if xxh64_intdigest(word.encode(), 42) % rule.hashed_anchors == 0
    } | {*COMMON_WORDS}
    anchor_positions = [
        pos for pos, word in enumerate(words) if word in anchor_words or pos == 0
    ]
    following_words = {
        pos: [word for word in words[pos + 1 : pos + 60] if word not in anchor_words]
        for pos in anchor_positions
    }
    step = rule.spot_distance
    chains = {
        (words[pos], *rest[step - 1 :: step][: rule.chain_length])
        for pos, rest in following_words.items()
    }
    return frozenset(chains or [()])


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def perturb_words(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, rng.randint(0, 2))
    return " ".join(words)


@pytest.mark.parametrize(
    "rule", [SpotRule(), SpotRule(chain_length=3, spot_distance=2)]
)
def test_signature_similarity_matches_reference(spark, rule):
    rng = random.Random(1)
    pairs = [
        (text, perturb_words(rng, text, 4))
        for text in (generate_text(rng, 60) for _ in range(20))
    ]
    pairs += [
        (
            "Home | Shop | The cat sat, of course, down there",
            "THE CAT SAT of course down there. Log out",
        )
    ]
    pairs += [
        ("red green blue pink", "red green blue grey"),
        (None, "?!"),
        ("the", "the of"),
        ("", "word"),
    ]
    df = create_local_df(spark, pairs, "one string, other string")
    signatures_df = select_columns(
        df, a=signatures("one", rule), b=signatures("other", rule)
    )
    expected = [[reference_signatures(text, rule) for text in pair] for pair in pairs]
    actual = signatures_df.selectExpr("size(a)", jaccard_similarity("a", "b")).collect()
    assert list(map(tuple, actual)) == [
        (len(left), jaccard(left, right)) for left, right in expected
    ]


def test_similarity_is_robust_to_boilerplate_footer(spark):
    rng = random.Random(4)
    footer = " Powered by Example Forum"
    first, second = (
        generate_text(rng, 500, "жу пё щи да ло ми ке ра то ны") for _ in range(2)
    )
    df = create_local_df(
        spark,
        [(first + footer, second + footer), (first, first + footer)],
        "one string, other string",
    )
    signatures_df = select_columns(df, a=signatures("one"), b=signatures("other"))
    (unrelated_score,), (same_text_score,) = signatures_df.selectExpr(
        jaccard_similarity("a", "b")
    ).collect()
    assert unrelated_score < 0.1 and same_text_score > 0.8


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_matches_at_or_above_threshold(spark, threshold):
    rng = random.Random(2)
    pools = [
        range(start, start + 14)
        for start in range(0, 400, 10 if threshold < 0.6 else 100)
    ]
    sets = [
        frozenset(rng.sample(rng.choice(pools), rng.randint(1, 12))) for _ in range(300)
    ]
    rows = (
        (node, list(elements), len(elements), str(sorted(elements)))
        for node, elements in enumerate(sets)
    )
    df = create_local_df(
        spark, rows, "node bigint, elements array<bigint>, size int, digest string"
    )
    labels = dict(cluster_similar_sets(df, threshold).collect())
    groups = brute_force_components(
        sets, lambda left, right: jaccard(left, right) >= threshold
    )
    nodes = range(len(sets))
    assert 20 < len(set(groups.values())) < 250
    actual = min_ids_by_group(nodes, [labels.get(node, node) for node in nodes])
    assert actual == min_ids_by_group(nodes, [groups[elements] for elements in sets])


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        perturb_words(rng, text, rng.randint(0, 6))
        for text in [generate_text(rng, 90) for _ in range(6)] * 8
    ]
    rows = [
        *enumerate([*texts, *[texts[0]] * 30, generate_text(rng, 30_000)]),
        *EDGE_CASE_ROWS,
    ]
    ids = [row[0] for row in rows]
    signature_sets = [reference_signatures(text) for _, text in rows]
    groups = brute_force_components(
        signature_sets, lambda left, right: jaccard(left, right) >= 0.8
    )
    assert sort_rows(group_similar(documents(spark, rows))) == sort_rows(
        zip(ids, min_ids_by_group(ids, [*map(groups.get, signature_sets)]))
    )


def test_empty_input_has_no_groups(spark):
    assert group_similar(documents(spark, [])).isEmpty()
