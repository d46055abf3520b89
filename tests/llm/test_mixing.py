import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from askline.llm.mixing import MixSettings, capped_targets, plan_mix
from askline.llm.splitting_tree import SplittingTree, draw_without_replacement
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    words_of,
)

RECIPE = MixSettings(
    (5, 2, 1), total=1.5, max_repeats=2, block_words=50, shard_blocks=20
)
RNG = random.Random(3)
ROWS = [
    *(
        (
            n,
            generate_text(RNG, RNG.randint(1, 90)),
            None,
            RNG.choice(["web", "web", "Z", "é", "books"]),
        )
        for n in range(200)
    ),
    (500, generate_text(RNG, 6_000), None, "web"),
    *((*row, None, None) for row in EDGE_CASE_ROWS),
]


def reference_capped_allocation(sizes: list[int], weights: list[int]) -> list[Fraction]:
    """Allocate 150% of the total size by weight, capping each source at twice its size and redistributing the excess."""
    targets, excess = [Fraction(0)] * len(sizes), Fraction(3, 2) * sum(sizes)
    while excess:
        active_weights = [
            weight * (target < 2 * size)
            for weight, target, size in zip(weights, targets, sizes)
        ]
        uncapped = [
            target + excess * weight / sum(active_weights)
            for target, weight in zip(targets, active_weights)
        ]
        targets = [min(target, 2 * size) for target, size in zip(uncapped, sizes)]
        excess = sum(uncapped) - sum(targets)
    return targets


def test_capped_targets_match_reference():
    rng = random.Random(4)
    for count in range(1, 40):
        sizes = [int(rng.paretovariate(0.5)) - 1 for _ in range(count)]
        weights = rng.choices([5, 2, 1], k=count)
        assert capped_targets(sizes, weights, 1.5, 2) == reference_capped_allocation(
            sizes, weights
        )


def test_redistributes_excess_from_capped_source():
    assert capped_targets([10, 40, 100], [5, 2, 1], 1.5, 2) == [20, 80, 125]
    assert capped_targets([100, 100, 0, 200], [3, 1, 9, 0], 0.5, 2) == [150, 50, 0, 0]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    counts = np.array([5, 3, 2])
    observed = Counter(
        tuple(draw_without_replacement(counts, 4, rng)) for _ in range(6_000)
    )
    for outcome, freq in observed.items():
        assert freq / 6_000 == pytest.approx(
            math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4), abs=0.02
        )
    assert draw_without_replacement(counts * 10**11, 10**11, rng).sum() == 10**11


@pytest.mark.parametrize("shards", [1, 7, 400])
def test_assigns_each_block_to_exactly_one_shard(shards):
    tree = SplittingTree(
        quotas=(200, 0, 1, 96), offers=(1_000, 0, 1, 48), shards=shards, seed=5
    )
    blocks_by_shard = [tree.blocks(shard) for shard in range(shards)]
    sources, sample_indices, blocks = zip(*sorted(sum(blocks_by_shard, [])))
    assert list(zip(sources, sample_indices)) == [
        (source, n) for source, quota in enumerate(tree.quotas) for n in range(quota)
    ]
    assert (
        len(set(blocks[:200])) == 200
        and max(blocks) > 500
        and sorted(blocks[201:]) == sorted([*range(48)] * 2)
    )
    assert max(map(len, blocks_by_shard)) - min(map(len, blocks_by_shard)) <= 1


def test_each_source_contributes_exact_target_word_count(spark):
    mix = plan_mix(documents(spark, ROWS), RECIPE)
    usage = mix.usage().collect()
    assert sort_rows((row.doc_id, row.size) for row in usage) == sort_rows(
        (row[0], len(words_of(row[1]))) for row in set(ROWS)
    )
    sources = ["Z", "books", "web", "é", None]
    sizes = [
        sum(row.size for row in usage if row.source == source) for source in sources
    ]
    for source, size, target in zip(
        sources, sizes, reference_capped_allocation(sizes, [5, 2, 1, 5, 2])
    ):
        source_rows = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row.taken for row in source_rows) == round(target)
        assert all(row.taken <= 2 * row.size for row in source_rows)
        assert all(
            target // size * row.size
            <= row.taken
            <= math.ceil(target / size) * row.size
            for row in source_rows
        )

    spans = mix.spans.collect()
    positions = [
        (span.shard, span.position + offset)
        for span in spans
        for offset in range(span.words)
    ]
    word_keys = [
        (*span[:3], span.repeat, span.first_word + offset)
        for span in spans
        for offset in range(span.words)
    ]
    assert len(positions) == len(set(positions)) == len(set(word_keys))
    assert all(0 <= span.first_word <= span.size - span.words for span in spans)
    assert {(row.doc_id, shard) for row in usage for shard in row.shards} == {
        (s.doc_id, s.shard) for s in spans
    }
    assert sort_rows(
        plan_mix(documents(spark, ROWS[::-1]).repartition(5), RECIPE).spans
    ) == sort_rows(spans)


def test_sampled_blocks_determine_selected_documents(spark, monkeypatch):
    df = documents(spark, ROWS)

    def collect_sample() -> tuple[list, list]:
        mix = plan_mix(df, RECIPE)
        return sort_rows(mix.usage().select("doc_id", "taken")), sort_rows(
            mix.whole_documents(df).select("source", "text")
        )

    permuted = collect_sample()
    monkeypatch.setattr(SplittingTree, "permutation", lambda tree, source: (1, 0))
    assert all(first != second for first, second in zip(permuted, collect_sample()))
    targets = dict(plan_mix(df, RECIPE).usage().select("source", "target").collect())
    for source, target in targets.items():
        max_words = max(len(words_of(row[1])) for row in ROWS if row[3] == source)
        assert (
            abs(
                sum(
                    len(words_of(text))
                    for doc_source, text in permuted[1]
                    if doc_source == source
                )
                - target
            )
            <= max_words / 2 + 1
        )


def test_whole_documents_are_upsampled_or_excluded(spark):
    df = documents(spark, ROWS)
    mixed_df = plan_mix(
        df, MixSettings({"books": 1, None: 1}, total=5, max_repeats=2)
    ).whole_documents(df)
    expected = [
        row[:2] for row in set(ROWS) if row[3] in ("books", None) and words_of(row[1])
    ]
    assert mixed_df.columns == df.columns
    assert sort_rows(mixed_df.select("doc_id", "text")) == sort_rows(expected * 2)


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(documents(spark, []), RECIPE).usage().isEmpty()
