import math
import random
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import patch

import numpy as np
import pytest

from askline.llm import katz
from askline.llm.katz import KatzModel, good_turing_discounts
from askline.llm.packets import compress, decompress
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words_of

END = ""
RNG = random.Random(1)
TRAINING_ROWS = [
    *((n, generate_text(RNG, RNG.randint(0, 60))) for n in range(80)),
    *((n, "hot pair") for n in range(80, 120)),
]
HELD_OUT_ROWS = [
    *((n, generate_text(RNG, 25)) for n in range(200, 210)),
    (210, "hot novelty pair hot"),
    (211, "ka lo " * 20_000),
]


class ReferenceKatz:
    """Dictionary-based reference Katz backoff model, normalised by summing over the whole vocabulary."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.after = defaultdict(Counter)
        for context, token in (event for text in texts for event in self.events(text)):
            for start in range(len(context) + 1):
                self.after[context[start:]][token] += 1
        count_histograms = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            count_histograms[len(context)].update(counts.values())
        self.discounts = [
            good_turing_discounts(histogram) for histogram in count_histograms
        ]
        self.tokens = self.after[()].total()
        self.distribution = cache(self.distribution)

    def events(self, text: str | None) -> list[tuple]:
        tokens = (END, *words_of(text), END)
        return [
            (tokens[max(pos - self.order + 1, 0) : pos], tokens[pos])
            for pos in range(1, len(tokens))
        ]

    def distribution(self, context: tuple) -> dict:
        """Return P(token | context) for each known token, with the total out-of-vocabulary mass keyed by None."""
        backoff = self.distribution(context[1:]) if context else {None: 1.0}
        if context not in self.after:
            return backoff
        counts = self.after[context]
        discounted = {
            token: count * self.discounts[len(context)][min(count, 6)]
            for token, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        weight = (1 - sum(discounted.values()) / total) / sum(
            p for token, p in backoff.items() if token not in discounted
        )
        return {token: p * weight for token, p in backoff.items()} | {
            token: discounted[token] / total for token in discounted
        }

    def scores(self, text: str | None) -> tuple:
        events = self.events(text)
        unigrams = self.after[()]
        baseline = sum(
            math.log10(
                (unigrams[token] + 0.5) / (self.tokens + (len(unigrams) + 1) / 2)
            )
            for _, token in events
        )
        distributions = (
            (self.distribution(context), token) for context, token in events
        )
        score = sum(
            math.log10(probs.get(token, probs[None] / (len(unigrams) + 1)))
            for probs, token in distributions
        )
        return (
            len(events),
            sum(token in unigrams for _, token in events),
            baseline,
            score,
        )


def test_discounted_mass_equals_singleton_mass():
    histogram = [0, 1_000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(histogram)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21)) and discounts[6] == 1
    )
    assert sum(
        count * histogram[count] * (1 - discounts[count]) for count in range(7)
    ) == pytest.approx(histogram[1])
    assert good_turing_discounts([0, 3, 0, 0, 0, 0, 9]) == [1.0] * 7


@pytest.mark.parametrize("values", [[], [7], [0, 2**64 - 1], [2**63, 5, 5]])
@pytest.mark.parametrize("kind", [np.uint64, np.int64, np.float64])
def test_array_compression_round_trips(values, kind):
    original = np.array(values, np.uint64).view(kind)
    restored = decompress(compress(original))
    assert restored.dtype == original.dtype and restored.tobytes() == original.tobytes()


@pytest.mark.parametrize("order", [2, 3])
def test_saved_model_scores_match_reference(spark, tmp_path, order):
    train_rows = TRAINING_ROWS + EDGE_CASE_ROWS
    eval_rows = TRAINING_ROWS[75:85] + HELD_OUT_ROWS + EDGE_CASE_ROWS
    KatzModel.fit(documents(spark, train_rows), order).save(str(tmp_path))
    actual = (
        KatzModel.load(spark, str(tmp_path))
        .score(documents(spark, eval_rows))
        .collect()
    )
    reference = ReferenceKatz([text for _, text in train_rows], order)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows]
    assert all(
        sum(reference.distribution(context).values()) == pytest.approx(1)
        for context in list(reference.after)[:50]
    )
    for row, expected_row in zip(
        *(sorted(rows, key=lambda row: repr(row[:3])) for rows in (actual, expected)),
        strict=True,
    ):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_counts_are_sharded_in_one_shuffle_with_many_shards(spark):
    many_shards = patch.object(katz, "shuffle_width", return_value=5_000)
    with many_shards, patch.object(katz, "stored", wraps=katz.stored) as spy:
        model = KatzModel.fit(documents(spark, TRAINING_ROWS[:5]))
    assert (
        spy.call_args.args[0]
        ._jdf.queryExecution()
        .analyzed()
        .toString()
        .count("FlatMapGroupsInArrow")
        == 1
    )
    (actual,) = model.score(documents(spark, HELD_OUT_ROWS[:1])).collect()
    assert actual[1:] == pytest.approx(
        ReferenceKatz([text for _, text in TRAINING_ROWS[:5]], 2).scores(
            HELD_OUT_ROWS[0][1]
        ),
        rel=1e-9,
    )


def test_fit_and_score_handle_empty_input(spark):
    model = KatzModel.fit(documents(spark, []))
    assert [
        tuple(row) for row in model.score(documents(spark, [(1, "a b")])).collect()
    ] == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(documents(spark, [])).isEmpty()
