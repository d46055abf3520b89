import random
import re

import numpy as np
import pytest

from askline.llm.periodic_runs import (
    RunRule,
    collapse_repeats,
    find_runs,
    most_repeated_run,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, generate_text


def brute_force_periodic_runs(
    text: str | None, rule: RunRule = RunRule()
) -> tuple[list[tuple], str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        for match in re.finditer(
            b"\1+", (word_ids[period:] == word_ids[:-period]).tobytes()
        ):
            if (length := len(match[0]) + period) >= max(
                rule.min_words, rule.min_repeats * period
            ):
                periods.setdefault((match.start(), length), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def found(spark, rows: list[tuple], rule: RunRule = RunRule()) -> list[tuple]:
    results = find_runs(documents(spark, rows), rule).collect()
    return sort_rows(
        (row.doc_id, list(map(tuple, row.runs)), row.collapsed) for row in results
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate words from a small alphabet, with nested repeats that end near the three-period threshold."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 12))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    length = rng.choice(
        [3 * len(unit) - 1, 3 * len(unit), 3 * len(unit) + 1, 4 * len(unit) + 2, 23, 24]
    )
    return [*generate_nested_repeats(rng, 0), *(unit * 24)[:length]]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(min_words=5, min_repeats=4)])
def test_runs_match_brute_force(spark, rule):
    rng, fibonacci = random.Random(1), ["a", "ab"]
    while len(fibonacci[-1]) < 2_000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = ["ab"[n.bit_count() % 2] for n in range(2_048)]
    texts = [
        *(generate_nested_repeats(rng, 1 + n % 3) for n in range(400)),
        fibonacci[-1],
        thue_morse,
        thue_morse[:1_024] * 3,
    ]
    rows = [
        *((n, " ".join(words)) for n, words in enumerate(texts)),
        (500, "x X\tx\n" * 8),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (doc_id, *brute_force_periodic_runs(text, rule)) for doc_id, text in rows
    ]
    assert sum(period > 15 for _, runs, _ in expected for _, _, period in runs) > 30
    assert found(spark, rows, rule) == sort_rows(expected)


def test_runs_require_three_full_repeats_at_every_period(spark):
    rng, rows, expected = random.Random(2), [], []
    for period in range(8, 420):
        unit = [f"w{n}" for n in rng.sample(range(999), period)]
        prefix = ["lead", "in"][: period % 3]
        rows += [
            (period, " ".join(prefix + unit * 3)),
            (-period, " ".join(prefix + (unit * 3)[:-1])),
        ]
        expected += [
            (period, [(len(prefix), 3 * period, period)], " ".join(prefix + unit)),
            (-period, [], rows[-1][1]),
        ]
    assert found(spark, rows) == sort_rows(expected)


def test_long_texts_are_fully_scanned_and_runs_do_not_cross_documents(spark):
    unit = generate_text(random.Random(3), 40_000)
    rows = [
        (1, f"first {unit} {unit} {unit} last"),
        (2, "la " * 300_000),
        *[(3, "ho " * 20)] * 5,
    ]
    expected = [
        (1, [(1, 120_000, 40_000)], f"first {unit} last"),
        (2, [(0, 300_000, 1)], "la"),
    ]
    assert found(spark, rows) == sort_rows(
        [*expected, *[(3, [], ("ho " * 20).strip())] * 5]
    )


def test_collapse_repeats_preserves_whitespace_and_other_columns(spark):
    def reference_collapse(text: str | None) -> str | None:
        repeats = [
            range(start + period, start + length)
            for start, length, period in brute_force_periodic_runs(text)[0]
        ]
        tokens = enumerate(re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]*", text or ""))
        return text and "".join(
            token for pos, token in tokens if not any(pos in span for span in repeats)
        )

    rng = random.Random(4)
    separators = [" ", " ", "\n", "\r\n\t", "  ", "\x0b"]
    texts = (
        "".join(
            f"{word}é{rng.choice(separators)}"
            for word in generate_nested_repeats(rng, 2)
        )
        for _ in range(60)
    )
    rows = [
        *((n, text.rstrip() if n % 2 else f"\t{text}") for n, text in enumerate(texts)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(100, "Title\n\n  " + "la " * 29 + "la\n\nEnd\n"), (101, "ho " * 300_000)]
    df = documents(spark, rows)
    collapsed_df = collapse_repeats(df)
    assert (
        collapsed_df.columns == df.columns and collapse_repeats(df.limit(0)).isEmpty()
    )
    expected = [
        *((doc_id, reference_collapse(text)) for doc_id, text in rows[:-2]),
        (100, "Title\n\n  la\n\nEnd\n"),
    ]
    assert sort_rows(collapsed_df.select("doc_id", "text")) == sort_rows(
        [*expected, (101, "ho ")]
    )


def test_most_repeated_run_returns_first_run_on_tie(spark):
    rows = [(1, "a b " * 24 + "c " * 24), (2, "a b " * 24 + "c " * 25), (3, "plain")]
    result_df = find_runs(documents(spark, rows)).selectExpr(
        "doc_id", f"{most_repeated_run('runs')}.start"
    )
    assert sort_rows(result_df) == [(1, 0), (2, 48), (3, None)]


def test_empty_input_returns_no_runs(spark):
    assert find_runs(documents(spark, [])).isEmpty()


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="at least 3"):
        RunRule(min_repeats=2)
