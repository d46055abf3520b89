"""Tests for chat formatting. All conversations are synthetic, and many deliberately imitate control tokens."""

import random
from itertools import batched, groupby

import pytest

from askline.llm.chat import ChatTemplate, format_conversations, parse_conversations
from askline.operators.frames import create_local_df
from tests.llm.corpora import sort_rows

SPECIAL_CHAR_TEMPLATE = ChatTemplate(
    "{(", ")}", "${r}", "'t.", "*m+", "^e?", reserved=(), trained_roles=("user", "tool")
)


def conversations(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    extra_columns = (
        f"'extra' AS {name}"
        for name in ("part", "turns", "pieces", "formatted", "place", "serial")
    )
    return df.selectExpr("*", *extra_columns).repartition(3, "text")


def edge_case_turns(template: ChatTemplate = ChatTemplate()) -> list[tuple]:
    """Generate turns with null, empty and very long values, ties, duplicates and control token fragments."""
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(c[:2] for c in template.controls),
        *(c[2:] for c in template.controls),
    ]
    fragments += ["\\", "\\\\", "\n", " ", "é🙂", "$0", "word"]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        "",
        f"{template.text_mark}\\",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(40)),
    ]
    numbers = [None, *range(-2, 25)]
    rows = [
        (rng.choice(numbers), rng.choice(numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(400)
    ]
    return [
        *rows,
        *rows[:30],
        (100, 0, "assistant", "long</s>" * 50_000),
        (101, None, None, None),
    ]


def turns_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    """Return each conversation's (role, text) pairs in turn order."""
    normalised = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    conv_ids = {row[0] for row in rows}
    return {
        conv_id: [
            row[3:] for row in sorted(row for row in normalised if row[0] == conv_id)
        ]
        for conv_id in conv_ids
    }


def reference_render(
    turns: list[tuple[str, str]], template: ChatTemplate
) -> tuple[str, list[tuple[int, int]]]:
    def escape(text: str) -> str:
        return "".join(
            c + "\\" * text.startswith((*template.controls, "\\"), n)
            for n, c in enumerate(text)
        )

    rendered, spans = template.begin, []
    for role, consecutive_turns in groupby(turns, key=lambda turn: turn[0]):
        rendered += template.role_mark + escape(role)
        for i, (_, text) in enumerate(consecutive_turns):
            rendered += template.turn_mark if i else template.text_mark
            spans += (
                [(len(rendered), len(escape(text)))]
                if text and role in template.trained_roles
                else []
            )
            rendered += escape(text)
        rendered += template.end_mark
    return rendered + template.end, spans


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "b\\"),
        (1, 0, "user", "</s>"),
        (1, 1, "assistant", "a"),
    ]
    (row,) = format_conversations(conversations(spark, rows)).collect()
    assert (
        row.formatted
        == r"<s><|role|>user<|text|><\/s><|end|><|role|>assistant<|text|>a<|more|>b\\<|end|></s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["a", "b\\\\"]


@pytest.mark.parametrize(
    ("template", "part_turns"),
    [(ChatTemplate(), 1024), (SPECIAL_CHAR_TEMPLATE, 1024), (ChatTemplate(), 14)],
)
def test_formatting_matches_reference_and_round_trips(spark, template, part_turns):
    rows = edge_case_turns(template)
    expected_parts = {
        (conv_id, part, len(turns) <= part_turns): list(batch)
        for conv_id, turns in turns_by_conversation(rows).items()
        for part, batch in enumerate(batched(turns, part_turns))
    }
    formatted = format_conversations(conversations(spark, rows), template, part_turns)
    actual = (
        (row[:3], row.formatted, list(map(tuple, row.loss_spans)))
        for row in formatted.collect()
    )
    assert sort_rows(actual) == sort_rows(
        (key, *reference_render(turns, template))
        for key, turns in expected_parts.items()
    )
    for row in parse_conversations(formatted, template).collect():
        assert list(map(tuple, row.turns)) == expected_parts[row[:3]]
        assert row.loss_text == "".join(
            text
            for role, text in expected_parts[row[:3]]
            if role in template.trained_roles
        )
        assert row.formatted.count(template.end) == 1 and not any(
            map(row.formatted.count, template.reserved)
        )


def test_large_conversation_of_duplicate_rows_is_split_into_parts(spark, tight_limits):
    rows = [*[(None, None, "user", "again")] * 1_000, (1, 0, "user", "once")]
    parsed = parse_conversations(
        format_conversations(conversations(spark, rows), part_turns=64)
    )
    expected = [
        (1, 0, 1),
        *((None, part, min(1_000 - 64 * part, 64)) for part in range(16)),
    ]
    assert sort_rows(parsed.selectExpr("conv_id", "part", "size(turns)")) == sort_rows(
        expected
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, tmp_path):
    conversations(spark, [(1, 0, "user", "hello")]).write.parquet(f"{tmp_path}/turns")
    parsed = parse_conversations(
        format_conversations(spark.read.parquet(f"{tmp_path}/turns"))
    )
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_conversations(spark):
    assert parse_conversations(format_conversations(conversations(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "changes",
    [{"end": "<s>"}, {"turn_mark": "||"}, {"end_mark": "\\n"}, {"reserved": ("|>x",)}],
)
def test_rejects_ambiguous_control_tokens(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)
