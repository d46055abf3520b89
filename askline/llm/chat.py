"""Format conversations for training, with a loss mask, and parse them back into turns.

Turns are collected, sorted and merged into messages with built-in Spark array functions, in a single
shuffle. Conversations with too many turns for one task are split into parts first.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from askline.functions.sql import is_in, struct, text
from askline.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    select_columns,
    union,
)
from askline.operators.lookup import Lookup
from askline.operators.ranking import number_rows

PART_COLUMNS = ("conv_id", "part", "is_whole")

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_EMPTY_MESSAGES = "CAST(array() AS array<struct<role: string, texts: array<string>>>)"
_EMPTY_SPANS = "CAST(array() AS array<struct<start: int, length: int>>)"


def _has_suffix_prefix_overlap(first: str, second: str) -> bool:
    """Return whether a proper suffix of ``first`` is a prefix of ``second``."""
    return any(second.startswith(first[offset:]) for offset in range(1, len(first)))


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and escaping rules for serialising a conversation.

    A conversation consists of ``begin``, its messages and ``end``. A message consists of ``role_mark``,
    the role, ``text_mark``, that role's consecutive turns joined by ``turn_mark``, and ``end_mark``.

    These markers and the ``reserved`` strings (control strings of other templates) are escaped in roles
    and texts by inserting a backslash after their first character. Literal backslashes are doubled.
    Loss is computed on the texts of the ``trained_roles``.
    """

    begin: str = "<s>"
    end: str = "</s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    turn_mark: str = "<|more|>"
    end_mark: str = "<|end|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for (index, marker), (other_index, other) in product(
            enumerate(self.marks), enumerate(self.controls)
        ):
            if (
                _has_suffix_prefix_overlap(marker, other)
                or _has_suffix_prefix_overlap(other, marker)
                or (index != other_index and marker in other)
            ):
                raise ValueError(
                    f"{marker!r} and {other!r} overlap, so their turns could not be told apart"
                )

    @property
    def marks(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.end,
            self.role_mark,
            self.text_mark,
            self.turn_mark,
            self.end_mark,
        )

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.marks, *self.reserved

    def escaped(self, value: str) -> str:
        """Build a SQL expression that escapes the control strings in ``value``. Inverse of ``unescaped``."""
        escape_pattern = text(rf"(?s)\\|(?={_literal_alternation(*self.controls)}).")
        first_chars = sorted({control[0] for control in (*self.controls, "\\")})
        needs_escaping = " OR ".join(
            f"contains({value}, {text(char)})" for char in first_chars
        )
        return rf"IF({needs_escaping}, regexp_replace({value}, {escape_pattern}, '$0\\\\'), {value})"

    @staticmethod
    def unescaped(value: str) -> str:
        return rf"IF(contains({value}, '\\'), regexp_replace({value}, '(?s)\\\\(.)', '$1'), {value})"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Return each conversation's ``formatted`` text and ``loss_spans`` (in code points, with a 0-based ``start``).

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Null roles and texts become empty
    strings, and rows with a null ``conv_id`` form one conversation. Every row is a turn, including duplicates.
    Turns are ordered by ``turn`` (nulls last), then by role and text. Texts are never truncated. Empty input
    returns no rows.

    A conversation of up to ``part_turns`` turns produces one row, with ``part`` 0 and ``is_whole`` true. To bound
    group size, a longer one produces an independently formatted row for every ``part_turns`` consecutive turns.
    """
    turns_df = select_columns(
        turns,
        "conv_id",
        "turn",
        unnumbered="turn IS NULL",
        role="coalesce(role, '')",
        text="coalesce(text, '')",
    )
    oversized_ids = Lookup.of(
        aggregate(turns_df, ["conv_id"], turns="count(*)")
        .filter(f"turns > {part_turns}")
        .drop("turns")
    )
    if oversized_ids.frame.isEmpty():
        return _format_parts(turns_df, template)
    whole_df, oversized_df = (
        oversized_ids.join(turns_df, ["conv_id"], how) for how in ("anti", "semi")
    )
    # Duplicate rows are interchangeable; a unique tiebreaker lets them fall into different slices.
    with_serial_df = with_columns(oversized_df, serial="monotonically_increasing_id()")
    numbered_df = number_rows(
        with_serial_df, [*_TURN_ORDER, "serial"], ["conv_id"], "place"
    )
    parts_df = with_columns(numbered_df, part=f"(place - 1) DIV {part_turns}")
    return union(_format_parts(df, template) for df in (whole_df, parts_df))


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``format_conversations`` output into ``turns`` (``role``, ``text``) and the concatenated ``loss_text``."""
    body = f"substr(formatted, {len(template.begin) + 1}, length(formatted) - {len(template.begin + template.end)})"
    fields = _split_on_markers("_written", template.text_mark, template.end_mark)
    messages = f"transform(array_remove({_split_on_markers(body, template.role_mark)}, ''), _written -> {fields})"
    turn = struct(
        role=template.unescaped("_message[0]"), text=template.unescaped("_said")
    )
    message_turns = f"transform({_split_on_markers('_message[1]', template.turn_mark)}, _said -> {turn})"
    loss_texts = "transform(loss_spans, _span -> substr(formatted, _span.start + 1, _span.length))"
    parsed_df = with_columns_no_pushdown(
        formatted_df.select(*PART_COLUMNS, "formatted", "loss_spans"),
        turns=f"flatten(transform({messages}, _message -> {message_turns}))",
        loss_text=f"concat_ws('', transform({loss_texts}, _said -> {template.unescaped('_said')}))",
    )
    return parsed_df.drop("loss_spans")


def _format_parts(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format one row per conversation, or per conversation part if there is a ``part`` column."""
    is_whole = "part" not in turns_df.columns
    turn = f"struct({', '.join(_TURN_ORDER)})"
    keys = ["conv_id"] if is_whole else ["conv_id", "part"]
    # Repartition first: map-side aggregation would not shrink the shuffle and would hold the texts in memory twice.
    collected_df = aggregate(
        turns_df.repartition(*keys), keys, turns=f"sort_array(collect_list({turn}))"
    )
    segments_df = with_columns_no_pushdown(
        collected_df, pieces=_segments_expr(_merge_turns_expr("turns"), template)
    )
    span = struct(start="_so_far.reached", length="length(_piece.text)")
    next_state = struct(
        reached="_so_far.reached + length(_piece.text)",
        spans=f"IF(_piece.trained AND _piece.text <> '', array_append(_so_far.spans, {span}), _so_far.spans)",
    )
    return select_columns(
        segments_df,
        "conv_id",
        part="0L" if is_whole else "part",
        is_whole=str(is_whole),
        formatted="concat_ws('', pieces.text)",
        loss_spans=f"aggregate(pieces, {struct(reached='0', spans=_EMPTY_SPANS)}, (_so_far, _piece) -> {next_state}).spans",
    )


def _merge_turns_expr(turns: str) -> str:
    """Build a SQL expression that merges consecutive sorted turns of one role into a message (``role``, ``texts``)."""
    last_message = "get(_done, size(_done) - 1)"
    extended_message = struct(
        role="_turn.role", texts=f"array_append({last_message}.texts, _turn.text)"
    )
    merge_into_last = (
        f"array_append(slice(_done, 1, size(_done) - 1), {extended_message})"
    )
    append_new = (
        f"array_append(_done, {struct(role='_turn.role', texts='array(_turn.text)')})"
    )
    return f"aggregate({turns}, {_EMPTY_MESSAGES}, (_done, _turn) -> IF({last_message}.role <=> _turn.role, {merge_into_last}, {append_new}))"


def _segments_expr(messages: str, template: ChatTemplate) -> str:
    """Build a SQL expression for the ordered output segments, each with its ``text`` and a ``trained`` flag."""

    def untrained_segment(*values: str) -> str:
        return struct(text=f"concat({', '.join(values)})", trained="false")

    header = f"concat({text(template.role_mark)}, {template.escaped('_message.role')}, {text(template.text_mark)})"
    prefix = untrained_segment(f"IF(_nth = 0, {header}, {text(template.turn_mark)})")
    content = struct(
        text=template.escaped("_said"),
        trained=is_in("_message.role", template.trained_roles),
    )
    body = f"flatten(transform(_message.texts, (_said, _nth) -> array({prefix}, {content})))"
    segments = f"flatten(transform({messages}, _message -> array_append({body}, {untrained_segment(text(template.end_mark))})))"
    return f"concat(array({untrained_segment(text(template.begin))}), {segments}, array({untrained_segment(text(template.end))}))"


def _split_on_markers(value: str, *markers: str) -> str:
    return f"split({value}, {text(_literal_alternation(*markers))})"


def _literal_alternation(*controls: str) -> str:
    return "|".join(rf"\Q{control}\E" for control in controls)
