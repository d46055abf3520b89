"""Split CSV text into records and cells, allowing line breaks inside quoted cells.

Small inputs are split with a single regular expression. Large files are read line by line, in
blocks handled by different tasks. A task cannot know whether its block starts inside a quoted
cell, so it evaluates both cases. A prefix scan over one row per block then resolves the actual state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.functions.values import full_match
from askline.operators.frames import aggregate, with_columns, select_columns
from askline.operators.lookup import Lookup
from askline.sources.workspace import stage

# A quote is special only at the start of a cell; an unclosed quote extends to the end of the file.
# All quantifiers are possessive, so matching runs in linear time without growing the stack.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_BODY}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_CELL}(?:,{_CELL})*+)"
_CLOSED_CELL = rf'(?:"{_QUOTED_BODY}"|(?!"))[^,]*+'

_BLOCK_KEYS = ("file", "block")
_BLOCK_WINDOW = "PARTITION BY file, block ORDER BY line_no"
_FILE_WINDOW = "PARTITION BY file ORDER BY block"


def csv_records_expr(text: str) -> str:
    """Return a SQL expression that splits CSV text into raw records, skipping empty lines between them."""
    return f"regexp_extract_all({text}, r'{_RECORD}')"


def csv_cells_expr(record: str) -> str:
    """Return a SQL expression that splits a record into unquoted cells, or yields null for an unclosed quote."""
    quoted_pattern = f"""r'(?s)\\A"({_QUOTED_BODY})"(.*)'"""
    unquoted_cell = f"""concat(replace(regexp_extract(cell, {quoted_pattern}, 1), '""', '"'), regexp_extract(cell, {quoted_pattern}, 2))"""
    raw_cells = f"regexp_extract_all(concat({record}, ','), r'({_CLOSED_CELL}),')"
    cells = f"""transform({raw_cells}, cell -> IF(startswith(cell, '"'), {unquoted_cell}, cell))"""
    return f"IF({_has_closed_quotes(record)}, {cells}, NULL)"


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into the same records that ``csv_records_expr`` would produce.

    ``lines_df`` must come directly from a scan that splits on line feeds, with each ``line``, its
    ``file`` and its ``block`` offset. The result has ``file``, a zero-based ``number`` and
    ``record_text``. A file's skipped lines produce a single row with a null ``number``.
    """
    quote_state_df = stage(_with_quote_state(lines_df))
    resolved_df = with_columns(
        _block_start_states(quote_state_df).join(quote_state_df, _BLOCK_KEYS),
        quoted="IF(begins_quoted, keeps_open, opens)",
    )
    record_number = (
        "earlier + IF(begins_quoted, ended_if_quoted, ended_if_plain) - INT(NOT quoted)"
    )
    fragment_text = r"IF(quoted, concat(line, '\n'), left(line, length(line) - INT(endswith(line, '\r'))))"
    fragments_df = with_columns(
        resolved_df,
        number=f"IF(quoted OR filled, {record_number}, NULL)",
        text=fragment_text,
    )
    sorted_fragments = "sort_array(collect_list(IF(number IS NULL, NULL, struct(block, line_no, text))))"
    return aggregate(
        fragments_df,
        ["file", "number"],
        record_text=f"array_join({sorted_fragments}.text, '')",
    )


def _has_closed_quotes(record: str) -> str:
    return full_match(record, f"{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+")


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add the quote state and completed record count after each line, for both possible block start states."""
    continuation_line = """concat('"', line)"""
    transitions_df = with_columns(
        lines_df,
        line_no="monotonically_increasing_id()",
        filled=r"line NOT IN ('', '\r')",
        opens=f"NOT {_has_closed_quotes('line')}",
        keeps_open=f"NOT {_has_closed_quotes(continuation_line)}",
    )
    return with_columns(
        _accumulate_quote_state(transitions_df, _BLOCK_WINDOW),
        ended_if_plain=f"count_if(filled AND NOT opens) OVER ({_BLOCK_WINDOW})",
        ended_if_quoted=f"count_if(filled AND NOT keeps_open) OVER ({_BLOCK_WINDOW})",
    )


def _block_start_states(quote_state_df: DataFrame) -> Lookup:
    """Return each block's start state (``begins_quoted``) and its file's completed record count so far (``earlier``)."""
    state_columns = ("opens", "keeps_open", "ended_if_plain", "ended_if_quoted")
    blocks_df = aggregate(
        quote_state_df,
        _BLOCK_KEYS,
        **{name: f"max_by({name}, line_no)" for name in state_columns},
    )
    start_states_df = with_columns(
        _accumulate_quote_state(blocks_df, _FILE_WINDOW),
        begins_quoted=f"lag(opens, 1, false) OVER ({_FILE_WINDOW})",
    )
    record_count = "IF(begins_quoted, ended_if_quoted, ended_if_plain)"
    return Lookup.of(
        select_columns(
            start_states_df,
            *_BLOCK_KEYS,
            "begins_quoted",
            earlier=f"sum({record_count}) OVER ({_FILE_WINDOW}) - {record_count}",
        )
    )


def _accumulate_quote_state(segments_df: DataFrame, window: str) -> DataFrame:
    """Compose each text segment's quote state transition with those of all preceding segments.

    ``opens`` means a segment ends inside a quote when it starts outside one, and ``keeps_open`` means it
    does when it starts inside one. When the two are equal, the result is independent of the prior state.
    Otherwise the segment toggles or preserves the state, so only the parity of toggles since the last
    such reset matters.
    """
    parity_df = with_columns(
        segments_df,
        flipped=f"count_if(opens AND NOT keeps_open) OVER ({window}) % 2 = 1",
    )
    last_reset_df = with_columns(
        parity_df,
        settled=f"last(IF(opens = keeps_open, opens <> flipped, NULL), true) OVER ({window})",
    )
    transitions = {
        "opens": "coalesce(settled, false) <> flipped",
        "keeps_open": "coalesce(settled, true) <> flipped",
    }
    return with_columns(last_reset_df, **transitions).drop("flipped", "settled")
