"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

Exact duplicates are removed first, so a frequent line is indexed only once.
Candidate pairs of distinct lines then come from two segment indexes: one for short lines, whose edit
distance threshold is fixed, and one for long lines. Edit distances are computed only for candidate pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askline.llm.documents import DOCUMENT_KEY, join_decisions, select_with_document_key
from askline.llm.edit_join import SegmentIndex
from askline.llm.relative_join import RelativeIndex
from askline.llm.scratch import store, stored
from askline.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    select_columns,
    union,
)
from askline.operators.ranking import top_n_single_shuffle

_LINE_KEY = (*DOCUMENT_KEY, "line_no")
_TRIM_CHARS = (" ", r"\t", r"\r")


@dataclass(frozen=True)
class LineRule:
    """Lines match if they are equal, or if they are similar and both have at least ``min_fuzzy_chars`` characters.

    Shorter lines are not fuzzy matched, because a couple of edits can change their meaning.
    Similar means an edit distance within ``max_edits``, or within ``edit_percent`` (1 to 25) of the longer
    line's length, which lets long lines differ by whole words.
    Leading and trailing spaces, tabs and carriage returns are ignored. ``bucket_rows`` affects only performance.
    """

    max_edits: int = 2
    min_fuzzy_chars: int = 16
    bucket_rows: int = 2_000
    edit_percent: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.edit_percent <= 25:
            raise ValueError(
                f"edit_percent must be between 1 and 25, not {self.edit_percent}"
            )

    @property
    def long_chars(self) -> int:
        """The minimum line length at which ``edit_percent`` allows more edits than ``max_edits``."""
        return math.ceil(100 * (self.max_edits + 1) / self.edit_percent)


def dedup_lines(documents: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_exact``, ``n_near``, ``near_copies`` and the deduplicated ``text`` per row.

    A line is removed if it matches any earlier line, even one that is itself removed, so no two remaining
    lines match each other. Lines are ordered by document id, nulls last, and then by position.
    ``near_copies`` lists each near duplicate's ``line_no``, the earliest line that it matches
    (``of_doc_id``, ``of_line_no``) and their edit distance (``edits``); line numbers are 0-based.

    Blank lines are always kept and are not counted, and a null text stays null. Rows with the same id and
    text are treated as one document, and each gets its result; different texts with the same id are ordered
    by hash. Lines are compared in full, at a cost proportional to length times edit distance.
    An empty input produces an empty result.
    """
    return select_columns(
        _clean_documents(documents.select("doc_id", "text"), rule),
        "document.doc_id",
        n_lines="BIGINT(n_lines)",
        n_exact="BIGINT(n_lines - size(kept) - size(near_copies))",
        n_near="BIGINT(size(near_copies))",
        near_copies="near_copies",
        text="cleaned",
    )


def drop_repeated_lines(documents: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Deduplicate each row's text as in ``dedup_lines``, dropping rows that had non-blank lines and lost them all."""
    remaining_df = _clean_documents(documents, rule).filter(
        "size(kept) > 0 OR n_lines = 0"
    )
    return remaining_df.select(
        F.col("document").withField("text", F.col("cleaned")).alias("row")
    ).select("row.*")


def _split_lines(text: str) -> str:
    return rf"split({text}, '\n')"


def _trim_line(line: str) -> str:
    """Return a SQL expression that trims a line. ``btrim`` scans the whole line, so it runs only on padded lines."""
    is_padded_expr = " OR ".join(
        f"{func_name}({line}, '{char}')"
        for func_name in ("startswith", "endswith")
        for char in _TRIM_CHARS
    )
    return f"IF({is_padded_expr}, btrim({line}, '{''.join(_TRIM_CHARS)}'), {line})"


def _clean_documents(documents: DataFrame, rule: LineRule) -> DataFrame:
    """Return each ``document`` with its ``n_lines``, ``kept`` line numbers, ``near_copies`` and ``cleaned`` text."""
    joined_df = join_decisions(documents, _dedup_decisions(documents, rule), "left")
    joined_df = with_columns(
        joined_df,
        kept="coalesce(kept, array())",
        near_copies="coalesce(near_copies, array())",
    )
    blank_lines_expr = f"array_compact(transform(lines, (line, line_no) -> IF({_trim_line('line')} = '', line_no, NULL)))"
    lines_df = with_columns_no_pushdown(
        with_columns_no_pushdown(joined_df, lines=_split_lines("document.text")),
        blank=blank_lines_expr,
    )
    cleaned_text_expr = r"array_join(transform(sort_array(concat(kept, blank)), line_no -> lines[line_no]), '\n')"
    return with_columns(
        lines_df,
        n_lines="coalesce(array_size(lines) - array_size(blank), 0)",
        cleaned=cleaned_text_expr,
    )


def _dedup_decisions(documents: DataFrame, rule: LineRule) -> DataFrame:
    """Return ``kept`` and ``near_copies`` for every document that contains the first occurrence of some line."""
    index = SegmentIndex(rule.max_edits, rule.bucket_rows)
    with stored(_first_occurrences(documents)) as lines_df:
        short_lines_df = lines_df.filter(
            f"size >= {rule.min_fuzzy_chars} AND size < {rule.long_chars}"
        )
        long_lines_df = lines_df.filter(
            f"size >= {max(rule.long_chars - rule.max_edits - 1, rule.min_fuzzy_chars)}"
        )
        long_matches_df = RelativeIndex(
            rule.edit_percent, rule.bucket_rows
        ).earlier_matches(long_lines_df)
        with stored(
            with_columns(short_lines_df, buckets=index.buckets("string", "size"))
        ) as indexed_df:
            short_matches_df = index.earlier_matches(
                index.meetings(indexed_df.select("id", "buckets")), indexed_df
            )
            originals_df = select_columns(
                lines_df,
                "rank",
                match_id="id",
                of_doc_id="doc_id",
                of_line_no="rank.line_no",
            )
            matches_df = union([short_matches_df, long_matches_df]).join(
                originals_df, "match_id"
            )
            earliest_match_df = aggregate(
                matches_df,
                ["id"],
                best="min(struct(rank, of_doc_id, of_line_no, edits))",
            )
            near_duplicate_expr = (
                "struct(line_no, best.of_doc_id, best.of_line_no, best.edits)"
            )
            return store(
                aggregate(
                    lines_df.select("id", "rank.*")
                    .join(earliest_match_df, "id", "left")
                    .repartition(*DOCUMENT_KEY),
                    DOCUMENT_KEY,
                    kept="collect_list(IF(best IS NULL, line_no, NULL))",
                    near_copies=f"sort_array(collect_list(IF(best IS NULL, NULL, {near_duplicate_expr})))",
                )
            )


def _first_occurrences(documents: DataFrame) -> DataFrame:
    """Return each distinct line as ``string``, with its first position as ``rank``. Tasks deduplicate before the shuffle."""
    lines_df = select_with_document_key(documents, "doc_id", lines=_split_lines("text"))
    exploded_df = lines_df.selectExpr(
        *DOCUMENT_KEY, "doc_id", "posexplode_outer(lines) AS (line_no, line)"
    )
    trimmed_df = select_columns(
        exploded_df, *_LINE_KEY, "doc_id", string=_trim_line("line")
    ).filter("string <> ''")
    deduped_df = top_n_single_shuffle(
        with_columns(trimmed_df, digest="xxhash64(string)"),
        _LINE_KEY,
        1,
        ["digest", "string"],
    )
    rank_expr = f"struct({', '.join(_LINE_KEY)})"
    return select_columns(
        deduped_df,
        "doc_id",
        "string",
        size="length(string)",
        rank=rank_expr,
        id="monotonically_increasing_id()",
    )
