"""Small corpora for tests. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from askline.operators.frames import create_local_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "size document doc_order text_hash text_sha256 keep_id fingerprint component node id line lines kept cleaned "
    "shard position row score rank length piece offset _salt"
).split()
# Null, empty and blank texts, unusual whitespace and casing, duplicate rows, and null, reused and extreme ids.
EDGE_CASE_ROWS = [
    (-(2**63), "The lowest id of all stands here"),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "ÉCOLE École\xa0école İ ẞ 🙂 the END\r\n\r\n  the end  \n"),
    (9005, "1234 5678"),
    (9006, "A row that is given twice in the table"),
    (9006, "A row that is given twice in the table"),
    (9007, "One id with a first text"),
    (9007, "The same id, but with quite another text"),
    (None, "A text that has no id at all"),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, lang, source]) rows, adding ``CONFLICTING_COLUMNS``."""
    df = create_local_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return df.selectExpr(
        "*", "BIGINT(length(text)) AS n_chars", *extra_columns
    ).repartition(3, "doc_id")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo be du"
) -> str:
    """Generate synthetic words mixed with English stop words. Short words recur often and long ones rarely."""
    syllable_list = syllables.split()
    stop_words = ("the", "of", "and", "is")
    synthetic_words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        rng.choice(stop_words) if rng.random() < 0.25 else word
        for word in synthetic_words
    )


def lowered(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def brute_force_components(nodes: Iterable[Hashable], has_edge: Callable) -> dict:
    """Map each node to its connected component by testing every pair."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_ids_by_group(
    ids: Sequence[int | None], groups: Sequence[Hashable]
) -> list[int | None]:
    """Return the minimum non-null id in each row's group."""
    pairs_by_id_desc = sorted(
        (pair for pair in zip(groups, ids) if pair[1] is not None),
        key=lambda pair: -pair[1],
    )
    return list(map(dict(pairs_by_id_desc).get, groups))


def sort_rows(rows: Iterable[Sequence] | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
