from hashlib import sha256

from askline.llm.exact_dedup import drop_duplicates, mark_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, lowered

LONG_TEXT = "word " * 200_000
ROWS = [
    *((doc_id, "HOT text" if doc_id % 2 else "hot TEXT") for doc_id in range(400)),
    *((doc_id, f"Text {doc_id // 2}") for doc_id in range(400, 1_200)),
    *enumerate(
        ["école", "École", "a b", "a  b", LONG_TEXT, LONG_TEXT, LONG_TEXT + "!"],
        start=2_000,
    ),
    (None, "hot text"),
    *EDGE_CASE_ROWS,
]


def expected() -> list[tuple]:
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(sha256(lowered(text).encode()).hexdigest(), []).append(doc_id)
    max_ids = {
        digest: max(set(ids) - {None}, default=None) for digest, ids in groups.items()
    }
    return [
        (n, max_ids[digest], len(ids), n == max_ids[digest], digest)
        for digest, ids in groups.items()
        for n in ids
    ]


def test_mark_duplicates_matches_reference(spark, capsys):
    marked_df = mark_duplicates(documents(spark, ROWS))
    assert sort_rows(marked_df) == sort_rows(expected())
    marked_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_drop_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    df = documents(spark, ROWS)
    deduped_df = drop_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sort_rows(deduped_df.select("doc_id")) == sort_rows(
        row[:1] for row in set(expected()) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_duplicates(documents(spark, [])).isEmpty()
        and drop_duplicates(documents(spark, [])).isEmpty()
    )
