"""Check that every query with an SQL definition returns the same result as that reference SQL."""

import importlib
import inspect
import pkgutil
import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from askline import queries
from askline.queries import definitions
from tests.comparison import assert_same_table, run_reference_sql

QUERY_MODULES = [
    importlib.import_module(info.name)
    for info in pkgutil.iter_modules(queries.__path__, "askline.queries.")
]
SQL_DEFINED_QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if name in definitions.available() and query.__module__ == module.__name__
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# Together, these queries cover every operator with a separate code path for large tables.
SIZE_SENSITIVE_QUERIES = [
    "market_run_with_baseline",
    "valuation_report",
    "filtered_price_boxes",
    "encode_categories",
]
# Together, these queries read every column of the raw listings.
WHOLE_ROW_QUERIES = [
    "inspect_raw_listings",
    "issue_inventory",
    "repost_components",
    "market_run_with_baseline",
]


@pytest.fixture(scope="module")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    """The smallest scrape, deliberately corrupted: nulls in every column, repeated rows and repeated keys."""
    rng = random.Random(1)
    raw_table = pq.read_table(f"{tiny_dir}/raw_listings.parquet").drop_columns(
        "source_order"
    )
    masked_columns = [
        pc.if_else([rng.random() < 0.03 for _ in column], None, column)
        for column in raw_table.columns
    ]
    dirty_table = pa.table(masked_columns, raw_table.column_names).take(
        [*range(len(raw_table)), *rng.choices(range(20), k=60)]
    )
    output_dir = tmp_path_factory.mktemp("odd")
    source_order = pa.array(range(2**40, 2**40 + 3 * len(dirty_table), 3))
    pq.write_table(
        dirty_table.add_column(0, "source_order", source_order),
        output_dir / "raw_listings.parquet",
    )
    return str(output_dir)


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_reference_sql(spark, small_dir, name, capsys):
    result = SQL_DEFINED_QUERIES[name](spark, small_dir)
    assert_same_table(result.toArrow(), run_reference_sql(name, small_dir))
    result.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", SIZE_SENSITIVE_QUERIES)
def test_query_matches_reference_sql_above_single_task_limits(
    spark, tiny_dir, tight_limits, name
):
    assert_same_table(
        SQL_DEFINED_QUERIES[name](spark, tiny_dir).toArrow(),
        run_reference_sql(name, tiny_dir),
    )


@pytest.mark.parametrize("name", WHOLE_ROW_QUERIES)
def test_query_matches_reference_sql_on_dirty_data(
    spark, odd_dir, name, monkeypatch, capsys
):
    """Also check the plan of every intermediate DataFrame that is checkpointed or written."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or original_write(df))
    )
    assert_same_table(
        SQL_DEFINED_QUERIES[name](spark, odd_dir).toArrow(),
        run_reference_sql(name, odd_dir),
    )
    plans = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


def test_cleaning_is_one_scan_with_pushed_filters_and_pruned_columns(
    spark, tiny_dir, capsys
):
    SQL_DEFINED_QUERIES["location_labels"](spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(price_egp,0.0)" in plan and "In(property_type" in plan
    assert "Exchange" not in plan and "agent_email" not in plan
