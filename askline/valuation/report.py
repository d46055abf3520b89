"""The downloadable valuation report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.operators.frames import select_columns, union


def report_lines(estimates: DataFrame, comparables: DataFrame) -> DataFrame:
    """Return each subject's estimate as line 0, plus one line per comparable, identified by ``source_order``."""
    shared_columns = (
        "area_sqm",
        "bedrooms_num",
        "bathrooms_num",
        "town",
        "district",
        "submarket_or_compound",
    )
    subject_lines = estimates.selectExpr(
        "subject_id",
        "0 AS line_no",
        "'Subject Property' AS row_type",
        "BIGINT(NULL) AS source_order",
        "format_string('Valuation for %s in %s, %s', property_type, district, town) AS title",
        "predicted_price AS price",
        *shared_columns,
        "1D AS similarity_score",
        "'' AS detail_url",
    )
    comparable_lines = select_columns(
        comparables,
        "subject_id",
        "source_order",
        "title",
        *shared_columns,
        "similarity_score",
        "detail_url",
        line_no="int(list_rank)",
        row_type="'Comparable Listing'",
        price="price_egp",
    )
    return union([subject_lines, comparable_lines])
