"""Raw sales routing, validation and cleaning against SQL, plus fixed cases
built here (the text values are made up for the test)."""

import datetime as dt

import pytest

from conftest import check_against_sql
from ledgerlake.plans import raw_sales

CASES = [
    (raw_sales.route_invalid_sales_rows, raw_sales.ROUTE_INVALID_SALES_ROWS_SQL),
    (raw_sales.copy_validate_dry_run, raw_sales.COPY_VALIDATE_DRY_RUN_SQL),
    (raw_sales.sales_transform, raw_sales.SALES_TRANSFORM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_raw_sales_matches_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)


def _raw(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in raw_sales.RAW_COLUMNS))


def test_reasons_in_check_order(spark):
    rows = [
        ("f", None, None, None, None, " ", None, None, None, None),          # empty_row
        ("f", "1", "2", "3", "2024-01-05", "2", "n", "c", None, "1"),        # missing price
        ("f", "1", "2", "3", "2024-01-05", "two", "n", "c", "1.5", "3"),     # not numeric
        ("f", "1", "2", "3", "2025-02-30", "2", "n", "c", "1.5", "3"),       # impossible date
        ("f", "1", "2", "3", "2024-01-05", "0", "n", "c", "1.5", "0"),       # quantity below 1
        ("f", " 1 ", "2", "3", "2024-01-05", " 2 ", "n", "c", "1.50", "3"),  # accepted after trim
    ]
    got = [r.reason for r in raw_sales.route_rows(_raw(spark, rows)).collect()]
    assert got == ["empty_row", "missing_field", "not_numeric", "bad_date", "out_of_range", None]


def test_dead_letters_have_content_ids(spark):
    rows = [("f", "1", "2", "3", "bad", "2", "n", "c", "1.5", "3")] * 2
    routed = raw_sales.route_rows(_raw(spark, rows))
    out = raw_sales.dead_letters(routed, "raw_sales_text", dt.datetime(2025, 1, 1)).collect()
    assert len(out) == 2 and out[0].error_id == out[1].error_id
    assert out[0].severity == "ERROR" and out[0].message == "rejected: bad_date"
    assert '"order_date":"bad"' in out[0].extra


def test_lake_cleaning_rounds_half_even(spark):
    rows = [("a", "1", "2", "3", "2024-01-05 10:00:00", "3.0", " x ", " c ", "0.125", "1"),
            ("b", "1", "2", "3", "2024-01-05", "3", "x", "c", "0.125", "1"),
            ("b", "1", "2", "3", "2024-01-05", "3", "x", "c", "0.125", "1"),
            ("b", "1", "2", "3", "14/06/2025", "3", "x", "c", "1", "1")]
    out = raw_sales.clean_lake_sales(_raw(spark, rows), "r1", dt.datetime(2025, 1, 1)).collect()
    assert len(out) == 2
    assert {r.revenue for r in out} == {0.38}
    assert {r.product_name for r in out} == {"X"}
