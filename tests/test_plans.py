"""Physical plan properties: pruned scans, no single-task exchanges in the
balanced reports, and top-n pushed below the shuffle."""

import pytest

from ledgerlake.plans import sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = sales.top_products(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:bigint,quantity:int>" in plan or \
        "struct<product_id:bigint,quantity:int>" in plan
