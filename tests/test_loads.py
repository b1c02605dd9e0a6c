"""Incremental extract, partitioned export and snapshots: SQL results,
idempotence and untouched partitions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql
from ledgerlake.plans import loads


def test_watermark_extract_matches_sql(spark, data_dir):
    check_against_sql(spark, data_dir, loads.watermark_incremental_txns, loads.WATERMARK_INCREMENTAL_TXNS_SQL)


def test_export_matches_sql(spark, data_dir):
    df = loads.partitioned_sales_export(spark, data_dir)
    from conftest import duck_for, assert_same_rows
    expected = duck_for(data_dir).execute(loads.PARTITIONED_SALES_EXPORT_SQL).df()
    assert_same_rows(df, expected)


def test_marks_advance_and_batches_add_up(spark, small_dir, tmp_path):
    source = spark.read.parquet(f"{small_dir}/payment_txns.parquet")
    hwm = loads.HighWaterMark(spark, str(tmp_path / "control"), "payment_txns")
    ts = loads.txn_updated_at()
    first = loads.incremental_extract(source.filter(ts < F.lit("2025-01-01").cast("timestamp")), ts, hwm,
                                      str(tmp_path / "b1"))
    second = loads.incremental_extract(source, ts, hwm, str(tmp_path / "b2"))
    third = loads.incremental_extract(source, ts, hwm, str(tmp_path / "b3"))
    assert third.count() == 0
    total = source.filter(ts.isNotNull()).count()
    assert first.count() + second.count() == total


def test_rewrite_replaces_only_present_months(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    out = str(tmp_path / "export")
    loads.write_by_month(lines, out)
    before = {d: sorted(os.listdir(os.path.join(out, d))) for d in os.listdir(out) if d.startswith("month=")}
    one_month = lines.filter(F.date_format("order_date", "yyyy-MM") == "2024-03").limit(5)
    loads.write_by_month(one_month, out)
    after = {d: sorted(os.listdir(os.path.join(out, d))) for d in os.listdir(out) if d.startswith("month=")}
    assert set(before) == set(after)
    changed = [d for d in before if before[d] != after[d]]
    assert changed == ["month=2024-03"]
    assert spark.read.parquet(out).filter(F.col("month") == "2024-03").count() == 5
    plan = spark.read.parquet(out).filter(F.col("month") == "2024-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_snapshots_leave_other_runs_alone(spark, small_dir, tmp_path):
    root = str(tmp_path / "snap")
    a = loads.run_stamped_snapshot(spark, small_dir, run_id="a", root=root).count()
    files_a = sorted(os.listdir(os.path.join(root, "run_id=a")))
    loads.run_stamped_snapshot(spark, small_dir, run_id="b", root=root)
    loads.run_stamped_snapshot(spark, small_dir, run_id="b", root=root)
    assert sorted(os.listdir(os.path.join(root, "run_id=a"))) == files_a
    assert spark.read.parquet(root).filter(F.col("run_id") == "b").count() == a
