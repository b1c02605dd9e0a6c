"""Loads on small inputs, made up for the tests, that ordinary data rarely has."""

from __future__ import annotations

import gzip
import os
import shutil

from ledgerlake.plans.loads import write_snapshot
from ledgerlake.plans.order_docs import multi_source_ingest
from ledgerlake.sinks.versioned import publish


def test_other_sources_load_when_one_is_missing_or_empty(spark, small_dir, tmp_path):
    shutil.copy(os.path.join(small_dir, "payment_txns.parquet"), tmp_path / "payment_txns.parquet")
    docs = spark.read.parquet(os.path.join(small_dir, "order_docs.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "order_docs.parquet"))
    rows = {r["source"]: (r["rows_in"], r["rows_out"]) for r in
            multi_source_ingest(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()}
    assert set(rows) == {"api", "database"}
    assert rows["api"] == (0, 0) and rows["database"][0] > 0


def test_readers_see_new_columns_of_a_published_table(spark, tmp_path):
    frame = spark.createDataFrame([(1,)], "a int")
    publish(frame, str(tmp_path), "edge_published")
    publish(frame.selectExpr("a", "'x' as b"), str(tmp_path), "edge_published")
    assert [tuple(r) for r in spark.table("edge_published").collect()] == [(1, "x")]
    spark.sql("DROP TABLE edge_published")


def test_run_ids_of_digits_stay_text(spark, tmp_path):
    frame = spark.createDataFrame([(1,)], "a int")
    assert write_snapshot(frame, str(tmp_path / "s"), "0020250101").first()["run_id"] == "0020250101"
