"""Streams equal their batch counterparts, across restarts (input files are
written here from small frames)."""

import datetime as dt
import os

from pyspark.sql import functions as F
from ledgerlake.streaming.failure_alarm import run_failure_alarm_stream
from ledgerlake.streaming.feed_ingest import run_feed_stream


def _ts(h):
    return None if h is None else dt.datetime(2024, 1, 1, h)


def _write_file(path, rows, mtime):
    with open(path, "w") as fh:
        fh.write("order_id,customer_code,customer_name,product,category,quantity,amount,updated_at\n")
        for r in rows:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")
    os.utime(path, (mtime, mtime))


FILES = {
    "orders_01.csv": [(1, "C1", "a", "p", "c", 1, "1.00", "2024-01-01T05:00:00Z"),
                      (2, "C2", "b", "p", "c", 1, "2.00", None)],
    "orders_02.csv": [(1, "C1", "a", "q", "c", 2, "1.50", "2024-01-01T07:00:00Z"),
                      (2, "C2", "b", "q", "c", 2, "2.50", "2024-01-01T09:00:00Z"),
                      (3, "C3", "c", "p", "c", 1, "3.00", "2024-01-01T01:00:00Z")],
    "orders_03.csv": [(1, "C1", "a", "r", "c", 3, "0.50", "2024-01-01T07:00:00Z"),
                      (3, "C3", "c", "q", "c", 1, "9.00", "2024-01-01T00:30:00Z"),
                      (4, "C4", "d", "p", "c", 4, "4.00", "2024-01-01T03:00:00Z")],
    "orders_04.csv": [(4, "C4", "d", "q", "c", 5, "5.00", "2024-01-01T03:00:01Z"),
                      (4, "C4", "d", "z", "c", 6, "6.00", "2024-01-01T03:00:01Z")],
}


def test_alarm_takes_many_small_files_in_one_micro_batch(spark, tmp_path):
    schema = "run_id string, step string, status string, started_at timestamp, logged_at timestamp"
    source, watch, out = (str(tmp_path / d) for d in ("source", "watch", "out"))
    os.makedirs(watch)
    for i in range(6):
        at = dt.datetime(2024, 1, 1, i)
        rows = [(f"r{i}", "load", "failure", at, at + dt.timedelta(minutes=m)) for m in (1, 2)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/{i}")
        part = next(f for f in os.listdir(f"{source}/{i}") if f.endswith(".parquet"))
        os.rename(f"{source}/{i}/{part}", f"{watch}/{i}.parquet")
        os.utime(f"{watch}/{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = run_failure_alarm_stream(spark, watch, schema, str(tmp_path / "ckpt"), out)
    assert sorted((r.window_start.hour, r.failures) for r in got.collect()) == [(i, 1) for i in range(6)]
    # One micro-batch with the files, one that only moves the watermark.
    assert len([d for d in os.listdir(f"{out}/updates") if d.startswith("batch_id=")]) <= 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
