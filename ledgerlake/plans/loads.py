"""Incremental extracts and partitioned writes.

State that must survive between runs (high-water marks, load history) lives
in small Parquet control tables.  Data is always written before the state
that records it, so a failed run leaves the state as it was and the retry
repeats the same batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_utc_timestamp
from ledgerlake.session import workspace
from ledgerlake.tables import read_if_written, read_table

MARK_SCHEMA = "table_name string, mark timestamp, saved_at timestamp"


class HighWaterMark:
    """The saved high-water mark of one source table in a control table."""

    def __init__(self, spark: SparkSession, control_dir: str, table_name: str):
        self.spark, self.control_dir, self.table_name = spark, control_dir, table_name

    def read(self) -> dt.datetime | None:
        marks = read_if_written(self.spark, self.control_dir, MARK_SCHEMA)
        row = (marks.filter(F.col("table_name") == self.table_name)
                    .agg(F.max_by("mark", "saved_at").alias("mark")).first())
        return row.mark if row else None

    def save(self, mark: dt.datetime) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(self.table_name, mark, now)], MARK_SCHEMA) \
            .write.mode("append").parquet(self.control_dir)


def changed_since(df: DataFrame, ts: F.Column, mark: dt.datetime | None) -> DataFrame:
    """Rows whose change time is strictly after ``mark``; with no mark every
    row (a full load)."""
    if mark is None:
        return df
    return df.filter(ts > F.lit(mark).cast("timestamp"))


def incremental_extract(source: DataFrame, ts: F.Column, hwm: HighWaterMark, batch_dir: str
                        ) -> DataFrame:
    """Extract rows changed after the saved mark, write them, then advance
    the mark to the largest change time written (an empty batch keeps it)."""
    mark = hwm.read()
    batch = changed_since(source, ts, mark)
    batch.withColumn("_changed_at", ts).write.mode("errorifexists").parquet(batch_dir)
    written = source.sparkSession.read.parquet(batch_dir)
    new_mark = written.agg(F.max("_changed_at")).first()[0]
    if new_mark is not None:
        hwm.save(new_mark)
    return written.drop("_changed_at")


def txn_updated_at(col: str = "updated_at") -> F.Column:
    """Payment change time from 'yyyy-MM-dd HH:mm' or 'yyyy-MM-dd HH:mm:ss' (UTC)."""
    return parse_utc_timestamp(col, "yyyy-MM-dd HH:mm[:ss]")


def watermark_incremental_txns(spark: SparkSession, data_dir: str,
                               mark: dt.datetime | None = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc),
                               control_dir: str | None = None) -> DataFrame:
    """Payments changed after the high-water mark; the mark is saved in the
    control table only after the batch is written.  ``mark=None`` with an
    empty control table is a full load."""
    root = workspace(spark, "txn_extract")
    control_dir = control_dir or f"{root}/control"
    hwm = HighWaterMark(spark, control_dir, "payment_txns")
    if mark is not None and hwm.read() is None:
        hwm.save(mark)
    source = read_table(spark, data_dir, "payment_txns")
    return incremental_extract(source, txn_updated_at(), hwm, f"{root}/batch={uuid.uuid4().hex}")


WATERMARK_INCREMENTAL_TXNS_SQL = """
SELECT * FROM payment_txns
WHERE COALESCE(TRY_STRPTIME(updated_at, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(updated_at, '%Y-%m-%d %H:%M'))
      > TIMESTAMP '2025-07-01 00:00:00'
"""


def write_by_month(df: DataFrame, out_dir: str, date_col: str = "order_date") -> None:
    """Write ``df`` as Parquet with one folder per month of ``date_col``
    ('yyyy-MM'); only the months present are replaced (dynamic partition
    overwrite), rows without a date are not written.  Rows meet by month, and
    adaptive execution splits large months over several tasks."""
    (df.filter(F.col(date_col).isNotNull())
       .withColumn("month", F.date_format(date_col, "yyyy-MM"))
       .hint("rebalance", "month")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("month").parquet(out_dir))


def partitioned_sales_export(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Sales lines exported with one folder per order month, read back."""
    out_dir = out_dir or workspace(spark, "sales_export")
    write_by_month(read_table(spark, data_dir, "order_lines"), out_dir)
    cols = ["source_file", "order_id", "customer_id", "product_id", "order_date", "quantity",
            "product_name", "category", "price", "total_amount", "month"]
    return spark.read.parquet(out_dir).select(*cols)


PARTITIONED_SALES_EXPORT_SQL = """
SELECT *, strftime(order_date, '%Y-%m') AS month FROM order_lines WHERE order_date IS NOT NULL
"""


def write_snapshot(df: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write ``df`` under the folder of ``run_id``; other runs' folders are
    never touched, and writing the same run id again replaces only it."""
    (df.withColumn("run_id", F.lit(run_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("run_id").parquet(root))
    # With the schema given, an id of digits stays text.
    schema = df.withColumn("run_id", F.lit(run_id)).schema
    return df.sparkSession.read.schema(schema).parquet(root).filter(F.col("run_id") == run_id)


def run_stamped_snapshot(spark: SparkSession, data_dir: str, run_id: str | None = None,
                         root: str | None = None) -> DataFrame:
    """Snapshot of the payments table under its own run id, read back."""
    root = root or workspace(spark, "payment_snapshots")
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    snap = write_snapshot(read_table(spark, data_dir, "payment_txns"), root, run_id)
    cols = ["txn_id", "order_id", "customer_id", "payment", "amount", "status", "created_at",
            "updated_at", "run_id"]
    return snap.select(*cols)
