"""Reconcile the order feed's files with what the load audit says about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.tables import read_table


def feed_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file of the feed or the audit: its rows, the rows of the latest
    successful load, and whether it is loaded, pending, failed, missing or loaded with
    another count."""
    files = (read_table(spark, data_dir, "order_feed", "source_file").groupBy(F.col("source_file").alias("file_name"))
             .agg(F.count(F.lit(1)).alias("rows")))
    # NULL sorts before every count in a struct.
    success = F.when(F.col("status") == "SUCCESS", F.struct("loaded_at", "row_count"))
    audits = (read_table(spark, data_dir, "load_audit").groupBy("file_name")
              .agg(F.max(success).alias("success"), F.count(F.lit(1)).alias("attempts")))
    file_rows, audited = F.coalesce("rows", F.lit(0)), F.col("success.row_count")
    state = (F.when(F.col("attempts").isNull(), "pending").when(F.col("success").isNull(), "failed")
              .when(file_rows == 0, "missing").when(audited.eqNullSafe(file_rows), "loaded").otherwise("mismatch"))
    return files.join(audits, "file_name", "full").select(
        "file_name", file_rows.alias("file_rows"), audited.alias("audited_rows"), state.alias("state"))


FEED_LOAD_RECONCILIATION_SQL = """
WITH files AS (SELECT source_file AS file_name, COUNT(*) AS n FROM order_feed GROUP BY 1),
latest AS (
  SELECT file_name, row_count FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC, row_count DESC NULLS LAST) AS nth
    FROM load_audit WHERE status = 'SUCCESS') WHERE nth = 1),
names AS (SELECT file_name FROM files UNION SELECT file_name FROM load_audit)
SELECT file_name, COALESCE(f.n, 0) AS file_rows, l.row_count AS audited_rows,
       CASE WHEN file_name NOT IN (SELECT file_name FROM load_audit) THEN 'pending'
            WHEN file_name NOT IN (SELECT file_name FROM latest) THEN 'failed' WHEN f.n IS NULL THEN 'missing'
            WHEN l.row_count IS DISTINCT FROM f.n THEN 'mismatch' ELSE 'loaded' END AS state
FROM names LEFT JOIN files f USING (file_name) LEFT JOIN latest l USING (file_name)
"""
