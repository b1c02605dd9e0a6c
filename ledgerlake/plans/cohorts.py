"""Customer retention by first-purchase cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.tables import read_table


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cohort (calendar month of a customer's first purchase) and
    each month offset since then: customers of the cohort who bought in that
    month, the cohort size and their share.

    Lines are first reduced to distinct (customer, month) pairs, so a
    customer with many lines is one row per active month before any join.
    """
    lines = read_table(spark, data_dir, "order_lines", "customer_id", "order_date")
    active = (lines.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
                   .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(first, "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
    counts = offsets.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    return (counts.join(sizes, "cohort_month")
                  .select("cohort_month", "months_since", "customers", "cohort_size",
                          (F.col("customers") / F.col("cohort_size")).alias("retention")))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
                FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY cohort_month),
counts AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
                  COUNT(*) AS customers
           FROM active a JOIN first f ON a.customer_id = f.customer_id GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since, c.customers, s.cohort_size, c.customers / s.cohort_size AS retention
FROM counts c JOIN sizes s ON c.cohort_month = s.cohort_month
"""
