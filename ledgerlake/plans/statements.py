"""Monthly account statements of customers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_lower
from ledgerlake.plans import sql_text
from ledgerlake.session import workspace
from ledgerlake.sinks.copartitioned import write_by_key
from ledgerlake.tables import read_table

MONEY = "decimal(38,2)"
BUCKETS = 64


def completed_payments(payments: DataFrame) -> DataFrame:
    """Completed payments, each once: txn_id, customer_id, paid_on and amount in cents'
    precision (NULL if it is no number)."""
    amount = F.when(~F.isnan("amount") & (F.abs("amount") != float("inf")), F.col("amount"))
    return (payments.dropDuplicates(["txn_id"]).where(clean_lower("status") == "completed")
                    # As text, the double keeps the digits it was written with.
                    .select("txn_id", "customer_id", F.try_to_date("created_at", "yyyy-MM-dd").alias("paid_on"),
                            F.round(amount.cast("string").try_cast("decimal(38,10)"), 2).cast(MONEY).alias("amount"))
                    .where(F.col("paid_on").isNotNull()))


def customer_account_statement(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               buckets: int = BUCKETS) -> DataFrame:
    """Opening balance, charges, payments and closing balance per customer and month.

    Sales lines and payments are first stored in ``out_dir`` alike by customer, for
    further joins, as the catalog tables ``sales_by_customer_<run>`` and
    ``payments_by_customer_<run>``.  The statement itself sums both to one row per
    customer and month before they meet, so a customer with very many lines is no
    larger than others.
    """
    out_dir, run = out_dir or workspace(spark, "account_statement"), uuid.uuid4().hex
    charges = read_table(spark, data_dir, "order_lines").where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    payments = completed_payments(read_table(spark, data_dir, "payment_txns"))
    write_by_key(charges, f"sales_by_customer_{run}", f"{out_dir}/sales", "customer_id", buckets)
    write_by_key(payments, f"payments_by_customer_{run}", f"{out_dir}/payments", "customer_id", buckets)
    stored = [spark.read.parquet(f"{out_dir}/{name}") for name in ("sales", "payments")]
    entries = (stored[0].select("customer_id", F.trunc("order_date", "month").alias("month"),
                                F.col("total_amount").cast(MONEY).alias("charge"), F.lit(None).cast(MONEY).alias("payment"))
               .unionByName(stored[1].select("customer_id", F.trunc("paid_on", "month").alias("month"),
                                             F.lit(None).cast(MONEY).alias("charge"), F.col("amount").alias("payment"))))
    months = entries.groupBy("customer_id", "month").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(name) for c, name in (("charge", "charged"), ("payment", "paid"))))
    so_far = Window.partitionBy("customer_id").orderBy("month")
    closing = F.sum(F.col("charged") - F.col("paid")).over(so_far).cast(MONEY)
    return months.withColumn("closing_balance", closing).select(
        "customer_id", "month",
        (F.col("closing_balance") - F.col("charged") + F.col("paid")).cast(MONEY).alias("opening_balance"),
        "charged", "paid", "closing_balance")


CUSTOMER_ACCOUNT_STATEMENT_SQL = f"""
WITH payments AS (
  SELECT customer_id, TRY_STRPTIME(created_at, '%Y-%m-%d')::DATE AS day,
         CASE WHEN isfinite(amount) THEN CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) END AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id) AS nth FROM payment_txns)
  WHERE nth = 1 AND {sql_text.clean_lower('status')} = 'completed'),
entries AS (
  SELECT customer_id, order_date AS day, total_amount AS charge, NULL AS payment FROM order_lines
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  UNION ALL SELECT customer_id, day, NULL, amount FROM payments WHERE day IS NOT NULL),
months AS (
  SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, COALESCE(SUM(charge), 0) AS charged,
         COALESCE(SUM(payment), 0) AS paid
  FROM entries GROUP BY 1, 2)
SELECT customer_id, month, SUM(charged - paid) OVER w - charged + paid AS opening_balance, charged, paid,
       SUM(charged - paid) OVER w AS closing_balance
FROM months WINDOW w AS (PARTITION BY customer_id ORDER BY month)
"""
