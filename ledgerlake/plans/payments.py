"""Payment reports and table changes: unmatched payments, amount statistics,
per-method summary, status updates, purges and null profiles."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_date
from ledgerlake.functions.text import strip_space
from ledgerlake.operators.windows import row_numbers
from ledgerlake.plans import sql_text
from ledgerlake.session import workspace
from ledgerlake.sinks.versioned import publish
from ledgerlake.tables import read_table

PAYMENT_COLUMNS = ("txn_id", "order_id", "customer_id", "payment", "amount", "status",
                   "created_at", "updated_at")


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_txns", *PAYMENT_COLUMNS)


def payments_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows whose order_id occurs in no sales line (repeats kept)."""
    orders = read_table(spark, data_dir, "order_lines", "order_id").distinct()
    return _payments(spark, data_dir).join(orders, "order_id", "left_anti").select(*PAYMENT_COLUMNS)


PAYMENTS_WITHOUT_ORDER_SQL = """
SELECT * FROM payment_txns p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = p.order_id)
"""


def describe(values: DataFrame, column: str, quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quantiles and max of
    the non-NULL values of ``column``.

    Exact quantiles need the value at given ranks.  Instead of collecting all
    values into one task (``percentile``), the values are numbered with the
    range-partitioned ``row_numbers`` operator and only the rows at the needed ranks
    are picked, in the same pass as the other statistics.
    """
    v = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = v.count()
    # The second column spreads equal amounts over slices.
    ranked = row_numbers(v.withColumn("_tie", F.monotonically_increasing_id()), [F.col("v"), F.col("_tie")])
    stats = [F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
             F.stddev_samp("v").alias("std"), F.min("v").alias("min")]
    for q in quantiles:
        h = q * (n - 1) if n else 0.0
        lo, hi = math.floor(h) + 1, math.ceil(h) + 1
        at_lo = F.max(F.when(F.col("row_number") == lo, F.col("v")))
        at_hi = F.max(F.when(F.col("row_number") == hi, F.col("v")))
        stats.append((at_lo + F.lit(h - math.floor(h)) * (at_hi - at_lo)).alias(f"q{int(q * 100)}"))
    stats.append(F.max("v").alias("max"))
    return ranked.agg(*stats)


def payment_amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of payment amounts."""
    return describe(_payments(spark, data_dir), "amount")


PAYMENT_AMOUNT_DESCRIBE_SQL = """
SELECT COUNT(amount) AS count, AVG(amount) AS mean, STDDEV_SAMP(amount) AS std, MIN(amount) AS min,
       quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS q50,
       quantile_cont(amount, 0.75) AS q75, MAX(amount) AS max
FROM payment_txns
"""


def payment_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned payment method: transactions, completed amount, refunds and
    failures."""
    p = _payments(spark, data_dir)
    status = F.lower(strip_space("status"))
    return (p.groupBy(F.lower(strip_space("payment")).alias("payment"))
             .agg(F.count(F.lit(1)).alias("txns"),
                  F.sum(F.when(status == "completed", F.col("amount"))).alias("completed_amount"),
                  F.count_if(status == "refunded").alias("refunded"),
                  F.count_if(status == "failed").alias("failed")))


PAYMENT_METHOD_SUMMARY_SQL = f"""
SELECT lower({sql_text.strip('payment')}) AS payment, COUNT(*) AS txns,
       SUM(CASE WHEN lower({sql_text.strip('status')}) = 'completed' THEN amount END) AS completed_amount,
       COUNT(*) FILTER (WHERE lower({sql_text.strip('status')}) = 'refunded') AS refunded,
       COUNT(*) FILTER (WHERE lower({sql_text.strip('status')}) = 'failed') AS failed
FROM payment_txns GROUP BY 1
"""


def cancel_old_pending(payments: DataFrame, before: dt.date) -> DataFrame:
    """UPDATE ... SET status = 'cancelled' WHERE status is pending and
    created before ``before``; a NULL condition leaves the row alone."""
    cond = F.coalesce((F.lower(strip_space("status")) == "pending")
                      & (parse_date("created_at") < F.lit(before)), F.lit(False))
    return payments.select(*[F.when(cond, F.lit("cancelled")).otherwise(F.col(c)).alias(c)
                             if c == "status" else F.col(c) for c in payments.columns],
                           cond.alias("changed"))


def payment_status_update(spark: SparkSession, data_dir: str,
                          before: dt.date = dt.date(2025, 1, 1),
                          table_root: str | None = None) -> DataFrame:
    """Mark old pending payments as cancelled, write the table as a new version
    and switch readers of ``payment_txns_current`` to it."""
    table_root = table_root or workspace(spark, "payment_txns")
    updated = cancel_old_pending(_payments(spark, data_dir), before)
    return publish(updated, table_root, "payment_txns_updated")


PAYMENT_STATUS_UPDATE_SQL = f"""
SELECT txn_id, order_id, customer_id, payment, amount,
       CASE WHEN c THEN 'cancelled' ELSE status END AS status, created_at, updated_at, c AS changed
FROM (SELECT *, COALESCE(lower({sql_text.strip('status')}) = 'pending'
                         AND TRY_STRPTIME(created_at, '%Y-%m-%d')::DATE < DATE '2025-01-01', false) AS c
      FROM payment_txns)
"""


def purge_failed(payments: DataFrame, max_amount: float = 1_000_000) -> DataFrame:
    """DELETE ... WHERE status is failed OR amount > ``max_amount``: rows where
    the condition is true go; false or unknown (NULL) stay."""
    cond = (F.lower(strip_space("status")) == "failed") | (F.col("amount") > F.lit(max_amount))
    return payments.filter(~F.coalesce(cond, F.lit(False)))


def failed_payment_purge(spark: SparkSession, data_dir: str, table_root: str | None = None
                         ) -> DataFrame:
    """Delete failed and implausibly large payments into a new table version."""
    table_root = table_root or workspace(spark, "payment_txns")
    return publish(purge_failed(_payments(spark, data_dir)), table_root, "payment_txns_purged")


FAILED_PAYMENT_PURGE_SQL = f"""
SELECT * FROM payment_txns
WHERE NOT COALESCE(lower({sql_text.strip('status')}) = 'failed' OR amount > 1000000, false)
"""


# Tables and columns covered by the null profile.
PROFILED_TABLES = {
    "order_lines": ["source_file", "order_id", "customer_id", "product_id", "order_date",
                    "quantity", "product_name", "category", "price", "total_amount"],
    "shop_customers": ["customer_id", "customer_code", "name", "email", "phone", "age", "city",
                       "state", "country", "signup_date", "updated_at"],
    "payment_txns": list(PAYMENT_COLUMNS),
}


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count per column in one aggregate (a single scan), unpivoted to
    one row per column."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot("_rows", df.columns, "column_name", "null_count")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "null_count",
                       (F.col("null_count") > 0).alias("has_nulls"), F.col("_rows").alias("rows"))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the sales, customer and payment
    tables (empty text is not missing)."""
    parts = [null_profile(read_table(spark, data_dir, t), t) for t in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) > 0 AS has_nulls, COUNT(*) AS rows FROM {t}"
    for t, cols in PROFILED_TABLES.items() for c in cols)


def payment_reconciliation(spark: SparkSession, data_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Per order, the sales-line total beside completed and refunded payment
    amounts, with a reconciliation status.

    Payment copies (same txn_id) count once.  status: 'no_sales' when the
    order has no sales lines, 'unpaid' without a completed payment, else
    'paid' when completed payments equal the line total within
    ``tolerance``, 'unknown_total' when no line has a total, 'underpaid' or
    'overpaid' otherwise.  Both sides are reduced to one row per order before
    the full outer join."""
    lines = read_table(spark, data_dir, "order_lines", "order_id", "total_amount")
    per_order = lines.groupBy("order_id").agg(F.sum("total_amount").alias("line_total"),
                                              F.count(F.lit(1)).alias("lines"))
    txns = _payments(spark, data_dir).dropDuplicates(["txn_id"])
    status = F.lower(strip_space("status"))
    paid = txns.groupBy("order_id").agg(
        F.sum(F.when(status == "completed", F.col("amount"))).alias("paid"),
        F.sum(F.when(status == "refunded", F.col("amount"))).alias("refunded"),
        F.count(F.lit(1)).alias("payments"))
    j = per_order.join(paid, "order_id", "full")
    total = F.col("line_total").cast("double")
    diff = F.col("paid") - total
    result = (F.when(F.col("lines").isNull(), "no_sales")
               .when(F.col("paid").isNull(), "unpaid")
               .when(total.isNull(), "unknown_total")
               .when(F.abs(diff) <= tolerance, "paid")
               .when(diff < 0, "underpaid")
               .otherwise("overpaid"))
    return j.select("order_id", total.alias("line_total"), "paid", "refunded",
                    F.coalesce(F.col("payments"), F.lit(0)).alias("payments"), result.alias("status"))


PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT order_id, SUM(total_amount) AS line_total, COUNT(*) AS lines FROM order_lines GROUP BY order_id),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id) AS rn FROM payment_txns) WHERE rn = 1),
p AS (SELECT order_id,
             SUM(CASE WHEN lower({sql_text.strip('status')}) = 'completed' THEN amount END) AS paid,
             SUM(CASE WHEN lower({sql_text.strip('status')}) = 'refunded' THEN amount END) AS refunded,
             COUNT(*) AS payments
      FROM t GROUP BY order_id)
SELECT COALESCE(o.order_id, p.order_id) AS order_id, CAST(o.line_total AS DOUBLE) AS line_total, p.paid, p.refunded,
       COALESCE(p.payments, 0) AS payments,
       CASE WHEN o.lines IS NULL THEN 'no_sales' WHEN p.paid IS NULL THEN 'unpaid'
            WHEN o.line_total IS NULL THEN 'unknown_total'
            WHEN abs(p.paid - CAST(o.line_total AS DOUBLE)) <= 0.005 THEN 'paid'
            WHEN p.paid - CAST(o.line_total AS DOUBLE) < 0 THEN 'underpaid' ELSE 'overpaid' END AS status
FROM o FULL OUTER JOIN p ON o.order_id = p.order_id
"""
