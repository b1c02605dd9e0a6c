"""Order-level window reports: running totals, neighbours, ranks and shares.

Orders are derived from the sales lines (one row per order_id).  The
customer-level windows use the balanced operators of
``ledgerlake.operators.windows``: one wholesale customer holds a large share
of all orders, and a plain ``partitionBy(customer_id)`` would give all of it
to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.orders import orders_from_lines
from ledgerlake.operators.windows import ranks, running_sum, with_neighbors
from ledgerlake.tables import read_table

_LINE_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount")

# Orders derived from lines, shared by the SQL statements below.
_SQL_ORDERS = """
WITH orders AS (
  SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_date) AS order_date,
         SUM(total_amount) AS order_total
  FROM order_lines GROUP BY order_id)
"""


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_from_lines(read_table(spark, data_dir, "order_lines", *_LINE_COLUMNS))


def _dated_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir).filter(F.col("customer_id").isNotNull()
                                           & F.col("order_date").isNotNull())


def customer_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each customer's order values in date order; orders on
    the same date share one value."""
    orders = _dated_customer_orders(spark, data_dir)
    out = running_sum(orders, "customer_id", "order_date", "order_total", "running_total")
    return out.select("order_id", "customer_id", "order_date",
                      F.col("order_total").cast("double").alias("order_total"),
                      F.col("running_total").cast("double").alias("running_total"))


CUSTOMER_RUNNING_TOTAL_SQL = _SQL_ORDERS + """
SELECT order_id, customer_id, order_date, CAST(order_total AS DOUBLE) AS order_total,
       CAST(SUM(order_total) OVER (PARTITION BY customer_id ORDER BY order_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""


def order_moving_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each order with the customer's previous and next order (by date,
    then order_id)."""
    orders = _dated_customer_orders(spark, data_dir)
    n = with_neighbors(orders, "customer_id", ["order_date", "order_id"], ["order_total"])
    parts = [F.col("prev_order_total"), F.col("order_total"), F.col("next_order_total")]
    all_null = parts[0].isNull() & parts[1].isNull() & parts[2].isNull()
    total = sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0)))
    return n.select("order_id", "customer_id", "order_date",
                    F.col("order_total").cast("double").alias("order_total"),
                    F.when(all_null, F.lit(None)).otherwise(total).cast("double").alias("moving_sum"))


ORDER_MOVING_SUM_SQL = _SQL_ORDERS + """
SELECT order_id, customer_id, order_date, CAST(order_total AS DOUBLE) AS order_total,
       CAST(SUM(order_total) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
            ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS DOUBLE) AS moving_sum
FROM orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""


def order_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next order date per customer order and days since the
    previous one."""
    orders = _dated_customer_orders(spark, data_dir)
    n = with_neighbors(orders, "customer_id", ["order_date", "order_id"], ["order_date"])
    return n.select("order_id", "customer_id", "order_date", "prev_order_date", "next_order_date",
                    F.datediff("order_date", "prev_order_date").alias("days_since_prev"))


ORDER_GAP_DAYS_SQL = _SQL_ORDERS + """
SELECT order_id, customer_id, order_date, prev_order_date, next_order_date,
       CAST(order_date - prev_order_date AS INTEGER) AS days_since_prev FROM (
  SELECT order_id, customer_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_order_date,
         lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS next_order_date
  FROM orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
"""


def customer_order_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, rank and dense rank of each order among its customer's orders
    by value (largest first, NULL last; position ties by order_id)."""
    orders = (_orders(spark, data_dir).filter(F.col("customer_id").isNotNull())
              .select("order_id", "customer_id",
                      F.col("order_total").cast("double").alias("order_total")))
    r = ranks(orders, "order_total", "order_id", key="customer_id")
    return r.select("order_id", "customer_id", "order_total",
                    F.col("row_number").cast("int"), F.col("rank").cast("int"),
                    F.col("dense_rank").cast("int"))


CUSTOMER_ORDER_RANKS_SQL = _SQL_ORDERS + """
SELECT order_id, customer_id, CAST(order_total AS DOUBLE) AS order_total,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_total DESC NULLS LAST, order_id) AS INTEGER) AS row_number,
  CAST(rank() OVER (PARTITION BY customer_id ORDER BY order_total DESC NULLS LAST) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY order_total DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM orders WHERE customer_id IS NOT NULL
"""


def global_order_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, rank and dense rank of every order by value over the whole
    table, without a single-task window."""
    orders = _orders(spark, data_dir).select(
        "order_id", F.col("order_total").cast("double").alias("order_total"))
    return ranks(orders, "order_total", "order_id")


GLOBAL_ORDER_RANK_SQL = _SQL_ORDERS + """
SELECT order_id, CAST(order_total AS DOUBLE) AS order_total,
  row_number() OVER (ORDER BY order_total DESC NULLS LAST, order_id) AS row_number,
  rank() OVER (ORDER BY order_total DESC NULLS LAST) AS rank,
  dense_rank() OVER (ORDER BY order_total DESC NULLS LAST) AS dense_rank
FROM orders
"""


def order_share_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order beside its customer's total and mean order value, and its
    share of the total.

    Customer totals are a grouped aggregate joined back on customer_id; adaptive
    execution splits the orders of a customer who holds many.
    """
    orders = _orders(spark, data_dir).filter(F.col("customer_id").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.sum("order_total").alias("customer_total"), F.count("order_total").alias("valued"))
    j = orders.join(per_customer, "customer_id")
    share = F.when(F.col("customer_total") != 0,
                   F.col("order_total").cast("double") / F.col("customer_total").cast("double"))
    return j.select("order_id", "customer_id",
                    F.col("order_total").cast("double").alias("order_total"),
                    F.col("customer_total").cast("double").alias("customer_total"),
                    F.try_divide(F.col("customer_total").cast("double"), "valued").alias("customer_avg"),
                    share.alias("share"))


ORDER_SHARE_OF_CUSTOMER_SQL = _SQL_ORDERS + """
SELECT order_id, customer_id, CAST(order_total AS DOUBLE) AS order_total,
       CAST(ct AS DOUBLE) AS customer_total, CAST(ca AS DOUBLE) AS customer_avg,
       CASE WHEN ct <> 0 THEN CAST(order_total AS DOUBLE) / CAST(ct AS DOUBLE) END AS share
FROM (SELECT *, SUM(order_total) OVER (PARTITION BY customer_id) AS ct,
             AVG(order_total) OVER (PARTITION BY customer_id) AS ca
      FROM orders WHERE customer_id IS NOT NULL)
"""
