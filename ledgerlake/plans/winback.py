"""Win-back list: customers who bought before, but not lately."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_upper
from ledgerlake.operators.latest import first_per_key
from ledgerlake.plans import sql_text
from ledgerlake.tables import read_table

SINCE = dt.date(2025, 7, 1)


def lapsed_customers(spark: SparkSession, data_dir: str, since: dt.date = SINCE) -> DataFrame:
    """Customers with a purchase before ``since`` and none from then on, with contact
    details, last purchase and the category of most of their orders."""
    dated = read_table(spark, data_dir, "order_lines", "customer_id", "order_id", "order_date", "category").where(
        "customer_id IS NOT NULL AND order_date IS NOT NULL")
    buyers = dated.groupBy("customer_id").agg(F.max("order_date").alias("last_purchase"))
    lapsed = buyers.where(F.col("last_purchase") < F.lit(since))
    orders = (dated.join(lapsed, "customer_id", "left_semi")
                   .withColumn("category", clean_upper("category")).where(F.col("category").isNotNull())
                   .groupBy("customer_id", "category").agg(F.count_distinct("order_id").alias("orders")))
    favourites = first_per_key(orders, ["customer_id"], [F.col("orders").desc(), F.col("category")])
    records = first_per_key(
        read_table(spark, data_dir, "shop_customers", "customer_id", "name", "email", "phone", "updated_at"),
        ["customer_id"], [F.col("updated_at").desc_nulls_last(),
                          *(F.col(c).asc_nulls_last() for c in ("name", "email", "phone"))])
    return (records.join(lapsed, "customer_id").join(favourites, "customer_id", "left")
                   .select("customer_id", "name", "email", "phone", "last_purchase",
                           F.col("category").alias("favourite_category")))


LAPSED_CUSTOMERS_SQL = f"""
WITH dated AS (
  SELECT customer_id, order_id, order_date, {sql_text.clean_upper('category')} AS category
  FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
favourites AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, category) AS nth FROM (
    SELECT customer_id, category, COUNT(DISTINCT order_id) AS n FROM dated WHERE category IS NOT NULL GROUP BY 1, 2)),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name NULLS LAST, email NULLS LAST,
           phone NULLS LAST) AS nth FROM shop_customers)
SELECT c.customer_id, c.name, c.email, c.phone,
       (SELECT MAX(order_date) FROM dated d WHERE d.customer_id = c.customer_id) AS last_purchase,
       f.category AS favourite_category
FROM latest c LEFT JOIN favourites f ON f.customer_id = c.customer_id AND f.nth = 1
WHERE c.nth = 1 AND c.customer_id IN (SELECT customer_id FROM dated WHERE order_date < DATE '2025-07-01')
  AND c.customer_id NOT IN (SELECT customer_id FROM dated WHERE order_date >= DATE '2025-07-01')
"""
