"""Customers as they were: the history dimension and sales lines joined to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.asof import as_of
from ledgerlake.operators.latest import first_per_key
from ledgerlake.operators.windows import with_neighbors
from ledgerlake.session import workspace
from ledgerlake.tables import read_table

DETAILS = ("customer_name", "city", "country")


def customer_versions(customers: DataFrame) -> DataFrame:
    """One row per customer version: details, ``valid_from``, ``valid_to`` (exclusive,
    NULL for the current version) and ``is_current``.

    Of records with one update time, the smallest name, e-mail, city and country
    counts, NULLs last.
    """
    order = [F.col(c).asc_nulls_last() for c in ("name", "email", "city", "country")]
    changes = first_per_key(customers.where("customer_id IS NOT NULL AND updated_at IS NOT NULL"),
                            ["customer_id", "updated_at"], order)
    versions = changes.select("customer_id", F.col("name").alias("customer_name"), "email", "city", "country",
                              F.col("updated_at").alias("valid_from"))
    following = with_neighbors(versions, "customer_id", ["valid_from"], ["valid_from"])
    return following.select(*versions.columns, F.col("next_valid_from").alias("valid_to"),
                            F.col("next_valid_from").isNull().alias("is_current"))


def utc_date(time: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def sales_customer_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every sales line with its customer's name, city and country on the order date;
    the history dimension is written to ``out_dir`` first."""
    out_dir = out_dir or workspace(spark, "customer_history")
    path = f"{out_dir}/dim_customer_history"
    customer_versions(read_table(spark, data_dir, "shop_customers")).write.parquet(path)
    lines = read_table(spark, data_dir, "order_lines", "order_id", "customer_id", "product_id", "order_date",
                       "total_amount")
    return as_of(lines, spark.read.parquet(path), "customer_id", "order_date", utc_date("valid_from"), "valid_from",
                 DETAILS)


SALES_CUSTOMER_HISTORY_SQL = """
WITH versions AS (
  SELECT customer_id, updated_at, name, city, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY name NULLS LAST, email NULLS LAST,
             city NULLS LAST, country NULLS LAST) AS nth FROM shop_customers) WHERE nth = 1),
periods AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 THEN CAST(updated_at AT TIME ZONE 'UTC' AS DATE) END AS since,
         CAST(lead(updated_at) OVER w AT TIME ZONE 'UTC' AS DATE) AS until
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))
SELECT l.order_id, l.customer_id, l.product_id, l.order_date, l.total_amount, p.name AS customer_name, p.city,
       p.country
FROM order_lines l LEFT JOIN periods p ON l.customer_id = p.customer_id AND l.order_date IS NOT NULL
  AND (p.since IS NULL OR p.since <= l.order_date) AND (p.until IS NULL OR p.until > l.order_date)
"""
