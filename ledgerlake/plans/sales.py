"""Revenue, product and category reports over the sales lines.

Each report is a function ``(spark, data_dir) -> DataFrame``.  Money is summed
exactly as DECIMAL and converted to DOUBLE only at the end.  Grouped
aggregates are combined map-side before the shuffle, so a customer or product
holding a large share of the lines does not overload one task.  The SQL
constants beside the functions state the same results in plain SQL; the test
suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_upper
from ledgerlake.operators.windows import row_numbers
from ledgerlake.session import workspace
from ledgerlake.tables import read_table


def _money(c) -> F.Column:
    return c.cast("double")


# --------------------------------------------------------------------------
# top_products: five product names with the highest revenue at catalog price.

def top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five catalog product names with the highest revenue, lines priced at the
    catalog price.

    Lines are first reduced to units per product_id (price is constant per
    product, so sum(quantity x price) = price x sum(quantity) exactly); the
    join then touches one row per product instead of one per line.
    """
    lines = read_table(spark, data_dir, "order_lines", "product_id", "quantity")
    catalog = read_table(spark, data_dir, "product_catalog", "product_id", "product_name", "price")
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    revenue = (units.join(catalog, "product_id")
                    .groupBy("product_name")
                    .agg(F.sum(F.col("units") * F.col("price")).alias("revenue"))
                    .filter(F.col("revenue").isNotNull()))
    return (revenue.orderBy(F.col("revenue").desc(), F.col("product_name").asc())
                   .limit(n)
                   .select("product_name", _money(F.col("revenue")).alias("revenue")))


TOP_PRODUCTS_SQL = """
SELECT c.product_name, CAST(SUM(l.quantity * c.price) AS DOUBLE) AS revenue
FROM order_lines l JOIN product_catalog c ON l.product_id = c.product_id
GROUP BY c.product_name
HAVING SUM(l.quantity * c.price) IS NOT NULL
ORDER BY SUM(l.quantity * c.price) DESC, c.product_name
LIMIT 5
"""


# --------------------------------------------------------------------------
# revenue_daily / revenue_monthly / revenue_by_category

def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and line count per sales day."""
    lines = read_table(spark, data_dir, "order_lines", "order_date", "total_amount")
    return (lines.filter(F.col("order_date").isNotNull())
                 .groupBy("order_date")
                 .agg(_money(F.sum("total_amount")).alias("revenue"),
                      F.count(F.lit(1)).alias("lines")))


REVENUE_DAILY_SQL = """
SELECT order_date, CAST(SUM(total_amount) AS DOUBLE) AS revenue, COUNT(*) AS lines
FROM order_lines WHERE order_date IS NOT NULL GROUP BY order_date
"""


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per calendar month (years kept apart)."""
    lines = read_table(spark, data_dir, "order_lines", "order_id", "order_date", "total_amount")
    return (lines.filter(F.col("order_date").isNotNull())
                 .groupBy(F.trunc("order_date", "month").alias("month"))
                 .agg(_money(F.sum("total_amount")).alias("revenue"),
                      F.count_distinct("order_id").alias("orders")))


REVENUE_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(SUM(total_amount) AS DOUBLE) AS revenue, COUNT(DISTINCT order_id) AS orders
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""

# Cleaned category in DuckDB: surrounding white space removed, upper-cased,
# empty as NULL.
_SQL_CLEAN_CATEGORY = "NULLIF(upper(regexp_replace(category, '^[\\s\\v\\x{85}\\p{Z}]+|[\\s\\v\\x{85}\\p{Z}]+$', '', 'g')), '')"


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines per cleaned category (NULL is its own row)."""
    lines = read_table(spark, data_dir, "order_lines", "category", "total_amount")
    return (lines.groupBy(clean_upper("category").alias("category"))
                 .agg(_money(F.sum("total_amount")).alias("revenue"),
                      F.count(F.lit(1)).alias("lines")))


REVENUE_BY_CATEGORY_SQL = f"""
SELECT {_SQL_CLEAN_CATEGORY} AS category, CAST(SUM(total_amount) AS DOUBLE) AS revenue,
       COUNT(*) AS lines
FROM order_lines GROUP BY 1
"""


# --------------------------------------------------------------------------
# product_sales_ranking

def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and sales per product_id, numbered by sales then units.

    The product count grows with the catalog, so the numbering uses the
    balanced ``row_numbers`` operator instead of a single-task window.
    """
    lines = read_table(spark, data_dir, "order_lines", "product_id", "quantity", "total_amount")
    agg = (lines.groupBy("product_id")
                .agg(F.sum("quantity").alias("units"),
                     F.sum("total_amount").alias("sales_exact")))
    order = [F.col("sales_exact").desc_nulls_last(), F.col("units").desc_nulls_last(),
             F.col("product_id").asc_nulls_last()]
    numbered = row_numbers(agg, order, "position")
    return numbered.select("product_id", F.col("units").cast("bigint").alias("units"),
                           _money(F.col("sales_exact")).alias("sales"),
                           F.col("position").cast("int").alias("position"))


PRODUCT_SALES_RANKING_SQL = """
SELECT product_id, CAST(units AS BIGINT) AS units, CAST(sales AS DOUBLE) AS sales,
       CAST(row_number() OVER (ORDER BY sales DESC NULLS LAST, units DESC NULLS LAST,
                               product_id ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT product_id, SUM(quantity) AS units, SUM(total_amount) AS sales
      FROM order_lines GROUP BY product_id)
"""


# --------------------------------------------------------------------------
# customer_lifetime_value / repeat_customers / customer_tiers

def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and lines per customer."""
    lines = read_table(spark, data_dir, "order_lines", "customer_id", "order_id", "total_amount")
    return (lines.filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(_money(F.sum("total_amount")).alias("revenue"),
                      F.count_distinct("order_id").alias("order_count"),
                      F.count(F.lit(1)).alias("line_count")))


CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT customer_id, CAST(SUM(total_amount) AS DOUBLE) AS revenue,
       COUNT(DISTINCT order_id) AS order_count, COUNT(*) AS line_count
FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one distinct order."""
    lines = read_table(spark, data_dir, "order_lines", "customer_id", "order_id")
    return (lines.filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.count_distinct("order_id").alias("order_count"))
                 .filter(F.col("order_count") > 1))


REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_id) AS order_count
FROM order_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(DISTINCT order_id) > 1
"""


def customer_tiers(spark: SparkSession, data_dir: str, premium_above: float = 500,
                   gold_from: float = 300) -> DataFrame:
    """Tier per customer by the sum of unit prices bought (quantity ignored):
    above ``premium_above`` PREMIUM, from ``gold_from`` up to it GOLD, else
    STANDARD."""
    lines = read_table(spark, data_dir, "order_lines", "customer_id", "price")
    agg = (lines.filter(F.col("customer_id").isNotNull())
                .groupBy("customer_id").agg(F.sum("price").alias("price_total")))
    p = F.col("price_total")
    tier = (F.when(p > F.lit(premium_above), "PREMIUM")
             .when((p >= F.lit(gold_from)) & (p <= F.lit(premium_above)), "GOLD")
             .otherwise("STANDARD"))
    return agg.select("customer_id", _money(p).alias("price_total"), tier.alias("tier"))


CUSTOMER_TIERS_SQL = """
SELECT customer_id, CAST(s AS DOUBLE) AS price_total,
       CASE WHEN s > 500 THEN 'PREMIUM' WHEN s >= 300 AND s <= 500 THEN 'GOLD'
            ELSE 'STANDARD' END AS tier
FROM (SELECT customer_id, SUM(price) AS s FROM order_lines
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""


# --------------------------------------------------------------------------
# category_revenue_by_year / category_value_counts / monthly_distinct_customers

def category_revenue_by_year(spark: SparkSession, data_dir: str,
                             years: tuple[int, int] = (2024, 2025)) -> DataFrame:
    """Revenue per cleaned category for two years side by side, and their sum
    where both exist.  One pass: conditional sums instead of two scans and a
    full outer join."""
    y1, y2 = years
    lines = read_table(spark, data_dir, "order_lines", "category", "order_date", "total_amount")
    year = F.year("order_date")
    rows = (lines.select(clean_upper("category").alias("category"), year.alias("year"),
                         "total_amount")
                 .filter(F.col("category").isNotNull() & F.col("year").isin(y1, y2)))
    agg = rows.groupBy("category").agg(
        F.sum(F.when(F.col("year") == y1, F.col("total_amount"))).alias("r1"),
        F.sum(F.when(F.col("year") == y2, F.col("total_amount"))).alias("r2"))
    return agg.select("category", _money(F.col("r1")).alias(f"revenue_{y1}"),
                      _money(F.col("r2")).alias(f"revenue_{y2}"),
                      _money(F.col("r1") + F.col("r2")).alias("total"))


CATEGORY_REVENUE_BY_YEAR_SQL = f"""
WITH c AS (SELECT {_SQL_CLEAN_CATEGORY} AS category, year(order_date) AS y, total_amount
           FROM order_lines WHERE order_date IS NOT NULL),
y24 AS (SELECT category, SUM(total_amount) AS r FROM c WHERE y = 2024 AND category IS NOT NULL GROUP BY 1),
y25 AS (SELECT category, SUM(total_amount) AS r FROM c WHERE y = 2025 AND category IS NOT NULL GROUP BY 1)
SELECT COALESCE(y24.category, y25.category) AS category, CAST(y24.r AS DOUBLE) AS revenue_2024,
       CAST(y25.r AS DOUBLE) AS revenue_2025, CAST(y24.r + y25.r AS DOUBLE) AS total
FROM y24 FULL OUTER JOIN y25 ON y24.category = y25.category
"""


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per cleaned category, most frequent first."""
    lines = read_table(spark, data_dir, "order_lines", "category")
    counts = (lines.select(clean_upper("category").alias("category"))
                   .filter(F.col("category").isNotNull())
                   .groupBy("category").agg(F.count(F.lit(1)).alias("lines")))
    w = Window.orderBy(F.col("lines").desc(), F.col("category").asc())
    return counts.withColumn("position", F.row_number().over(w))


CATEGORY_VALUE_COUNTS_SQL = f"""
SELECT category, lines, CAST(row_number() OVER (ORDER BY lines DESC, category) AS INTEGER) AS position
FROM (SELECT {_SQL_CLEAN_CATEGORY} AS category, COUNT(*) AS lines FROM order_lines
      GROUP BY 1 HAVING {_SQL_CLEAN_CATEGORY} IS NOT NULL)
"""


def monthly_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers and lines per calendar month."""
    lines = read_table(spark, data_dir, "order_lines", "customer_id", "order_date")
    return (lines.filter(F.col("order_date").isNotNull())
                 .groupBy(F.trunc("order_date", "month").alias("month"))
                 .agg(F.count_distinct("customer_id").alias("customers"),
                      F.count(F.lit(1)).alias("lines")))


MONTHLY_DISTINCT_CUSTOMERS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS lines
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""


# --------------------------------------------------------------------------
# top_lines_per_category

def top_lines_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` largest lines by amount in each cleaned category.

    ``row_number() <= n`` per category is planned as a WindowGroupLimit, so
    each task keeps at most ``n`` rows per category before the shuffle.
    """
    lines = read_table(spark, data_dir, "order_lines", "category", "order_id", "product_id",
                       "total_amount")
    rows = (lines.select(clean_upper("category").alias("category"), "order_id", "product_id",
                         "total_amount")
                 .filter(F.col("category").isNotNull() & F.col("total_amount").isNotNull()))
    w = Window.partitionBy("category").orderBy(F.col("total_amount").desc(),
                                               F.col("order_id").asc(), F.col("product_id").asc())
    return (rows.withColumn("position", F.row_number().over(w))
                .filter(F.col("position") <= n)
                .select("category", "position", "order_id", "product_id", "total_amount"))


TOP_LINES_PER_CATEGORY_SQL = f"""
SELECT category, CAST(position AS INTEGER) AS position, order_id, product_id, total_amount FROM (
  SELECT category, order_id, product_id, total_amount,
         row_number() OVER (PARTITION BY category ORDER BY total_amount DESC, order_id, product_id) AS position
  FROM (SELECT {_SQL_CLEAN_CATEGORY} AS category, order_id, product_id, total_amount FROM order_lines)
  WHERE category IS NOT NULL AND total_amount IS NOT NULL)
WHERE position <= 3
"""


# --------------------------------------------------------------------------
# salted_customer_totals / key_skew_profile

def salted_totals(lines: DataFrame, key: str, salts: int = 5) -> DataFrame:
    """Row count and exact revenue per ``key``, spread over ``salts`` sub-keys.

    The salt is a hash of the whole row, so the lines of one hot key go to
    ``salts`` different tasks in the first aggregation; the second aggregation
    adds the at most ``salts`` partial rows per key.  The result equals the
    plain grouped aggregate for any number of salts.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in lines.columns]), F.lit(salts))
    partial = (lines.withColumn("_salt", salt)
                    .groupBy(key, "_salt")
                    .agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_revenue")))
    return (partial.groupBy(key)
                   .agg(F.sum("_lines").alias("lines"), F.sum("_revenue").alias("_revenue"))
                   .select(key, "lines", _money(F.col("_revenue")).alias("revenue")))


def salted_customer_totals(spark: SparkSession, data_dir: str, salts: int = 5) -> DataFrame:
    """Lines and revenue per customer_id (NULL its own row), salted."""
    lines = read_table(spark, data_dir, "order_lines")
    return salted_totals(lines, "customer_id", salts)


SALTED_CUSTOMER_TOTALS_SQL = """
SELECT customer_id, COUNT(*) AS lines, CAST(SUM(total_amount) AS DOUBLE) AS revenue
FROM order_lines GROUP BY customer_id
"""


def key_skew_profile(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customer keys with most lines and their share of all lines.

    The grand total is a scalar subquery (one extra aggregate, no join); the
    top ``n`` is a distributed top-k, so only ``n`` rows per task move.
    """
    lines = read_table(spark, data_dir, "order_lines", "customer_id")
    counts = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("rows").desc(), F.col("customer_id").asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("rows").desc(), F.col("customer_id").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("position"), "customer_id", "rows",
                      (F.col("rows") / total).alias("share"))


KEY_SKEW_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, customer_id ASC NULLS LAST) AS INTEGER) AS position,
       customer_id, rows, rows / (SELECT COUNT(*) FROM order_lines) AS share
FROM (SELECT customer_id, COUNT(*) AS rows FROM order_lines GROUP BY customer_id)
ORDER BY rows DESC, customer_id ASC NULLS LAST LIMIT 20
"""


# --------------------------------------------------------------------------
# order_page

def order_page(spark: SparkSession, data_dir: str, page: int = 3, page_size: int = 50) -> DataFrame:
    """One page of distinct orders in order_id order, with their line counts.

    ``offset`` + ``limit`` after a sort is a distributed top-k of
    ``page * page_size`` rows; nothing sorts the whole order table.
    """
    lines = read_table(spark, data_dir, "order_lines", "order_id")
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    skip = (page - 1) * page_size
    rows = counts.orderBy("order_id").offset(skip).limit(page_size)
    w = Window.orderBy("order_id")
    return rows.select((F.row_number().over(w) + F.lit(skip)).cast("bigint").alias("position"),
                       "order_id", "lines")


ORDER_PAGE_SQL = """
SELECT position, order_id, lines FROM (
  SELECT row_number() OVER (ORDER BY order_id) AS position, order_id, lines
  FROM (SELECT order_id, COUNT(*) AS lines FROM order_lines GROUP BY order_id))
WHERE position BETWEEN 101 AND 150
"""


# --------------------------------------------------------------------------
# product_revenue_refresh

def product_revenue(lines: DataFrame) -> DataFrame:
    """Exact revenue and line count per product_id (revenue kept DECIMAL)."""
    return (lines.groupBy("product_id")
                 .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")))


def refresh_product_revenue(stored: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Fold a batch of new lines into a stored per-product aggregate.

    Only the batch is aggregated; the stored partial sums are added to its sums,
    which equals aggregating all lines from scratch.
    """
    both = stored.unionByName(product_revenue(batch_lines))
    return (both.groupBy("product_id")
                .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")))


def product_revenue_refresh(spark: SparkSession, data_dir: str,
                            batch_start: dt.date = dt.date(2025, 7, 1),
                            out_dir: str | None = None, top_n: int = 5) -> DataFrame:
    """Keep stored revenue per product current and refresh its top products.

    The stored aggregate (lines before ``batch_start`` or undated) is written
    first; the refresh reads it back, folds in the batch, and stores both the
    refreshed aggregate and its top ``top_n`` products.
    """
    out_dir = out_dir or workspace(spark, "product_revenue_refresh")
    lines = read_table(spark, data_dir, "order_lines", "product_id", "order_date", "total_amount")
    is_batch = F.col("order_date") >= F.lit(batch_start)
    product_revenue(lines.filter(~F.coalesce(is_batch, F.lit(False)))) \
        .write.mode("errorifexists").parquet(f"{out_dir}/stored")
    stored = spark.read.parquet(f"{out_dir}/stored")
    refreshed = refresh_product_revenue(stored, lines.filter(is_batch))
    refreshed.write.mode("errorifexists").parquet(f"{out_dir}/refreshed")
    current = spark.read.parquet(f"{out_dir}/refreshed")
    (current.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
            .limit(top_n).write.mode("errorifexists").parquet(f"{out_dir}/top_products"))
    return current.select("product_id", _money(F.col("revenue")).alias("revenue"), "lines")


PRODUCT_REVENUE_REFRESH_SQL = """
SELECT product_id, CAST(SUM(total_amount) AS DOUBLE) AS revenue, COUNT(*) AS lines
FROM order_lines GROUP BY product_id
"""
