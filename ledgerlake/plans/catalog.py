"""Reports that join the sales lines to the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.joins import join_kind_counts, validated_join
from ledgerlake.tables import read_table


def catalog_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows returned by every join kind between sales lines and the catalog."""
    lines = read_table(spark, data_dir, "order_lines", "product_id")
    catalog = read_table(spark, data_dir, "product_catalog", "product_id")
    return join_kind_counts(lines, catalog, "product_id")


CATALOG_JOIN_COUNTS_SQL = """
SELECT 'inner' AS join_kind, (SELECT COUNT(*) FROM order_lines l JOIN product_catalog c ON l.product_id = c.product_id) AS row_count
UNION ALL SELECT 'left', (SELECT COUNT(*) FROM order_lines l LEFT JOIN product_catalog c ON l.product_id = c.product_id)
UNION ALL SELECT 'right', (SELECT COUNT(*) FROM order_lines l RIGHT JOIN product_catalog c ON l.product_id = c.product_id)
UNION ALL SELECT 'full', (SELECT COUNT(*) FROM order_lines l FULL JOIN product_catalog c ON l.product_id = c.product_id)
UNION ALL SELECT 'left_semi', (SELECT COUNT(*) FROM order_lines l SEMI JOIN product_catalog c ON l.product_id = c.product_id)
UNION ALL SELECT 'left_anti', (SELECT COUNT(*) FROM order_lines l ANTI JOIN product_catalog c ON l.product_id = c.product_id)
UNION ALL SELECT 'cross', (SELECT (SELECT COUNT(*) FROM order_lines) * (SELECT COUNT(*) FROM product_catalog))
"""


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products whose id never occurs in the sales lines."""
    catalog = read_table(spark, data_dir, "product_catalog", "product_id", "product_name",
                         "category", "price")
    sold = read_table(spark, data_dir, "order_lines", "product_id").distinct()
    return catalog.join(sold, "product_id", "left_anti")


UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, category, price FROM product_catalog c
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = c.product_id)
"""


def validated_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with catalog attributes; raises ``KeyNotUniqueError`` when a
    product id occurs more than once in the catalog."""
    lines = read_table(spark, data_dir, "order_lines", "order_id", "product_id", "quantity")
    catalog = read_table(spark, data_dir, "product_catalog", "product_id", "product_name",
                         "category", "price")
    j = validated_join(lines, catalog, ["product_id"])
    return j.select("order_id", "product_id", "quantity", F.col("product_name").alias("catalog_name"),
                    "category", F.col("price").alias("catalog_price"))


VALIDATED_PRODUCT_JOIN_SQL = """
SELECT l.order_id, l.product_id, l.quantity, c.product_name AS catalog_name, c.category,
       c.price AS catalog_price
FROM order_lines l JOIN product_catalog c ON l.product_id = c.product_id
"""


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per stored catalog category (NULL its own row)."""
    catalog = read_table(spark, data_dir, "product_catalog", "category", "price")
    p = F.col("price").cast("double")
    return catalog.groupBy("category").agg(
        F.count("price").alias("products"), F.avg(p).alias("mean"),
        F.stddev_pop(p).alias("std_pop"), F.stddev_samp(p).alias("std_samp"),
        F.min(p).alias("min"), F.max(p).alias("max"))


CATEGORY_PRICE_STATS_SQL = """
SELECT category, COUNT(price) AS products, AVG(CAST(price AS DOUBLE)) AS mean,
       STDDEV_POP(CAST(price AS DOUBLE)) AS std_pop, STDDEV_SAMP(CAST(price AS DOUBLE)) AS std_samp,
       MIN(CAST(price AS DOUBLE)) AS min, MAX(CAST(price AS DOUBLE)) AS max
FROM product_catalog GROUP BY category
"""
