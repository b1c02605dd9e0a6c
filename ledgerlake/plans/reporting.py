"""Views for SQL users: the source tables by name, and reports defined over them.

The views are kept in the catalog, so every session that uses the catalog can query
them by name.  They hold no data; a query reads the tables as they are then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.tables import table_path

BILLING_TABLES = ("order_lines", "product_catalog")

# Lines are summed per product before they meet the catalog.  The window sees one row
# per catalog product.
BILLING_GAP_VIEW = """
CREATE OR REPLACE VIEW {schema}.billing_gap_report AS
WITH sold AS (
  SELECT l.product_id, SUM(CAST(l.quantity AS DECIMAL(20, 0))) AS units, SUM(l.total_amount) AS billed
  FROM {schema}.order_lines l
  WHERE l.quantity IS NOT NULL AND l.total_amount IS NOT NULL
  GROUP BY l.product_id),
gaps AS (
  SELECT c.product_id, c.product_name, CAST(s.units * c.price AS DECIMAL(38, 2)) AS catalog_value,
         CAST(s.billed AS DECIMAL(38, 2)) AS billed,
         CAST(s.billed - CAST(s.units * c.price AS DECIMAL(38, 2)) AS DECIMAL(38, 2)) AS gap
  FROM sold s JOIN {schema}.product_catalog c ON s.product_id = c.product_id
  WHERE c.price IS NOT NULL)
SELECT row_number() OVER (ORDER BY abs(gap) DESC, product_id) AS position, product_id, product_name,
       catalog_value, billed, gap
FROM gaps
"""


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_views(spark: SparkSession, data_dir: str, schema: str, tables: tuple[str, ...]) -> None:
    """Offer ``tables`` of ``data_dir`` as views in ``schema``, which is made if it is
    missing."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
    for name in tables:
        path = table_path(data_dir, name)
        source = path if "://" in path else os.path.abspath(path)
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(schema)}.{quoted(name)} AS SELECT * FROM parquet.{quoted(source)}")


def billing_gap_report(spark: SparkSession, data_dir: str, schema: str = "reporting") -> DataFrame:
    """What each product was billed at against its catalog value, largest gaps first;
    also left in ``schema`` as the view ``billing_gap_report``."""
    publish_views(spark, data_dir, schema, BILLING_TABLES)
    spark.sql(BILLING_GAP_VIEW.format(schema=quoted(schema)))
    return spark.sql(f"SELECT * FROM {quoted(schema)}.billing_gap_report ORDER BY abs(gap) DESC, product_id")


BILLING_GAP_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY abs(gap) DESC, product_id) AS INTEGER) AS position, * FROM (
  SELECT product_id, c.product_name, SUM(l.quantity * c.price) AS catalog_value, SUM(l.total_amount) AS billed,
         SUM(l.total_amount) - SUM(l.quantity * c.price) AS gap
  FROM order_lines l JOIN product_catalog c USING (product_id)
  WHERE l.quantity IS NOT NULL AND l.total_amount IS NOT NULL AND c.price IS NOT NULL GROUP BY 1, 2)
"""
