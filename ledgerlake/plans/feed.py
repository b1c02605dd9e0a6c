"""The order change feed: latest versions, upserts and table evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.latest import feed_version_order
from ledgerlake.operators.merge import best_versions, merge_upsert
from ledgerlake.session import workspace
from ledgerlake.sinks.versioned import publish
from ledgerlake.tables import read_table

FEED_COLUMNS = ("order_id", "customer_code", "customer_name", "product", "category", "quantity",
                "amount", "updated_at")

# Best-version order of the feed in SQL, with extra columns settling exact ties.
_SQL_VERSION_ORDER = ("updated_at DESC NULLS LAST, {prefix}amount ASC NULLS LAST, product ASC NULLS LAST, "
                      "customer_name ASC NULLS LAST, customer_code ASC NULLS LAST, category ASC NULLS LAST, "
                      "quantity ASC NULLS LAST")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every order, whatever file it came in, with the
    number of distinct versions.  One window over the de-duplicated feed
    gives both (orders have few versions, so no key is large)."""
    rows = _feed(spark, data_dir).distinct()
    order = feed_version_order([F.col("source_file").asc_nulls_last()])
    w = Window.partitionBy("order_id")
    ranked = (rows.withColumn("_rn", F.row_number().over(w.orderBy(*order)))
                  .withColumn("versions", F.count(F.lit(1)).over(w)))
    return ranked.filter(F.col("_rn") == 1).select("order_id", "source_file", *FEED_COLUMNS[1:], "versions")


LATEST_ORDER_VERSIONS_SQL = f"""
SELECT order_id, source_file, customer_code, customer_name, product, category, quantity, amount,
       updated_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
              {_SQL_VERSION_ORDER.format(prefix='source_file ASC NULLS LAST, ')}) AS rn,
         COUNT(*) OVER (PARTITION BY order_id) AS versions
  FROM (SELECT DISTINCT * FROM order_feed))
WHERE rn = 1
"""


def split_feed(feed: DataFrame, first_new_file: str) -> tuple[DataFrame, DataFrame]:
    """Older files (names before ``first_new_file``) and newer files, each
    reduced to the best version per order."""
    older = feed.filter(F.col("source_file") < first_new_file).select(*FEED_COLUMNS)
    newer = feed.filter(F.col("source_file") >= first_new_file).select(*FEED_COLUMNS)
    return best_versions(older, ["order_id"]), best_versions(newer, ["order_id"])


def feed_merge_upsert(spark: SparkSession, data_dir: str, first_new_file: str = "orders_2025-01-01",
                      table_root: str | None = None) -> DataFrame:
    """Upsert the newer half of the feed into an orders table built from the
    older half; write the result as a new table version."""
    table_root = table_root or workspace(spark, "orders_table")
    target, source = split_feed(_feed(spark, data_dir), first_new_file)
    merged = merge_upsert(target, source, "order_id")
    return publish(merged, table_root, "orders_upserted")


_SQL_BEST = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {order}) AS rn
  FROM order_feed WHERE {where}) WHERE rn = 1)"""

FEED_MERGE_UPSERT_SQL = f"""
WITH t AS {_SQL_BEST.format(order=_SQL_VERSION_ORDER.format(prefix=''), where="source_file < 'orders_2025-01-01'")},
s AS {_SQL_BEST.format(order=_SQL_VERSION_ORDER.format(prefix=''), where="source_file >= 'orders_2025-01-01'")},
j AS (SELECT t.order_id AS t_id, s.order_id AS s_id, t.updated_at AS t_ts, s.updated_at AS s_ts,
             t.customer_code AS t_cc, s.customer_code AS s_cc, t.customer_name AS t_cn, s.customer_name AS s_cn,
             t.product AS t_p, s.product AS s_p, t.category AS t_c, s.category AS s_c,
             t.quantity AS t_q, s.quantity AS s_q, t.amount AS t_a, s.amount AS s_a
      FROM t FULL OUTER JOIN s ON t.order_id = s.order_id),
a AS (SELECT *, CASE WHEN t_id IS NULL THEN 'inserted'
                     WHEN s_id IS NOT NULL AND s_ts > t_ts THEN 'updated' ELSE 'unchanged' END AS action FROM j)
SELECT CASE WHEN action <> 'unchanged' THEN s_id ELSE t_id END AS order_id,
       CASE WHEN action <> 'unchanged' THEN s_cc ELSE t_cc END AS customer_code,
       CASE WHEN action <> 'unchanged' THEN s_cn ELSE t_cn END AS customer_name,
       CASE WHEN action <> 'unchanged' THEN s_p ELSE t_p END AS product,
       CASE WHEN action <> 'unchanged' THEN s_c ELSE t_c END AS category,
       CASE WHEN action <> 'unchanged' THEN s_q ELSE t_q END AS quantity,
       CASE WHEN action <> 'unchanged' THEN s_a ELSE t_a END AS amount,
       CASE WHEN action <> 'unchanged' THEN s_ts ELSE t_ts END AS updated_at,
       action
FROM a
"""


def evolve_orders_table(orders: DataFrame) -> DataFrame:
    """Add a NULL discount DECIMAL(10,2), widen quantity to BIGINT and drop
    customer_name; every row is kept."""
    return orders.select("order_id", "customer_code", "product", "category",
                         F.col("quantity").cast("bigint").alias("quantity"), "amount", "updated_at",
                         F.lit(None).cast("decimal(10,2)").alias("discount"))


def order_table_schema_change(spark: SparkSession, data_dir: str, table_root: str | None = None
                              ) -> DataFrame:
    """Evolve the stored orders table (latest version per order) and switch
    readers to the new version; later appends may fill discount."""
    table_root = table_root or workspace(spark, "orders_evolved")
    stored = best_versions(_feed(spark, data_dir), ["order_id"],
                           [F.col("source_file").asc_nulls_last()]).select(*FEED_COLUMNS)
    return publish(evolve_orders_table(stored), table_root, "orders_evolved")


ORDER_TABLE_SCHEMA_CHANGE_SQL = f"""
SELECT order_id, customer_code, product, category, CAST(quantity AS BIGINT) AS quantity, amount,
       updated_at, CAST(NULL AS DECIMAL(10,2)) AS discount
FROM {_SQL_BEST.format(order=_SQL_VERSION_ORDER.format(prefix='source_file ASC NULLS LAST, '), where='true')}
"""
