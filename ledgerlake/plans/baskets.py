"""Products bought together: pairs that share orders, with confidence and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage
from ledgerlake.tables import read_table

BLOCK_ITEMS = 500


def count_pairs(baskets: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """In how many baskets each pair of products meets: product_a < product_b, together.

    ``baskets`` has distinct (order_id, product_id).  A basket of more than
    ``block_items`` products is dealt into blocks, and each pair of blocks is a group of
    its own, so that the pairs of a very large order spread over many tasks.
    """
    large = (baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
                    .where(F.col("blocks") > 1))
    dealt = baskets.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    cells = met.groupBy("order_id", low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.when(F.col("block") == low, F.col("product_id"))).alias("left"),
        F.collect_list(F.when(F.col("block") == high, F.col("product_id"))).alias("right"))
    pairs = (cells.select("low", "high", "right", F.explode("left").alias("a"))
                  .select("low", "high", "a", F.explode("right").alias("b"))
                  # Within one block every pair would come up twice.
                  .where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b"))))
    return (pairs.groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))
                 .agg(F.count(F.lit(1)).alias("together")))


def products_bought_together(spark: SparkSession, data_dir: str, least_together: int = 2,
                             block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of products found together in at least ``least_together`` orders.

    Products in fewer orders than that cannot be in such a pair and go before any pair
    is formed.
    """
    lines = read_table(spark, data_dir, "order_lines", "order_id", "product_id")
    baskets = cut_lineage(lines.distinct())
    held = cut_lineage(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("held")))
    frequent = held.where(F.col("held") >= least_together)
    pairs = count_pairs(baskets.join(frequent, "product_id", "left_semi"), block_items).where(
        F.col("together") >= least_together)
    orders = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    a = held.select(F.col("product_id").alias("product_a"), F.col("held").alias("held_a"))
    b = held.select(F.col("product_id").alias("product_b"), F.col("held").alias("held_b"))
    together = F.col("together").cast("double")
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", F.col("together").alias("orders_together"),
        (together / F.col("held_a")).alias("confidence_ab"), (together / F.col("held_b")).alias("confidence_ba"),
        (together * orders / (F.col("held_a").cast("double") * F.col("held_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines),
held AS (SELECT product_id, CAST(COUNT(*) AS DOUBLE) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT product_a, product_b, p.n AS orders_together, p.n / a.n AS confidence_ab, p.n / b.n AS confidence_ba,
       p.n * (SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) FROM baskets) / (a.n * b.n) AS lift
FROM pairs p JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
"""
