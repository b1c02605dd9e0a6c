"""Stock over time: when products ran out, and how much of the demand stock covered.

What a supplier has on hand is a step function: it keeps the level of the last count
until the next.  The steps of all suppliers are added up as changes, one row per
product and day with a count, so a running sum gives the total on any day without a
row per supplier and day.  Orders are summed per product and day and join the same
timeline, in which a product has one row per day at most however many suppliers and
orders it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.tables import read_table


def stock_changes(snapshots: DataFrame, level: Column) -> DataFrame:
    """How the sum of ``level`` (an expression over ``units``) over a product's
    suppliers changes: product_id, day, change.

    Of several counts on a day the greatest snapshot_id holds; counts without units
    are ignored; a supplier without a count yet has level 0.
    """
    counted = snapshots.where(F.col("units_on_hand").isNotNull())
    daily = (counted.groupBy("product_id", "supplier_id", F.col("snapshot_date").alias("day"))
                    .agg(F.max_by("units_on_hand", "snapshot_id").alias("units")))
    by_supplier = Window.partitionBy("product_id", "supplier_id").orderBy("day")
    steps = daily.withColumn("level", level.cast("long")).withColumn(
        "change", F.col("level") - F.lag("level", 1, 0).over(by_supplier))
    return steps.groupBy("product_id", "day").agg(F.sum("change").alias("change"))


def ordered_units(lines: DataFrame, day: Column) -> DataFrame:
    """Positive quantities per product and ``day``."""
    return (lines.where((F.col("quantity") > 0) & day.isNotNull()).groupBy("product_id", day.alias("day"))
                 .agg(F.sum("quantity").alias("ordered")))


def timeline(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product and day with a count or an order: ``stock`` (the level that day; NULL
    before the first count) and ``ordered``."""
    both = changes.unionByName(orders, allowMissingColumns=True)
    daily = both.groupBy("product_id", "day").agg(F.sum("change").alias("change"), F.sum("ordered").alias("ordered"))
    so_far = Window.partitionBy("product_id").orderBy("day")
    return daily.withColumn("stock", F.sum("change").over(so_far))


def stock_out_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest runs of days on which no supplier had a product in stock, with the units
    ordered meanwhile; ``end_date`` is NULL while a run lasts."""
    snapshots = read_table(spark, data_dir, "stock_snapshots")
    lines = read_table(spark, data_dir, "order_lines", "product_id", "order_date", "quantity")
    # The level is 1 for a supplier with stock: their sum is 0 when nobody has any.
    days = timeline(stock_changes(snapshots, F.col("units") > 0), ordered_units(lines, F.col("order_date")))
    so_far = Window.partitionBy("product_id").orderBy("day")
    out = F.coalesce(F.col("stock") == 0, F.lit(False))
    marked = days.withColumn("out", out).withColumn(
        "starts", F.col("out") & ~F.lag("out", 1, False).over(so_far))
    # A run is followed by the days after it, up to the next run.
    runs = marked.withColumn("run", F.sum(F.col("starts").cast("int")).over(so_far)).where(F.col("run") > 0)
    return (runs.groupBy("product_id", "run")
                .agg(F.min("day").alias("start_date"),
                     F.date_sub(F.min(F.when(~F.col("out"), F.col("day"))), 1).alias("end_date"),
                     F.coalesce(F.sum(F.when(F.col("out"), F.col("ordered"))), F.lit(0)).alias("ordered_units"))
                .drop("run"))


STOCK_OUT_PERIODS_SQL = """
WITH counts AS (
  SELECT product_id, supplier_id, snapshot_date AS day, arg_max(units_on_hand, snapshot_id) AS units
  FROM stock_snapshots WHERE units_on_hand IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT product_id, day FROM counts),
levels AS (
  SELECT d.product_id, d.day, c.supplier_id, arg_max(c.units, c.day) AS units
  FROM days d JOIN counts c ON c.product_id = d.product_id AND c.day <= d.day GROUP BY ALL),
states AS (SELECT product_id, day, max(units) <= 0 AS out FROM levels GROUP BY ALL),
changes AS (
  SELECT *, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS until FROM (
    SELECT *, lag(out) OVER (PARTITION BY product_id ORDER BY day) AS was FROM states)
  WHERE was IS NULL OR was <> out)
SELECT c.product_id, c.day AS start_date, CAST(c.until - INTERVAL 1 DAY AS DATE) AS end_date,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS ordered_units
FROM changes c LEFT JOIN order_lines l ON l.product_id = c.product_id AND l.quantity > 0 AND l.order_date >= c.day
  AND (c.until IS NULL OR l.order_date < c.until)
WHERE c.out GROUP BY 1, 2, 3
"""


def supplier_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered of each catalog product, and how many of them the stock on the
    week's Monday covered."""
    snapshots = read_table(spark, data_dir, "stock_snapshots")
    lines = read_table(spark, data_dir, "order_lines", "product_id", "order_date", "quantity")
    monday = F.date_trunc("week", "order_date").cast("date")
    weeks = timeline(stock_changes(snapshots, F.greatest("units", F.lit(0))), ordered_units(lines, monday))
    covered = F.least("ordered", F.coalesce("stock", F.lit(0)))
    totals = (weeks.where(F.col("ordered").isNotNull()).groupBy("product_id")
                   .agg(F.sum("ordered").alias("ordered"), F.sum(covered).alias("covered")))
    products = read_table(spark, data_dir, "product_catalog", "product_id", "product_name")
    return products.join(totals, "product_id", "left").select(
        "product_id", "product_name", F.coalesce("ordered", F.lit(0)).alias("ordered_units"),
        F.coalesce("covered", F.lit(0)).alias("covered_units"), (F.col("covered") / F.col("ordered")).alias("fill_rate"))


SUPPLIER_FILL_RATE_SQL = """
WITH counts AS (
  SELECT product_id, supplier_id, snapshot_date AS day, arg_max(units_on_hand, snapshot_id) AS units
  FROM stock_snapshots WHERE units_on_hand IS NOT NULL GROUP BY ALL),
weeks AS (
  SELECT product_id, CAST(date_trunc('week', order_date) AS DATE) AS monday, SUM(quantity) AS ordered
  FROM order_lines WHERE quantity > 0 AND order_date IS NOT NULL GROUP BY ALL),
levels AS (
  SELECT w.product_id, w.monday, c.supplier_id, greatest(arg_max(c.units, c.day), 0) AS units
  FROM weeks w JOIN counts c ON c.product_id = w.product_id AND c.day <= w.monday GROUP BY ALL),
stock AS (SELECT product_id, monday, SUM(units) AS units FROM levels GROUP BY ALL),
totals AS (
  SELECT w.product_id, SUM(w.ordered) AS ordered, SUM(least(w.ordered, COALESCE(s.units, 0))) AS covered
  FROM weeks w LEFT JOIN stock s ON s.product_id = w.product_id AND s.monday = w.monday GROUP BY 1)
SELECT p.product_id, p.product_name, CAST(COALESCE(t.ordered, 0) AS BIGINT) AS ordered_units,
       CAST(COALESCE(t.covered, 0) AS BIGINT) AS covered_units,
       CAST(t.covered AS DOUBLE) / CAST(t.ordered AS DOUBLE) AS fill_rate
FROM product_catalog p LEFT JOIN totals t ON t.product_id = p.product_id
"""
