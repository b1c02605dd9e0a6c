"""Typical prices: quartiles that weigh each price by the units sold at it."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_upper
from ledgerlake.operators.aggregates import PartialAggregate, aggregate_by
from ledgerlake.plans import sql_text
from ledgerlake.tables import read_table


class PriceLevels(PartialAggregate):
    """Units sold, and the smallest prices at or below which 25, 50 and 75 percent of
    them went.  The state counts units per price, so parts give the exact result."""

    columns = ("price", "quantity")
    result = "units long, low_price decimal(10,2), median_price decimal(10,2), high_price decimal(10,2)"

    def summarize(self, rows: pd.DataFrame) -> Counter:
        sold: Counter = Counter()
        for price, quantity in zip(rows["price"], rows["quantity"]):
            sold[price] += int(quantity)
        return sold

    def merge(self, a: Counter, b: Counter) -> Counter:
        a.update(b)
        return a

    def finish(self, state: Counter) -> tuple:
        prices = sorted(state)
        upto = list(accumulate(state[price] for price in prices))
        return upto[-1], *(next(price for price, units in zip(prices, upto) if 4 * units >= quarter * upto[-1])
                           for quarter in (1, 2, 3))


def monthly_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles of each category and calendar month."""
    lines = read_table(spark, data_dir, "order_lines", "category", "order_date", "price", "quantity")
    counted = lines.where("quantity > 0 AND price IS NOT NULL AND order_date IS NOT NULL").select(
        clean_upper("category").alias("category"), F.trunc("order_date", "month").alias("month"), "price", "quantity")
    return aggregate_by(counted.where(F.col("category").isNotNull()), ["category", "month"], PriceLevels())


MONTHLY_PRICE_LEVELS_SQL = f"""
WITH sold AS (
  SELECT {sql_text.clean_upper('category')} AS category, CAST(date_trunc('month', order_date) AS DATE) AS month, price,
         SUM(quantity) AS units
  FROM order_lines WHERE quantity > 0 AND price IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3),
placed AS (
  SELECT *, SUM(units) OVER (PARTITION BY category, month ORDER BY price) AS upto,
         SUM(units) OVER (PARTITION BY category, month) AS total FROM sold WHERE category IS NOT NULL)
SELECT category, month, CAST(MAX(total) AS BIGINT) AS units, MIN(price) FILTER (4 * upto >= total) AS low_price,
       MIN(price) FILTER (2 * upto >= total) AS median_price, MIN(price) FILTER (4 * upto >= 3 * total) AS high_price
FROM placed GROUP BY 1, 2
"""
