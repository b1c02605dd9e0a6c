"""Order-level facts derived from sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orders_from_lines(lines: DataFrame) -> DataFrame:
    """One row per order_id: smallest non-NULL customer_id and order_date of its
    lines and the exact sum of their non-NULL totals (NULL if none).

    A plain grouped aggregate: Spark combines map-side, so an order or a
    customer with very many lines costs no more than a small one.
    """
    return (lines.groupBy("order_id")
                 .agg(F.min("customer_id").alias("customer_id"),
                      F.min("order_date").alias("order_date"),
                      F.sum("total_amount").alias("order_total")))
