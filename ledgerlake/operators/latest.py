"""Pick one row per key by an explicit order.

``row_number() == 1`` over a key is planned by Spark as a WindowGroupLimit:
each task keeps only its best row per key before the shuffle, so a key that
holds a large share of the rows is reduced map-side and never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every key under ``order`` (which should break all ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank_in_key", F.row_number().over(w))
              .filter(F.col("_rank_in_key") == 1)
              .drop("_rank_in_key"))


def latest_customers(customers: DataFrame) -> DataFrame:
    """Current record of each customer: greatest updated_at, then smallest
    name, then smallest email (NULLs last); remaining columns settle exact ties
    deterministically."""
    order = [F.col("updated_at").desc_nulls_last(),
             F.col("name").asc_nulls_last(),
             F.col("email").asc_nulls_last()]
    rest = [F.col(c).asc_nulls_last() for c in customers.columns
            if c not in ("customer_id", "updated_at", "name", "email")]
    return first_per_key(customers, ["customer_id"], order + rest)


def feed_version_order(prefix: Sequence[Column] = ()) -> list[Column]:
    """Order of order-feed versions, best first: greatest updated_at (NULL
    lowest), then ``prefix`` tie-breakers, then smallest amount, product and
    customer_name (NULLs last)."""
    return ([F.col("updated_at").desc_nulls_last()] + list(prefix) +
            [F.col("amount").asc_nulls_last(), F.col("product").asc_nulls_last(),
             F.col("customer_name").asc_nulls_last(), F.col("customer_code").asc_nulls_last(),
             F.col("category").asc_nulls_last(), F.col("quantity").asc_nulls_last()])
