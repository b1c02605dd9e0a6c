"""Order window reports against SQL, and the balanced window operators
against plain windows on small frames built here, including NULLs, ties and a
dominant key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, check_against_sql
from ledgerlake.operators.windows import ranks, row_numbers, running_sum, with_neighbors
from ledgerlake.plans import orders

CASES = [
    (orders.customer_running_total, orders.CUSTOMER_RUNNING_TOTAL_SQL),
    (orders.order_moving_sum, orders.ORDER_MOVING_SUM_SQL),
    (orders.order_gap_days, orders.ORDER_GAP_DAYS_SQL),
    (orders.customer_order_ranks, orders.CUSTOMER_ORDER_RANKS_SQL),
    (orders.global_order_rank, orders.GLOBAL_ORDER_RANK_SQL),
    (orders.order_share_of_customer, orders.ORDER_SHARE_OF_CUSTOMER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_order_report_matches_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)


def _frame(spark, n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rng.random() < 0.5 else rng.choice([2, 3, 4, None])
        value = rng.choice([None, 5.0, 5.0, 7.5, float(rng.randint(0, 30))])
        day = rng.randint(1, 200)
        rows.append((i, key, value, day))
    df = spark.createDataFrame(rows, "id long, k long, v double, d int")
    return df.withColumn("dt", F.date_add(F.lit("2024-01-01").cast("date"), F.col("d")))


@pytest.mark.parametrize("slices", [1, 3, 16])
@pytest.mark.parametrize("keyed", [True, False])
def test_ranks_equal_plain_window(spark, slices, keyed):
    df = _frame(spark)
    got = ranks(df.select("id", "k", "v"), "v", "id", key="k" if keyed else None, slices=slices)
    w = Window.partitionBy("k") if keyed else Window.partitionBy()
    wo = w.orderBy(F.col("v").desc_nulls_last())
    expected = df.select("id", "k", "v",
                         F.row_number().over(w.orderBy(F.col("v").desc_nulls_last(), "id")).alias("row_number"),
                         F.rank().over(wo).alias("rank"), F.dense_rank().over(wo).alias("dense_rank"))
    assert_same_rows(got, expected.toPandas())


def test_running_sum_and_neighbors_equal_plain_window(spark):
    df = _frame(spark).filter(F.col("k").isNotNull())
    got = running_sum(df, "k", "dt", "v", "run")
    w = Window.partitionBy("k").orderBy("dt")
    expected = df.withColumn("run", F.sum("v").over(w))
    assert_same_rows(got.select("id", "run"), expected.select("id", "run").toPandas())
    got = with_neighbors(df, "k", ["dt", "id"], ["v", "dt"])
    w2 = Window.partitionBy("k").orderBy("dt", "id")
    expected = df.select("id", F.lag("v").over(w2).alias("prev_v"), F.lead("v").over(w2).alias("next_v"),
                         F.lag("dt").over(w2).alias("prev_dt"), F.lead("dt").over(w2).alias("next_dt"))
    assert_same_rows(got.select("id", "prev_v", "next_v", "prev_dt", "next_dt"), expected.toPandas())


@pytest.mark.parametrize("slices", [1, 5, 16])
def test_row_numbers_equal_plain_window(spark, slices):
    df = _frame(spark)
    order = [F.col("v").desc_nulls_last(), F.col("d").asc(), F.col("id").asc()]
    got = row_numbers(df.select("id", "v", "d"), order, slices=slices)
    expected = df.select("id", "v", "d", F.row_number().over(Window.orderBy(*order)).alias("row_number"))
    assert_same_rows(got, expected.toPandas())
