"""History joins, baskets, stock, price levels, statements and reporting views: against
SQL on the tables, and against plain Python on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql
from ledgerlake.operators.aggregates import aggregate_by
from ledgerlake.operators.asof import as_of
from ledgerlake.plans import baskets, history, price_levels, reconciliation, reporting, statements, stock, winback
from ledgerlake.sinks.copartitioned import write_by_key

CASES = [
    (history.sales_customer_history, history.SALES_CUSTOMER_HISTORY_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (stock.stock_out_periods, stock.STOCK_OUT_PERIODS_SQL),
    (stock.supplier_fill_rate, stock.SUPPLIER_FILL_RATE_SQL),
    (reporting.billing_gap_report, reporting.BILLING_GAP_REPORT_SQL),
    (winback.lapsed_customers, winback.LAPSED_CUSTOMERS_SQL),
    (reconciliation.feed_load_reconciliation, reconciliation.FEED_LOAD_RECONCILIATION_SQL),
    (price_levels.monthly_price_levels, price_levels.MONTHLY_PRICE_LEVELS_SQL),
    (statements.customer_account_statement, statements.CUSTOMER_ACCOUNT_STATEMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)


def test_as_of_equals_a_search_for_each_row(spark):
    rng = random.Random(5)
    # Key 1 has most rows and spreads over slices; key 9 has no version.
    versions = [(k, t, f"v{k}-{t}-{n}", n) for k in (1, 2, 3) for t in rng.sample(range(60), 12) for n in (0, 1)]
    rows = [(i, rng.choice([1] * 8 + [2, 3, 9, None]), rng.choice([None, *range(60)])) for i in range(600)]
    rows += rows[:20]
    found = as_of(spark.createDataFrame(rows, "id long, k long, t int").repartition(8),
                  spark.createDataFrame(versions, "k long, since int, name string, n int"), "k", "t", "since", "n",
                  ["name"])

    def plain(k, t):
        own = sorted((since, n, name) for key, since, name, n in versions if key == k)
        if t is None or not own:
            return None
        begun = [v for v in own if v[0] <= t]
        return (begun[-1] if begun else own[0])[2]

    got = sorted((tuple(r) for r in found.collect()), key=str)
    assert got == sorted(((*r, plain(r[1], r[2])) for r in rows), key=str)


def test_the_history_dimension_has_gapless_periods(spark, small_dir, tmp_path):
    history.sales_customer_history(spark, small_dir, str(tmp_path))
    versions = spark.read.parquet(str(tmp_path / "dim_customer_history")).toPandas().sort_values("valid_from")
    for _, one in versions.groupby("customer_id"):
        assert list(one["valid_to"][:-1]) == list(one["valid_from"][1:])
        assert list(one["is_current"]) == [False] * (len(one) - 1) + [True]


def test_a_very_large_order_is_cut_into_blocks(spark, tmp_path):
    rng = random.Random(2)
    orders = {0: set(range(40))} | {i: set(rng.sample(range(60), rng.randint(1, 5))) for i in range(1, 40)}
    lines = [(o, p) for o, products in orders.items() for p in products for _ in range(rng.randint(1, 2))]
    spark.createDataFrame(lines, "order_id long, product_id long").write.parquet(str(tmp_path / "order_lines.parquet"))
    pairs = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    held = Counter(p for products in orders.values() for p in products)
    found = {(r[0], r[1]): tuple(r)[2:]
             for r in baskets.products_bought_together(spark, str(tmp_path), 2, block_items=7).collect()}
    assert found.keys() == {pair for pair, n in pairs.items() if n >= 2}
    for (a, b), (n, ab, ba, lift) in found.items():
        assert n == pairs[a, b]
        assert (ab, ba, lift) == pytest.approx((n / held[a], n / held[b], n * 40 / (held[a] * held[b])))


def stock_tables(spark, folder, snapshots, lines):
    spark.createDataFrame(snapshots, "snapshot_id long, supplier_id long, product_id long, snapshot_date date, "
                                     "units_on_hand int").write.parquet(f"{folder}/stock_snapshots.parquet")
    spark.createDataFrame(lines, "product_id long, order_date date, quantity int").write.parquet(f"{folder}/order_lines.parquet")
    spark.createDataFrame([(p, f"p{p}") for p in range(1, 5)], "product_id long, product_name string") \
         .write.parquet(f"{folder}/product_catalog.parquet")


def test_stock_out_runs_and_fill_rates(spark, tmp_path):
    def day(n):
        return dt.date(2024, 1, n)  # the 1st is a Monday

    snapshots = [
        (1, 1, 1, day(1), 0), (2, 1, 1, day(3), -4), (3, 1, 1, day(5), 7), (4, 1, 1, day(9), 0),  # touching, then open
        (5, 1, 2, day(1), 5), (6, 2, 2, day(4), 0), (7, 1, 2, day(8), 0), (7, 1, 2, day(8), 0), (8, 2, 2, day(10), 3),
        (9, 1, 3, day(1), 0), (10, 1, 3, day(1), 2), (11, 1, 3, day(5), None)]  # recounted on the same day
    lines = [(1, day(2), 3), (1, day(4), 2), (1, day(4), 2), (1, day(6), 9), (1, day(9), 1), (1, day(30), 4),
             (1, day(2), -5), (1, None, 8), (2, day(9), 6), (2, day(10), 7), (3, day(2), 1), (4, day(2), 5)]
    stock_tables(spark, tmp_path, snapshots, lines)
    runs = sorted(map(tuple, stock.stock_out_periods(spark, str(tmp_path)).collect()))
    assert runs == [(1, day(1), day(4), 7), (1, day(9), None, 5), (2, day(8), day(9), 6)]
    rates = {r[0]: tuple(r)[2:4] for r in stock.supplier_fill_rate(spark, str(tmp_path)).collect()}
    # Product 1 has 0 units on the first Monday, 7 on the second, none later.
    assert rates == {1: (21, 1), 2: (13, 0), 3: (1, 1), 4: (5, 0)}


def test_other_sessions_can_query_the_report(spark, small_dir):
    rows = reporting.billing_gap_report(spark, small_dir, "billing_test").collect()
    again = spark.newSession().sql("SELECT * FROM billing_test.billing_gap_report ORDER BY position").collect()
    assert rows == again and len(rows) > 10
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_an_aggregate_in_parts_equals_the_whole(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "a", None]), rng.choice([1.5, 2.25, 9.0, 100.0]), rng.randint(1, 9))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, price double, quantity int").select(
        "k", F.col("price").cast("decimal(10,2)").alias("price"), "quantity").repartition(12)
    found = {r["k"]: tuple(map(float, tuple(r)[1:])) for r in aggregate_by(df, ["k"], price_levels.PriceLevels()).collect()}
    for key in ("hot", "a", None):
        units = sorted(p for k, p, n in rows if k == key for _ in range(n))
        assert found[key] == (len(units), *(units[-(-len(units) * q // 4) - 1] for q in (1, 2, 3)))


def test_tables_stored_alike_join_without_a_shuffle(spark, tmp_path):
    left = spark.range(2000).withColumn("k", F.when(F.col("id") < 1000, 7).otherwise(F.col("id")))
    right = spark.range(1500).select((F.col("id") + 700).alias("k"), F.lit("x").alias("v"))
    a = write_by_key(left, "alike_left", str(tmp_path / "a"), "k", 4)
    b = write_by_key(right, "alike_right", str(tmp_path / "b"), "k", 4)
    joined = a.hint("merge").join(b, "k")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == left.join(right, "k").count()
    for name in ("alike_left", "alike_right"):
        spark.sql(f"DROP TABLE {name}")
