"""Order feed reports against SQL; merge rules on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql
from ledgerlake.operators.merge import merge_in_load_order, merge_upsert
from ledgerlake.plans import feed

CASES = [
    (feed.latest_order_versions, feed.LATEST_ORDER_VERSIONS_SQL),
    (feed.feed_merge_upsert, feed.FEED_MERGE_UPSERT_SQL),
    (feed.order_table_schema_change, feed.ORDER_TABLE_SCHEMA_CHANGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_matches_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)


def test_upsert_twice_inserts_nothing(spark, small_dir):
    feed_df = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    target, source = feed.split_feed(feed_df, "orders_2025-01-01")
    once = merge_upsert(target, source, "order_id").drop("action")
    twice = merge_upsert(once, source, "order_id")
    assert twice.filter(F.col("action") == "inserted").count() == 0
    assert sorted(once.collect()) == sorted(twice.drop("action").collect())


def _ts(h):
    return None if h is None else dt.datetime(2024, 1, 1, h)


def test_sequential_merge_closed_form(spark):
    # (key, rank, updated_at hour, value): one candidate per key and load step.
    rows = [(1, 0, 5, "a"), (1, 1, 7, "b"), (1, 2, 7, "c"), (1, 3, None, "d"),
            (2, 0, None, "e"), (2, 1, 9, "f"),
            (3, 0, 4, "g"), (3, 1, 3, "h")]
    df = spark.createDataFrame([(k, r, _ts(h), v) for k, r, h, v in rows],
                               "k long, r int, updated_at timestamp, v string")
    got = {row.k: row.v for row in merge_in_load_order(df, "k", "r").collect()}
    # Sequential application: 1 -> b (c ties, d NULL), 2 -> e (NULL never replaced), 3 -> g.
    assert got == {1: "b", 2: "e", 3: "g"}
    state = {}
    for k, r, h, v in sorted(rows, key=lambda x: x[1]):
        if k not in state:
            state[k] = (h, v)
        elif h is not None and state[k][0] is not None and h > state[k][0]:
            state[k] = (h, v)
    assert got == {k: v for k, (h, v) in state.items()}


def test_evolved_table_accepts_discount(spark, small_dir, tmp_path):
    out = feed.order_table_schema_change(spark, small_dir, table_root=str(tmp_path))
    assert dict(out.dtypes)["quantity"] == "bigint" and "customer_name" not in out.columns
    extra = out.limit(1).withColumn("discount", F.lit(1.5).cast("decimal(10,2)"))
    extra.write.mode("append").parquet(str(tmp_path / "appended"))
    assert spark.read.parquet(str(tmp_path / "appended")).first().discount is not None
