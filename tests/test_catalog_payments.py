"""Catalog, payment, profile and grading reports against SQL; join and NOT IN
semantics on small frames built here."""

import pytest

from conftest import check_against_sql
from ledgerlake.operators.joins import KeyNotUniqueError, join_kind_counts, validated_join
from ledgerlake.plans import catalog, exams, payments

CASES = [
    (catalog.catalog_join_counts, catalog.CATALOG_JOIN_COUNTS_SQL),
    (catalog.unsold_products, catalog.UNSOLD_PRODUCTS_SQL),
    (catalog.validated_product_join, catalog.VALIDATED_PRODUCT_JOIN_SQL),
    (catalog.category_price_stats, catalog.CATEGORY_PRICE_STATS_SQL),
    (payments.payments_without_order, payments.PAYMENTS_WITHOUT_ORDER_SQL),
    (payments.payment_amount_describe, payments.PAYMENT_AMOUNT_DESCRIBE_SQL),
    (payments.payment_method_summary, payments.PAYMENT_METHOD_SUMMARY_SQL),
    (payments.payment_status_update, payments.PAYMENT_STATUS_UPDATE_SQL),
    (payments.failed_payment_purge, payments.FAILED_PAYMENT_PURGE_SQL),
    (payments.column_null_profile, payments.COLUMN_NULL_PROFILE_SQL),
    (exams.exam_score_grading, exams.EXAM_SCORE_GRADING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)


def test_join_counts_with_duplicates_and_nulls(spark):
    left = spark.createDataFrame([(v,) for v in ["1", "1", "1", "2", "3", "A", None]], "id string")
    right = spark.createDataFrame([(v,) for v in ["1", "1", "2", "B", "A", None, None]], "id string")
    got = {r.join_kind: r.row_count for r in join_kind_counts(left, right, "id").collect()}
    assert got == {"inner": 8, "left": 10, "right": 11, "full": 13, "left_semi": 5,
                   "left_anti": 2, "cross": 49}


def test_validated_join_fails_when_sides_swapped(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    cat = spark.read.parquet(f"{small_dir}/product_catalog.parquet")
    assert validated_join(lines, cat, ["product_id"]).count() > 0
    with pytest.raises(KeyNotUniqueError):
        validated_join(cat, lines, ["product_id"])
