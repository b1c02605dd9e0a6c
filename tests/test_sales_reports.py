"""Sales reports against their SQL statements, on clean and odd data."""

import pytest

from conftest import check_against_sql
from ledgerlake.plans import sales

CASES = [
    (sales.top_products, sales.TOP_PRODUCTS_SQL),
    (sales.revenue_daily, sales.REVENUE_DAILY_SQL),
    (sales.revenue_monthly, sales.REVENUE_MONTHLY_SQL),
    (sales.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
    (sales.product_sales_ranking, sales.PRODUCT_SALES_RANKING_SQL),
    (sales.customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL),
    (sales.repeat_customers, sales.REPEAT_CUSTOMERS_SQL),
    (sales.customer_tiers, sales.CUSTOMER_TIERS_SQL),
    (sales.category_revenue_by_year, sales.CATEGORY_REVENUE_BY_YEAR_SQL),
    (sales.category_value_counts, sales.CATEGORY_VALUE_COUNTS_SQL),
    (sales.monthly_distinct_customers, sales.MONTHLY_DISTINCT_CUSTOMERS_SQL),
    (sales.top_lines_per_category, sales.TOP_LINES_PER_CATEGORY_SQL),
    (sales.salted_customer_totals, sales.SALTED_CUSTOMER_TOTALS_SQL),
    (sales.key_skew_profile, sales.KEY_SKEW_PROFILE_SQL),
    (sales.order_page, sales.ORDER_PAGE_SQL),
    (sales.product_revenue_refresh, sales.PRODUCT_REVENUE_REFRESH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)


@pytest.mark.parametrize("salts", [1, 3, 17])
def test_salting_does_not_change_totals(spark, small_dir, salts):
    base = sales.salted_customer_totals(spark, small_dir, salts=1).collect()
    other = sales.salted_customer_totals(spark, small_dir, salts=salts).collect()
    key = lambda r: (r.customer_id is None, r.customer_id or 0)
    assert sorted(base, key=key) == sorted(other, key=key)


def test_top_lines_uses_group_limit(spark, small_dir):
    plan = sales.top_lines_per_category(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
