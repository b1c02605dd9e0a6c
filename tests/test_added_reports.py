"""Retention and reconciliation reports against SQL."""

import pytest

from conftest import check_against_sql
from ledgerlake.plans import cohorts, payments


@pytest.mark.parametrize("query,sql", [
    (cohorts.customer_cohort_retention, cohorts.CUSTOMER_COHORT_RETENTION_SQL),
    (payments.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
], ids=["customer_cohort_retention", "payment_reconciliation"])
def test_matches_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)
