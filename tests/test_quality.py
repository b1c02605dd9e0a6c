"""Quality rules, summary, SLAs and key checks against SQL, plus a small rule
fixture built here (customer rows are made up for the test)."""

import datetime as dt

import pytest

from conftest import check_against_sql
from ledgerlake.operators.quality import Rule, run_rules
from ledgerlake.plans import quality

CASES = [
    (quality.data_quality_rules, quality.DATA_QUALITY_RULES_SQL),
    (quality.dq_table_summary, quality.DQ_TABLE_SUMMARY_SQL),
    (quality.dq_sla_report, quality.DQ_SLA_REPORT_SQL),
    (quality.declared_key_check, quality.DECLARED_KEY_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)


def test_rule_semantics_on_fixture(spark):
    customers = spark.createDataFrame([
        (1, "Ann", "ann@example.test", 30, "US", "2020-01-05"),
        (2, "Bob", "   ", -3, "US", "2099-01-01"),
        (3, "Cy", "bad-email", None, "ZZ", "not a date"),
        (3, "Cy", "bad-email", None, "ZZ", "not a date"),
        (4, None, None, 200, None, None),
    ], "id long, name string, email string, age int, country string, joined string")
    rules = [Rule("c", "not_null", "email"), Rule("c", "unique", "id"), Rule("c", "range", "age", low=0, high=120),
             Rule("c", "format", "email", pattern=quality.EMAIL),
             Rule("c", "no_future", "joined", as_of=dt.date(2026, 1, 1)),
             Rule("c", "values", "country", allowed=("US",)), Rule("c", "row_count", low=1),
             Rule("c", "no_duplicate_rows")]
    got = {(r.rule, r.column_name): r.fails for r in run_rules({"c": customers}, rules).collect()}
    assert got == {("not_null", "email"): 2, ("unique", "id"): 2, ("range", "age"): 4,
                   ("format", "email"): 2, ("no_future", "joined"): 1, ("values", "country"): 3,
                   ("row_count", "*"): 0, ("no_duplicate_rows", "*"): 2}


def test_report_and_alerts_written(spark, small_dir, tmp_path):
    quality.dq_sla_report(spark, small_dir, out_dir=str(tmp_path))
    report = spark.read.json(str(tmp_path / "report")).first()
    assert report.rules == len(quality.RULES) and report.slas == 12
    alerts = spark.read.json(str(tmp_path / "alerts"))
    assert alerts.count() == (report.rules - report.rules_passed) + (report.slas - report.slas_passed)
