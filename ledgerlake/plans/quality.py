"""The quality checks of the sales warehouse: rule results, per-table
summary, service levels, reports, alerts and declared keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.quality import Rule, key_violations, run_rules, summarize
from ledgerlake.session import workspace
from ledgerlake.tables import read_table

AS_OF = dt.date(2026, 1, 1)
# Customer e-mail pattern (Unicode word characters).
EMAIL = r"^[\w.-]+@[\w.-]+\.\w{2,}$"
# Country codes a customer may have.
COUNTRIES = ("US", "CA", "GB", "DE", "FR", "IN", "BR", "JP", "AU", "MX", "ES", "NL")
# Payment methods a transaction may have.
PAYMENT_METHODS = ("card", "upi", "wallet", "bank_transfer", "cod")

CHECKED_TABLES = ("shop_customers", "order_lines", "payment_txns")

RULES = (
    Rule("shop_customers", "not_null", "customer_id"),
    Rule("shop_customers", "not_null", "name"),
    Rule("shop_customers", "not_null", "email"),
    Rule("shop_customers", "unique", "customer_id"),
    Rule("shop_customers", "range", "age", low=0, high=120),
    Rule("shop_customers", "format", "email", pattern=EMAIL),
    Rule("shop_customers", "no_future", "signup_date", date_formats=("yyyy-MM-dd", "MM/dd/yyyy"),
         as_of=AS_OF),
    Rule("shop_customers", "values", "country", allowed=COUNTRIES),
    Rule("shop_customers", "row_count", low=1),
    Rule("order_lines", "not_null", "order_id"),
    Rule("order_lines", "not_null", "product_name"),
    Rule("order_lines", "unique", "order_id"),
    Rule("order_lines", "range", "total_amount", low=0.01, high=50000),
    Rule("order_lines", "range", "quantity", low=1, high=9999),
    Rule("order_lines", "values", "category", allowed_from=("product_catalog", "category")),
    Rule("order_lines", "fk", "customer_id", parent=("shop_customers", "customer_id")),
    Rule("payment_txns", "not_null", "txn_id"),
    Rule("payment_txns", "not_null", "payment"),
    Rule("payment_txns", "unique", "txn_id"),
    Rule("payment_txns", "no_duplicate_rows"),
    Rule("payment_txns", "range", "amount", low=0.01, high=100000),
    Rule("payment_txns", "values", "payment", allowed=PAYMENT_METHODS),
    Rule("payment_txns", "fk", "order_id", parent=("order_lines", "order_id")),
)

# Service levels per checked table: freshness hours, minimum pass rate in
# percent, row-count bounds, and run time in seconds.
SLA_LIMITS = {
    "shop_customers": {"freshness": 24, "pass_rate": 90, "volume": (1, 1_000_000), "latency": 300},
    "order_lines": {"freshness": 6, "pass_rate": 95, "volume": (1, 5_000_000), "latency": 600},
    "payment_txns": {"freshness": 1, "pass_rate": 98, "volume": (1, 50_000_000), "latency": 120},
}


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in CHECKED_TABLES + ("product_catalog",)}


def data_quality_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the rule suite and store the rule results table."""
    out_dir = out_dir or workspace(spark, "dq_results")
    run_rules(_tables(spark, data_dir), RULES).write.mode("errorifexists").parquet(f"{out_dir}/results")
    return spark.read.parquet(f"{out_dir}/results")


def dq_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules run, passed, failed and pass rate per checked table."""
    return summarize(run_rules(_tables(spark, data_dir), RULES))


def sla_results(results: DataFrame, tables: dict[str, DataFrame], events: DataFrame,
                as_of: dt.datetime) -> DataFrame:
    """Freshness, pass-rate, volume and latency checks per table."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    parts = []
    for table, lim in SLA_LIMITS.items():
        ev = events.filter(F.col("table_name") == table)
        loads = ev.filter((F.col("step") == "load") & (F.col("status") == "success"))
        fresh = loads.agg(((F.unix_micros(as_of_ts) - F.unix_micros(F.max("ended_at"))) / F.lit(3.6e9))
                          .alias("actual"))
        fresh = fresh.select(F.lit("freshness").alias("sla"), "actual",
                             F.lit(float(lim["freshness"])).alias("limit_value"),
                             F.coalesce(F.col("actual") <= lim["freshness"], F.lit(False)).alias("passed"))
        rate = results.filter(F.col("table_name") == table).agg(
            F.coalesce(F.bround(F.try_divide(F.lit(100.0) * F.count_if("passed"), F.count(F.lit(1))), 0),
                       F.lit(0.0)).alias("actual"))
        rate = rate.select(F.lit("pass_rate").alias("sla"), "actual",
                           F.lit(float(lim["pass_rate"])).alias("limit_value"),
                           (F.col("actual") >= lim["pass_rate"]).alias("passed"))
        lo, hi = lim["volume"]
        vol = tables[table].agg(F.count(F.lit(1)).cast("double").alias("actual"))
        vol = vol.select(F.lit("volume").alias("sla"), "actual", F.lit(float(lo)).alias("limit_value"),
                         F.col("actual").between(lo, hi).alias("passed"))
        latest_run = ev.agg(F.max_by("run_id", "started_at").alias("run_id"))
        run = ev.join(latest_run, "run_id")
        lat = run.agg(((F.unix_micros(F.max("ended_at")) - F.unix_micros(F.min("started_at"))) / F.lit(1e6))
                      .alias("actual"), F.count_if(F.col("ended_at").isNull()).alias("open_steps"),
                      F.count(F.lit(1)).alias("steps"))
        lat = lat.select(F.lit("latency").alias("sla"), "actual", F.lit(float(lim["latency"])).alias("limit_value"),
                         F.coalesce((F.col("actual") <= lim["latency"]) & (F.col("open_steps") == 0)
                                    & (F.col("steps") > 0), F.lit(False)).alias("passed"))
        for p in (fresh, rate, vol, lat):
            parts.append(p.select(F.lit(table).alias("table_name"), "sla",
                                  F.col("actual").cast("double").alias("actual"), "limit_value", "passed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(results: DataFrame, slas: DataFrame, out_dir: str, run_at: dt.datetime) -> None:
    """JSON report (run time, rule results, SLA results, totals) and alerts
    listing only failed rules and breached SLAs.  Both hold one row per rule
    or SLA, a bounded number."""
    rules_json = results.select(F.to_json(F.collect_list(F.struct("*"))).alias("rule_results"))
    slas_json = slas.select(F.to_json(F.collect_list(F.struct("*"))).alias("sla_results"))
    totals = results.agg(F.count(F.lit(1)).alias("rules"), F.count_if("passed").alias("rules_passed")) \
        .join(slas.agg(F.count(F.lit(1)).alias("slas"), F.count_if("passed").alias("slas_passed")))
    report = rules_json.join(slas_json).join(totals).withColumn("run_at", F.lit(run_at).cast("timestamp"))
    report.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/report")
    alerts = (results.filter(~F.col("passed")).select(
                  F.lit("rule").alias("kind"), "table_name", F.concat_ws(":", "rule", "column_name").alias("name"),
                  F.col("fails").cast("double").alias("value"))
              .unionByName(slas.filter(~F.col("passed")).select(
                  F.lit("sla").alias("kind"), "table_name", F.col("sla").alias("name"),
                  F.col("actual").alias("value"))))
    alerts.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/alerts")


def dq_sla_report(spark: SparkSession, data_dir: str,
                  as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
                  out_dir: str | None = None) -> DataFrame:
    """Service-level results per checked table; writes the JSON report and
    the alerts."""
    out_dir = out_dir or workspace(spark, "dq_report")
    tables = _tables(spark, data_dir)
    results = run_rules(tables, RULES).cache()
    slas = sla_results(results, tables, read_table(spark, data_dir, "step_events"), as_of).cache()
    write_report(results, slas, out_dir, as_of)
    return slas


# Declared keys of the star tables.
DECLARED_KEYS = (
    ("pk_product_catalog", "primary_key", "product_catalog", "product_id"),
    ("pk_order_docs", "primary_key", "order_docs", "doc_id"),
    ("fk_order_lines_product", "foreign_key", "order_lines", "product_id", "product_catalog", "product_id"),
    ("fk_payment_txns_order", "foreign_key", "payment_txns", "order_id", "order_lines", "order_id"),
)


def declared_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared primary and foreign keys."""
    names = {t for con in DECLARED_KEYS for t in (con[2],) + tuple(con[4:5])}
    tables = {t: read_table(spark, data_dir, t) for t in names}
    return key_violations(tables, DECLARED_KEYS)


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^[\\s\\v\\x{{85}}\\p{{Z}}]+|[\\s\\v\\x{{85}}\\p{{Z}}]+$', '', 'g')"


# Columns of the tables whose whole rows are compared.
_SQL_TABLE_COLUMNS = {"payment_txns": ("txn_id", "order_id", "customer_id", "payment", "amount", "status",
                                       "created_at", "updated_at")}
_SQL_EMAIL = r"^[\pL\pN\pM_.-]+@[\pL\pN\pM_.-]+\.[\pL\pN\pM_]{2,}$"


def _rule_sql(r: Rule) -> str:
    t, c = r.table, r.column
    head = f"SELECT '{t}' AS table_name, '{r.rule}' AS rule, '{c}' AS column_name, "
    if r.rule == "not_null":
        blank = f" OR {_strip(c)} = ''" if c in ("name", "email", "product_name", "payment") else ""
        return head + f"COUNT(*) FILTER (WHERE {c} IS NULL{blank}) AS fails FROM {t}"
    if r.rule == "unique":
        return head + f"COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS fails FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY {c})"
    if r.rule == "no_duplicate_rows":
        cols = ", ".join(_SQL_TABLE_COLUMNS[t])
        return head + f"COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS fails FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY {cols})"
    if r.rule == "range":
        v = f"TRY_CAST({c} AS DOUBLE)"
        return head + f"COUNT(*) FILTER (WHERE {v} IS NULL OR isnan({v}) OR {v} < {r.low} OR {v} > {r.high}) AS fails FROM {t}"
    if r.rule == "format":
        return head + (f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {_strip(c)} <> '' "
                       f"AND NOT regexp_matches({c}, '{_SQL_EMAIL}')) AS fails FROM {t}")
    if r.rule == "no_future":
        d = f"COALESCE(TRY_STRPTIME({c}, '%Y-%m-%d'), TRY_STRPTIME({c}, '%m/%d/%Y'))::DATE"
        return head + f"COUNT(*) FILTER (WHERE {d} > DATE '{r.as_of}') AS fails FROM {t}"
    if r.rule == "values" and r.allowed is not None:
        vals = ", ".join(f"'{v}'" for v in r.allowed)
        return head + f"COUNT(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN ({vals})) AS fails FROM {t}"
    if r.rule == "values":
        vt, vc = r.allowed_from
        return head + (f"COUNT(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN "
                       f"(SELECT {vc} FROM {vt} WHERE {vc} IS NOT NULL)) AS fails FROM {t}")
    if r.rule == "fk":
        pt, pc = r.parent
        return head + (f"COUNT(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN "
                       f"(SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)) AS fails FROM {t}")
    if r.rule == "row_count":
        return head + f"CASE WHEN COUNT(*) < {int(r.low)} THEN 1 ELSE 0 END AS fails FROM {t}"
    raise ValueError(r.rule)


_RULES_SQL = "\nUNION ALL\n".join(_rule_sql(r) for r in RULES)

DATA_QUALITY_RULES_SQL = f"""
SELECT table_name, rule, column_name, fails = 0 AS passed, CAST(fails AS BIGINT) AS fails
FROM ({_RULES_SQL})
"""

DQ_TABLE_SUMMARY_SQL = f"""
SELECT table_name, COUNT(*) AS total, COUNT(*) FILTER (WHERE passed) AS passed,
       COUNT(*) FILTER (WHERE NOT passed) AS failed,
       CAST(round_even(100.0 * COUNT(*) FILTER (WHERE passed) / COUNT(*), 1) AS DOUBLE) AS pass_rate
FROM ({DATA_QUALITY_RULES_SQL}) GROUP BY table_name
"""

DECLARED_KEY_CHECK_SQL = """
SELECT 'pk_product_catalog' AS constraint_name, 'primary_key' AS kind,
       COALESCE(SUM(n) FILTER (WHERE product_id IS NULL OR n > 1), 0)::BIGINT AS violations
FROM (SELECT product_id, COUNT(*) AS n FROM product_catalog GROUP BY product_id)
UNION ALL
SELECT 'pk_order_docs', 'primary_key', COALESCE(SUM(n) FILTER (WHERE doc_id IS NULL OR n > 1), 0)::BIGINT
FROM (SELECT doc_id, COUNT(*) AS n FROM order_docs GROUP BY doc_id)
UNION ALL
SELECT 'fk_order_lines_product', 'foreign_key', COUNT(*) FROM order_lines l
WHERE l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = l.product_id)
UNION ALL
SELECT 'fk_payment_txns_order', 'foreign_key', COUNT(*) FROM payment_txns t
WHERE t.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = t.order_id)
"""
DECLARED_KEY_CHECK_SQL = f"SELECT *, violations = 0 AS holds FROM ({DECLARED_KEY_CHECK_SQL})"


def _sla_sql() -> str:
    parts = []
    for t, lim in SLA_LIMITS.items():
        lo, hi = lim["volume"]
        parts.append(f"""
SELECT '{t}' AS table_name, 'freshness' AS sla,
       (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(MAX(ended_at))) / 3.6e9 AS actual,
       {float(lim['freshness'])} AS limit_value,
       COALESCE((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(MAX(ended_at))) / 3.6e9 <= {lim['freshness']}, false) AS passed
FROM step_events WHERE table_name = '{t}' AND step = 'load' AND status = 'success'
UNION ALL
SELECT '{t}', 'pass_rate', COALESCE(CAST(round_even(100.0 * COUNT(*) FILTER (WHERE passed) / COUNT(*), 0) AS DOUBLE), 0.0),
       {float(lim['pass_rate'])},
       COALESCE(round_even(100.0 * COUNT(*) FILTER (WHERE passed) / COUNT(*), 0), 0) >= {lim['pass_rate']}
FROM ({DATA_QUALITY_RULES_SQL}) WHERE table_name = '{t}'
UNION ALL
SELECT '{t}', 'volume', CAST(COUNT(*) AS DOUBLE), {float(lo)}, COUNT(*) BETWEEN {lo} AND {hi} FROM {t}
UNION ALL
SELECT '{t}', 'latency', (epoch_us(MAX(ended_at)) - epoch_us(MIN(started_at))) / 1e6, {float(lim['latency'])},
       COALESCE((epoch_us(MAX(ended_at)) - epoch_us(MIN(started_at))) / 1e6 <= {lim['latency']}
                AND COUNT(*) FILTER (WHERE ended_at IS NULL) = 0 AND COUNT(*) > 0, false)
FROM step_events WHERE table_name = '{t}'
  AND run_id = (SELECT arg_max(run_id, started_at) FROM step_events WHERE table_name = '{t}')""")
    return "\nUNION ALL\n".join(parts)


DQ_SLA_REPORT_SQL = _sla_sql()
