"""Raw sales text: routing, dead letters, typed-load validation and cleaning.

Raw rows arrive as text from CSV drops.  Every check is a column expression
(regular expressions and ``try_*`` conversions), so a row is judged in the
scan stage with no shuffle and no Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import DECIMAL_TEXT, INTEGER_TEXT, parse_date
from ledgerlake.functions.text import clean_text, strip_space
from ledgerlake.plans import sql_text
from ledgerlake.session import workspace
from ledgerlake.tables import read_table

RAW_FIELDS = ("order_id", "customer_id", "product_id", "order_date", "quantity", "product_name",
              "category", "price", "total_amount")
RAW_COLUMNS = ("source_file",) + RAW_FIELDS

# Rejection reasons, in the order the checks run.
REASONS = ("empty_row", "missing_field", "not_numeric", "bad_date", "out_of_range")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_sales_text", *RAW_COLUMNS)


def _all_empty(fields) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & clean_text(f).isNull()
    return cond


def rejection_reason(raw: DataFrame) -> Column:
    """First failing check of a raw sales row, NULL when it passes."""
    t = {f: clean_text(f) for f in RAW_FIELDS}
    missing = F.lit(False)
    for f in ("order_id", "product_id", "order_date", "quantity", "price"):
        missing = missing | t[f].isNull()
    not_numeric = (~t["order_id"].rlike(INTEGER_TEXT) | ~t["product_id"].rlike(INTEGER_TEXT)
                   | ~t["quantity"].rlike(INTEGER_TEXT) | ~t["price"].rlike(DECIMAL_TEXT))
    bad_date = parse_date(t["order_date"]).isNull()
    out_of_range = ((t["quantity"].try_cast("decimal(38,0)") < 1)
                    | (t["price"].try_cast("decimal(38,10)") <= 0))
    return (F.when(_all_empty(RAW_FIELDS), "empty_row")
             .when(missing, "missing_field")
             .when(not_numeric, "not_numeric")
             .when(bad_date, "bad_date")
             .when(out_of_range, "out_of_range"))


def route_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with ``status`` (accepted/rejected) and ``reason``."""
    reason = rejection_reason(raw)
    return raw.select(*[F.col(c) for c in raw.columns],
                      F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
                      reason.alias("reason"))


def route_invalid_sales_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Split raw sales rows into accepted and rejected with a reason.

    One write partitioned by status puts accepted rows in the clean table
    (``routed/status=accepted``) and rejected rows with reasons in the
    quarantine (``routed/status=rejected``); the result is read back.
    """
    out_dir = out_dir or workspace(spark, "route_invalid_sales_rows")
    routed = route_rows(_raw(spark, data_dir))
    routed.write.mode("errorifexists").partitionBy("status").parquet(f"{out_dir}/routed")
    back = spark.read.parquet(f"{out_dir}/routed")
    return back.select("source_file", clean_text("order_id").alias("order_id"), "status", "reason")


_T = {f: sql_text.clean_text(f) for f in RAW_FIELDS}
_SQL_REASON = f"""CASE
  WHEN {' AND '.join(f'{_T[f]} IS NULL' for f in RAW_FIELDS)} THEN 'empty_row'
  WHEN {' OR '.join(f'{_T[f]} IS NULL' for f in ('order_id', 'product_id', 'order_date', 'quantity', 'price'))} THEN 'missing_field'
  WHEN NOT regexp_full_match({_T['order_id']}, '[+-]?[0-9]+') OR NOT regexp_full_match({_T['product_id']}, '[+-]?[0-9]+')
    OR NOT regexp_full_match({_T['quantity']}, '[+-]?[0-9]+')
    OR NOT regexp_full_match({_T['price']}, '[+-]?[0-9]+([.][0-9]+)?') THEN 'not_numeric'
  WHEN NOT regexp_full_match({_T['order_date']}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    OR TRY_STRPTIME({_T['order_date']}, '%Y-%m-%d') IS NULL THEN 'bad_date'
  WHEN CAST({_T['quantity']} AS DECIMAL(38,0)) < 1 OR CAST({_T['price']} AS DECIMAL(38,10)) <= 0 THEN 'out_of_range'
END"""

ROUTE_INVALID_SALES_ROWS_SQL = f"""
SELECT source_file, {_T['order_id']} AS order_id,
       CASE WHEN r IS NULL THEN 'accepted' ELSE 'rejected' END AS status, r AS reason
FROM (SELECT *, {_SQL_REASON} AS r FROM raw_sales_text)
"""


def dead_letters(rejected: DataFrame, source: str, logged_at: dt.datetime) -> DataFrame:
    """Structured error records for rejected rows (needs a ``reason`` column).

    ``extra`` holds the raw fields by column name (NULLs kept); ``error_id``
    is a SHA-256 of the record content, so equal content gets equal ids.
    """
    fields = [c for c in rejected.columns if c not in ("status", "reason")]
    extra = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    base = rejected.select(F.lit("ERROR").alias("severity"), F.lit(source).alias("source"),
                           F.col("reason").alias("error_type"),
                           F.concat(F.lit("rejected: "), F.col("reason")).alias("message"),
                           extra.alias("extra"))
    content = F.to_json(F.struct("severity", "source", "error_type", "message", "extra"))
    return base.select(F.sha2(content, 256).alias("error_id"),
                       F.lit(logged_at).cast("timestamp").alias("logged_at"),
                       "severity", "source", "error_type", "message", "extra")


def dead_letter_records(spark: SparkSession, data_dir: str,
                        logged_at: dt.datetime | None = None,
                        table_dir: str | None = None) -> DataFrame:
    """Append one error record per rejected raw sales row to the dead-letter
    table and return this run's records."""
    logged_at = logged_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    table_dir = table_dir or workspace(spark, "dead_letters")
    routed = route_rows(_raw(spark, data_dir)).filter(F.col("status") == "rejected")
    records = dead_letters(routed, "raw_sales_text", logged_at)
    records.write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir).filter(F.col("logged_at") == F.lit(logged_at).cast("timestamp"))


# Target column types of the typed sales load, in check order.
TYPED_LOAD = (("order_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
              ("order_date", "date"), ("quantity", "int"), ("price", "decimal(10,2)"),
              ("total_amount", "decimal(10,2)"))


def _converts(c: Column, type_name: str) -> Column:
    """Does trimmed, non-empty text ``c`` convert to ``type_name`` exactly?"""
    if type_name == "date":
        return parse_date(c).isNotNull()
    if type_name.startswith("decimal"):
        precision, scale = (int(x) for x in type_name[8:-1].split(","))
        whole = precision - scale
        # Zeros in front and at the end do not change the value.
        pattern = rf"^[+-]?0*[0-9]{{1,{whole}}}(\.[0-9]{{1,{scale}}}0*)?$"
        return c.rlike(pattern)
    return c.rlike(INTEGER_TEXT) & c.try_cast(type_name).isNotNull()


def failing_column(raw: DataFrame) -> Column:
    """Name of the first column whose text would not load into its type."""
    expr = None
    for name, type_name in reversed(TYPED_LOAD):
        t = clean_text(name)
        fails = t.isNotNull() & ~_converts(t, type_name)
        expr = F.when(fails, F.lit(name)) if expr is None else F.when(fails, F.lit(name)).otherwise(expr)
    return expr


def copy_validate_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record that the typed load would reject, with its first
    failing column and raw text; nothing is written."""
    raw = _raw(spark, data_dir)
    col = failing_column(raw)
    flagged = raw.select("source_file", "order_id", col.alias("column_name"),
                         *[F.col(n).alias(f"_raw_{n}") for n, _ in TYPED_LOAD])
    value = F.coalesce(*[F.when(F.col("column_name") == n, F.col(f"_raw_{n}")) for n, _ in TYPED_LOAD])
    return (flagged.filter(F.col("column_name").isNotNull())
                   .select("source_file", "order_id", "column_name", value.alias("value")))


def _sql_converts(name: str, type_name: str) -> str:
    t = _T[name]
    if type_name == "date":
        return f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_STRPTIME({t}, '%Y-%m-%d') IS NOT NULL)"
    if type_name.startswith("decimal"):
        return f"regexp_full_match({t}, '[+-]?0*[0-9]{{1,8}}([.][0-9]{{1,2}}0*)?')"
    return f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS {type_name.upper()}) IS NOT NULL)"


COPY_VALIDATE_DRY_RUN_SQL = f"""
SELECT source_file, order_id, c AS column_name,
       CASE c {' '.join(f"WHEN '{n}' THEN {n}" for n, _ in TYPED_LOAD)} END AS value
FROM (SELECT *, CASE {' '.join(f"WHEN {_T[n]} IS NOT NULL AND NOT {_sql_converts(n, t)} THEN '{n}'" for n, t in TYPED_LOAD)} END AS c
      FROM raw_sales_text)
WHERE c IS NOT NULL
"""


# A date optionally followed by a time of day.
_DATE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _date_or_datetime(c: Column) -> Column:
    return F.when(c.rlike(_DATE_TIME_TEXT), parse_date(F.substring(c, 1, 10)))


def transform_sales(raw: DataFrame) -> DataFrame:
    """Clean raw sales text; quantity is derived as total_amount / price."""
    kept = raw.filter(~_all_empty(RAW_FIELDS))
    order_date = _date_or_datetime(clean_text("order_date"))
    price = clean_text("price")
    total = clean_text("total_amount")
    price_d = F.when(price.rlike(DECIMAL_TEXT), price.try_cast("double"))
    total_d = F.when(total.rlike(DECIMAL_TEXT), total.try_cast("double"))
    out = kept.select(
        "order_id", "customer_id", "product_id", order_date.alias("order_date"),
        "product_name", F.upper(strip_space("category")).alias("category"),
        price_d.alias("price"), total_d.alias("total_amount"))
    out = out.filter(F.col("order_date").isNotNull())
    qty = F.when(F.col("price") != 0, F.col("total_amount") / F.col("price"))
    return out.select("order_id", "customer_id", "product_id", "order_date",
                      F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                      "product_name", "category", "price", "total_amount",
                      qty.alias("quantity")).distinct()


def sales_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned raw sales with derived quantity, year and month."""
    return transform_sales(_raw(spark, data_dir))


_SQL_DATE_TIME = (f"CASE WHEN regexp_full_match({_T['order_date']}, "
                  f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
                  f"THEN TRY_STRPTIME(substr({_T['order_date']}, 1, 10), '%Y-%m-%d')::DATE END")
_SQL_DEC = "CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"
_SQL_NOT_EMPTY = "NOT (" + " AND ".join(f"{_T[f]} IS NULL" for f in RAW_FIELDS) + ")"

SALES_TRANSFORM_SQL = f"""
SELECT DISTINCT order_id, customer_id, product_id, d AS order_date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, product_name, upper({sql_text.strip('category')}) AS category,
       p AS price, t AS total_amount, CASE WHEN p <> 0 THEN t / p END AS quantity
FROM (SELECT *, {_SQL_DATE_TIME} AS d, {_SQL_DEC.format(t=_T['price'])} AS p,
             {_SQL_DEC.format(t=_T['total_amount'])} AS t
      FROM raw_sales_text WHERE {_SQL_NOT_EMPTY})
WHERE d IS NOT NULL
"""


def clean_lake_sales(raw: DataFrame, run_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Clean and enrich raw sales for the warehouse.

    Rows need a real date and decimal quantity, price and total; revenue is
    quantity x price rounded half-even to cents, computed in DECIMAL; repeats
    are removed with the source file still present, so the same row in two
    files stays twice.
    """
    kept = raw.filter(~_all_empty(RAW_FIELDS))
    num = {f: clean_text(f) for f in ("quantity", "price", "total_amount")}
    dec = {f: F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(30,8)")) for f, c in num.items()}
    ids = {f: F.when(clean_text(f).rlike(INTEGER_TEXT), clean_text(f).try_cast("bigint"))
           for f in ("order_id", "customer_id", "product_id")}
    order_date = _date_or_datetime(clean_text("order_date"))
    typed = kept.select(
        "source_file", ids["order_id"].alias("order_id"), ids["customer_id"].alias("customer_id"),
        ids["product_id"].alias("product_id"), order_date.alias("order_date"),
        dec["quantity"].alias("_q"), F.upper(strip_space("product_name")).alias("product_name"),
        F.upper(strip_space("category")).alias("category"), dec["price"].alias("_p"),
        dec["total_amount"].alias("_t"))
    typed = typed.filter(F.col("order_date").isNotNull() & F.col("_q").isNotNull()
                         & F.col("_p").isNotNull() & F.col("_t").isNotNull())
    out = typed.select(
        "source_file", "order_id", "customer_id", "product_id", "order_date",
        F.col("_q").cast("double").alias("quantity"), "product_name", "category",
        F.col("_p").cast("double").alias("price"), F.col("_t").cast("double").alias("total_amount"),
        F.bround(F.col("_q") * F.col("_p"), 2).cast("double").alias("revenue"),
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"))
    return (out.distinct().drop("source_file")
               .withColumn("run_id", F.lit(run_id))
               .withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")))
