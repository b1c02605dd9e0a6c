"""JSON order documents: item rows, header rows and multi-source ingestion.

Bodies are repaired and parsed into VARIANT values once; fields are read by
path.  Bodies that do not parse are kept aside (quarantine) with their
doc_id instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.json_docs import (ORDER_ITEM_FIELDS, field, items_array,
                                            order_header_columns, parse_document)
from ledgerlake.session import workspace
from ledgerlake.tables import read_table

log = logging.getLogger(__name__)

ITEM_COLUMNS = ("doc_id", "item_index", "order_id", "customer_id", "customer_name", "customer_email",
                "order_date", "total_amount", "payment_method", "product_name", "quantity", "price")


def parse_docs(docs: DataFrame) -> DataFrame:
    """Adds ``doc`` (VARIANT, NULL when the body does not parse)."""
    return docs.withColumn("doc", parse_document("body"))


def flatten_items(parsed: DataFrame) -> DataFrame:
    """One row per element of a parsed document's items list."""
    ok = parsed.filter(F.col("doc").isNotNull())
    exploded = ok.select("doc_id", "doc", F.posexplode(items_array(F.col("doc"))).alias("item_index", "item"))
    item_cols = [field(F.col("item"), path, t).alias(name) for name, path, t in ORDER_ITEM_FIELDS]
    return exploded.select("doc_id", F.col("item_index").cast("int").alias("item_index"),
                           *order_header_columns(F.col("doc")), *item_cols)


def order_doc_flatten(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten order documents to item rows; unparseable bodies go to a
    quarantine table with their doc_id; the items table is stored."""
    out_dir = out_dir or workspace(spark, "order_docs")
    parsed = parse_docs(read_table(spark, data_dir, "order_docs", "doc_id", "received_at", "body"))
    parsed.filter(F.col("doc").isNull()).select("doc_id", "received_at", "body") \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    flatten_items(parsed).write.mode("errorifexists").parquet(f"{out_dir}/items")
    return spark.read.parquet(f"{out_dir}/items")


# Repaired body and its JSON value in DuckDB.
_SQL_PARSED = r"""
parsed AS (
  SELECT doc_id, received_at,
         regexp_replace(body, '("(?:[^"\\]|\\.)*")|,\s*([}\]])', '\1\2', 'g') AS j
  FROM order_docs),
ok AS (SELECT * FROM parsed WHERE json_valid(j))
"""
_SQL_HEADER = """
  TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) AS order_id,
  TRY_CAST(json_extract_string(j, '$.customer.id') AS BIGINT) AS customer_id,
  json_extract_string(j, '$.customer.name') AS customer_name,
  json_extract_string(j, '$.customer.email') AS customer_email,
  TRY_STRPTIME(json_extract_string(j, '$.order_date'), '%Y-%m-%d')::DATE AS order_date,
  TRY_CAST(json_extract_string(j, '$.total_amount') AS DECIMAL(10,2)) AS total_amount,
  json_extract_string(j, '$.payment_method') AS payment_method"""

ORDER_DOC_FLATTEN_SQL = "WITH " + _SQL_PARSED + f"""
SELECT doc_id, CAST(i AS INTEGER) AS item_index, {_SQL_HEADER},
  json_extract_string(j, '$.items[' || i || '].product_name') AS product_name,
  TRY_CAST(json_extract_string(j, '$.items[' || i || '].quantity') AS INTEGER) AS quantity,
  TRY_CAST(json_extract_string(j, '$.items[' || i || '].price') AS DECIMAL(10,2)) AS price
FROM (SELECT *, unnest(range(CASE WHEN json_type(j, '$.items') = 'ARRAY'
                                  THEN CAST(json_array_length(j, '$.items') AS BIGINT) ELSE 0 END)) AS i FROM ok)
"""


def doc_headers(parsed: DataFrame) -> DataFrame:
    """One flat row per parsed document, customer fields prefixed."""
    ok = parsed.filter(F.col("doc").isNotNull())
    return ok.select("doc_id", *order_header_columns(F.col("doc")),
                     F.coalesce(F.size(items_array(F.col("doc"))), F.lit(0)).cast("int").alias("item_count"),
                     "received_at")


def order_doc_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat header row per order document with its item count."""
    parsed = parse_docs(read_table(spark, data_dir, "order_docs", "doc_id", "received_at", "body"))
    return doc_headers(parsed).select(
        F.col("doc_id"), "order_id", "customer_id", "customer_name", "customer_email", "order_date",
        "total_amount", "payment_method", F.greatest(F.col("item_count"), F.lit(0)).alias("item_count"),
        "received_at")


ORDER_DOC_HEADERS_SQL = "WITH " + _SQL_PARSED + f"""
SELECT doc_id, {_SQL_HEADER},
  CAST(CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_array_length(j, '$.items') ELSE 0 END AS INTEGER) AS item_count,
  received_at
FROM ok
"""


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def _api_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """API documents: headers without items."""
    parsed = parse_docs(read_table(spark, data_dir, "order_docs", "doc_id", "received_at", "body"))
    return _as_text(parsed.filter(F.col("doc").isNotNull()).select(*order_header_columns(F.col("doc"))))


SOURCES = {
    "file": lambda spark, data_dir: _as_text(read_table(spark, data_dir, "raw_sales_text")),
    "api": _api_source,
    "database": lambda spark, data_dir: _as_text(read_table(spark, data_dir, "payment_txns")),
}


def write_sources(frames: dict, out_dir: str, run_id: str, ingested_at: dt.datetime) -> dict[str, int]:
    """Write each source without exact repeats, stamped with run id and time, to its folder
    below ``out_dir``; returns the rows read per source.

    Sources are written one by one: one that fails, on opening (given as an exception
    instead of a frame) or while it is read, is logged and skipped, and the others load.
    """
    rows_in = {}
    for name, frame in frames.items():
        try:
            if not isinstance(frame, DataFrame):
                raise frame
            seen, path = Observation(), f"{out_dir}/source={name}"
            (frame.observe(seen, F.count(F.lit(1)).alias("rows")).distinct()
                  .withColumns({"run_id": F.lit(run_id), "ingested_at": F.lit(ingested_at).cast("timestamp")})
                  .write.parquet(path))
            # Spark may drop an empty input from the plan, and the count with it.
            rows_in[name] = 0 if frame.sparkSession.read.parquet(path).isEmpty() else seen.get["rows"]
        except Exception as error:
            log.warning("source %s skipped: %s", name, error)
    return rows_in


def read_sources(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sources written to ``out_dir`` as one table, tagged with ``source``; columns that
    a source lacks are NULL."""
    return spark.read.option("mergeSchema", "true").parquet(out_dir)


def multi_source_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Combine file, API and database rows into one tagged table, remove
    repeats within each source, write it, and report rows per source.  A
    source that fails to load is skipped; the others still load."""
    out_dir = f"{out_dir or workspace(spark, 'multi_source')}/unified"
    rows_in = write_sources(_guarded_sources(spark, data_dir), out_dir, run_id or uuid.uuid4().hex,
                            dt.datetime.now(dt.timezone.utc))
    counts = spark.createDataFrame(list(rows_in.items()), "source string, rows_in long")
    if not rows_in:
        return counts.withColumn("rows_out", F.lit(0).cast("long"))
    written = read_sources(spark, out_dir).groupBy("source").agg(F.count(F.lit(1)).alias("rows_out"))
    per_source = counts.join(written, "source", "left").select(
        "source", "rows_in", F.coalesce("rows_out", F.lit(0).cast("long")).alias("rows_out"))
    for row in per_source.collect():
        log.info("source %s: %d rows in, %d rows out", row.source, row.rows_in, row.rows_out)
    return per_source


def _guarded_sources(spark: SparkSession, data_dir: str) -> dict:
    out = {}
    for name, read in SOURCES.items():
        try:
            out[name] = read(spark, data_dir)  # a missing or unreadable source fails here
        except Exception as exc:
            out[name] = exc
    return out


MULTI_SOURCE_INGEST_SQL = "WITH " + _SQL_PARSED + f""",
api AS (SELECT {_SQL_HEADER} FROM ok)
SELECT 'file' AS source, (SELECT COUNT(*) FROM raw_sales_text) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_sales_text)) AS rows_out
UNION ALL SELECT 'api', (SELECT COUNT(*) FROM api), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM api))
UNION ALL SELECT 'database', (SELECT COUNT(*) FROM payment_txns),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment_txns))
"""
