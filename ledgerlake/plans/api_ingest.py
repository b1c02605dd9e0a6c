"""Order documents pulled from a paged JSON endpoint into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.api import Fetch, read_paged

DOC_FIELDS = ["doc_id", "received_at", "body"]


def ingest_order_documents(spark: SparkSession, fetch: Fetch, out_dir: str, page_size: int = 500,
                           partitions: int = 8) -> DataFrame:
    """Fetch every page (in parallel strides, 3 attempts per request, 10 s
    timeout) and write the documents table; a page that keeps failing fails
    the write, so nothing partial is committed."""
    raw = read_paged(spark, fetch, "doc_id bigint, received_at string, body string", DOC_FIELDS,
                     page_size=page_size, partitions=partitions, attempts=3, timeout=10.0)
    docs = raw.select("doc_id", F.col("received_at").cast("timestamp").alias("received_at"), "body")
    docs.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
