"""Customer JSON files loaded schemaless, then typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.json_docs import date_field, field
from ledgerlake.sources.files import read_json_documents


def typed_customers(docs: DataFrame) -> DataFrame:
    """Typed customer fields from a VARIANT column ``doc``; a missing field,
    a JSON null or a value that does not convert gives NULL."""
    d = F.col("doc")
    return docs.select(field(d, "$.customer_id", "bigint").alias("customer_id"),
                       field(d, "$.name", "string").alias("name"),
                       field(d, "$.city", "string").alias("city"),
                       field(d, "$.country", "string").alias("country"),
                       date_field(d, "$.signup_date").alias("signup_date"))


def load_customer_documents(spark: SparkSession, input_dir: str, docs_dir: str, typed_dir: str) -> DataFrame:
    """Store the raw documents (one semi-structured column, outer arrays
    split into rows) and the typed customers table; returns the typed table."""
    read_json_documents(spark, input_dir).write.mode("errorifexists").parquet(docs_dir)
    typed_customers(spark.read.parquet(docs_dir)).write.mode("errorifexists").parquet(typed_dir)
    return spark.read.parquet(typed_dir)
