"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Callers pass the folder; nothing here knows where data lives.
Selecting columns right after the read lets Catalyst prune the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The project's own tables (retail ELT inputs).
PROJECT_TABLES = (
    "order_lines", "raw_sales_text", "order_feed", "load_audit", "product_catalog",
    "shop_customers", "payment_txns", "order_docs", "app_log_lines", "weather_pulls",
    "step_events", "exam_marks", "stock_snapshots",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def register_views(spark: SparkSession, base_dir: str, names=PROJECT_TABLES) -> list[str]:
    """Register each table present in ``base_dir`` as a temporary view of the
    same name, so reports can also be written as ``spark.sql`` queries."""
    registered = []
    for name in names:
        path = table_path(base_dir, name)
        try:
            spark.read.parquet(path).createOrReplaceTempView(name)
        except Exception:
            continue
        registered.append(name)
    return registered


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; no rows where nothing was written yet.  Any
    other failure to read stops the caller."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table was written at ``path``."""
    try:
        spark.read.schema("_ string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
