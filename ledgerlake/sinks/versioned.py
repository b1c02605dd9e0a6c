"""Versioned table writes: changes to a Parquet table are written to a new
folder and readers are switched to it through the catalog.

Plain Parquet tables cannot be updated in place and a job must not overwrite
the folder it is reading, so an UPDATE, DELETE or schema change is a pure
DataFrame function followed by ``publish``: write the result to a fresh
version folder, then point the catalog table at it.  One writer per table is
assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def publish(df: DataFrame, table_root: str, table_name: str, partition_by: list[str] | None = None
            ) -> DataFrame:
    """Write ``df`` as a new version below ``table_root`` and switch the
    catalog table ``table_name`` to it; returns the table as readers see it."""
    spark = df.sparkSession
    version = f"{table_root.rstrip('/')}/version={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    if _table_exists(spark, table_name):
        if not partition_by and spark.table(table_name).schema == spark.read.parquet(version).schema:
            # Readers find the old version or the new one, never none.
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{version}'")
            spark.catalog.refreshTable(table_name)
            return spark.table(table_name)
        # New columns need a new entry.  The table is external: its data files stay.
        spark.sql(f"DROP TABLE {table_name}")
    spark.catalog.createTable(table_name, path=version, source="parquet")
    return spark.table(table_name)


def current_location(spark: SparkSession, table_name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def truncate(spark: SparkSession, table_root: str, table_name: str, schema: str) -> DataFrame:
    """Switch the catalog table ``table_name`` to a new, empty version with ``schema``.
    The data files of earlier versions stay."""
    return publish(spark.createDataFrame([], schema), table_root, table_name)
