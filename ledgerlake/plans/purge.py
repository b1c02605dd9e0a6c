"""Load staged order files so that each can safely leave the stage.

The rows of a run are written first; then the journal gets an entry for every file of
which all rows fit.  Only rows of files in the journal belong to the stored table, and a
file in the journal is never loaded again.  So a run may stop anywhere: before the
journal is written nothing was loaded, after it the files are merely still there.

Nothing is deleted here.  The journal tells the owner of the stage which files may go.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.staged import FEED_COLUMNS, FEED_FILE_SCHEMA, read_feed_files
from ledgerlake.sources.files import file_inventory
from ledgerlake.tables import read_if_written

JOURNAL = "file_name string, load_id string, rows long"


def journal(spark: SparkSession, table_dir: str) -> DataFrame:
    """The files whose rows are stored, with their load and row count."""
    return read_if_written(spark, f"{table_dir}/journal", JOURNAL)


def stored_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table: feed rows with ``file_name``."""
    rows = read_if_written(spark, f"{table_dir}/rows", f"file_name string, {FEED_FILE_SCHEMA}, load_id string")
    return rows.join(journal(spark, table_dir), ["file_name", "load_id"], "left_semi").select("file_name", *FEED_COLUMNS)


def load_for_purge(spark: SparkSession, stage_dir: str, table_dir: str) -> DataFrame:
    """Store the rows of all staged files that are not in the journal, and return one row
    per staged file: file_name, state (``loaded`` or ``failed``) and stored_rows.

    A file with a record that does not fit the feed's column types fails as a whole and
    holds up no other.  The owner may remove files with the state ``loaded``.
    """
    staged = file_inventory(spark, stage_dir, "*.csv").select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), "path")
    waiting = staged.join(journal(spark, table_dir), "file_name", "left_anti").collect()
    if waiting:
        load = uuid.uuid4().hex
        rows = read_feed_files(spark, [os.path.join(stage_dir, row["path"]) for row in waiting])
        rows.withColumn("load_id", F.lit(load)).write.mode("append").partitionBy("load_id").parquet(f"{table_dir}/rows")
        written = spark.read.schema("file_name string, _corrupt string, load_id string").parquet(f"{table_dir}/rows")
        counts = (written.where(F.col("load_id") == load).groupBy("file_name")
                         .agg(F.count(F.lit(1)).alias("rows"), F.count("_corrupt").alias("bad")))
        names = spark.createDataFrame([(row["file_name"],) for row in waiting], "file_name string")
        # A file without rows is loaded, too.  One small file: all entries appear at once.
        (names.join(counts, "file_name", "left").where(F.coalesce("bad", F.lit(0)) == 0)
              .select("file_name", F.lit(load).alias("load_id"), F.coalesce("rows", F.lit(0)).alias("rows"))
              .coalesce(1).write.mode("append").parquet(f"{table_dir}/journal"))
    return staged.join(journal(spark, table_dir), "file_name", "left").select(
        "file_name", F.when(F.col("load_id").isNull(), "failed").otherwise("loaded").alias("state"),
        F.coalesce("rows", F.lit(0)).alias("stored_rows"))
