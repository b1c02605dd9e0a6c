"""Stream order files as they land and keep the orders table merged.

The file source records in its checkpoint which files each micro-batch took,
so a restarted stream neither skips nor reloads a file.  A micro-batch only
reduces its files to the best version per (file, order) and appends those
candidates to the table's change log; the orders table is the sequential
upsert of all candidates in file-name order (see ``ChangeLogTable``), which
equals the batch merge of all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.merge import best_versions
from ledgerlake.plans.staged import FEED_COLUMNS, FEED_FILE_SCHEMA
from ledgerlake.sources.files import STAGED_CSV, decoded_path
from ledgerlake.streaming.micro_batches import in_batches
from ledgerlake.streaming.versioned_table import ChangeLogTable


def feed_file_stream(spark: SparkSession, watch_dir: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    reader = spark.readStream.schema(FEED_FILE_SCHEMA).option("header", "true").options(**STAGED_CSV)
    return (in_batches(reader, max_files_per_trigger).csv(watch_dir)
            .withColumn("file_name", F.element_at(F.split(decoded_path(F.col("_metadata.file_path")), "/"), -1)))


def run_feed_stream(spark: SparkSession, watch_dir: str, checkpoint_dir: str, table_root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now (in micro-batches), log the merged
    candidates and stop; returns the current orders table."""
    table = ChangeLogTable(spark, table_root, "order_id")

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        per_file = best_versions(batch.select("file_name", *FEED_COLUMNS), ["file_name", "order_id"])
        table.append(per_file.select(*FEED_COLUMNS, F.col("file_name").alias("_load_rank")), batch_id)

    query = (feed_file_stream(spark, watch_dir, max_files_per_trigger).writeStream
             .foreachBatch(log_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = table.current()
    return current.select(*FEED_COLUMNS) if current is not None else spark.createDataFrame([], FEED_FILE_SCHEMA)
