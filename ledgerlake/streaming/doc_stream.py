"""Order documents parsed continuously as they are received.

Each micro-batch writes its parsed items and its quarantined bodies under
its own batch id (overwrite), so a replayed batch replaces its own output
and a restart neither loses nor repeats documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.order_docs import ITEM_COLUMNS, flatten_items, parse_docs
from ledgerlake.streaming.micro_batches import in_batches
from ledgerlake.tables import read_if_written

DOC_SCHEMA = "doc_id bigint, received_at timestamp, body string"
ITEM_SCHEMA = ("doc_id bigint, item_index int, order_id bigint, customer_id bigint, customer_name string, "
               "customer_email string, order_date date, total_amount decimal(10,2), payment_method string, "
               "product_name string, quantity int, price decimal(10,2)")


def run_doc_stream(spark: SparkSession, docs_dir: str, checkpoint_dir: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse every document file available now into items and quarantine,
    one replay-safe folder per micro-batch; returns all items so far."""
    docs = in_batches(spark.readStream.schema(DOC_SCHEMA), max_files_per_trigger).parquet(docs_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_docs(batch).cache()
        part = f"batch_id={batch_id:012d}"
        parsed.filter(F.col("doc").isNull()).select("doc_id", "received_at", "body") \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}")
        flatten_items(parsed).write.mode("overwrite").parquet(f"{out_dir}/items/{part}")
        parsed.unpersist()

    query = (docs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_items(spark, out_dir)


def read_items(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_if_written(spark, f"{out_dir}/items", ITEM_SCHEMA).select(*ITEM_COLUMNS)
