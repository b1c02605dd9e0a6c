"""How much of a watched folder one micro-batch takes.

A micro-batch costs the same few seconds however little it holds, so their number
follows the bytes that arrived, not the number of files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

BATCH_BYTES = 128 << 20


def in_batches(reader: DataStreamReader, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """``reader`` taking files, oldest first, up to ``BATCH_BYTES`` in a micro-batch, or up
    to ``max_files_per_trigger`` files if that is given."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state is small, with as many state partitions as there are cores.

    Every micro-batch commits every partition of the state, even empty ones.  A query
    keeps the number it was first started with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, before)
