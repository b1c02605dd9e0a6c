"""Failure alarms computed continuously over step events.

Events are counted per step and 300-second window of started_at, each event
(run_id, step) once, and only when it was logged at most ``lateness`` after
its window's end.  That rule is a per-row filter, so the result does not
depend on how events are split into micro-batches.  A 15-minute watermark on
started_at bounds the state: for a stream in logged_at order, any event the
watermark would drop is already past the lateness allowance.

Two outputs: the alarm table is kept in update mode (every micro-batch
appends the windows it changed; the table is the latest count per window,
including windows still open when the stream stops), and alarms are emitted
in append mode, once per window, when the watermark has passed the window,
which is after its lateness allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.streaming.micro_batches import in_batches, start_stateful
from ledgerlake.tables import read_if_written

WINDOW_SECONDS = 300


def counted_failures(events: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    start = F.timestamp_seconds(F.floor(F.unix_seconds("started_at") / WINDOW_SECONDS) * WINDOW_SECONDS)
    end = start + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    on_time = F.col("logged_at") <= end + F.expr(f"INTERVAL {lateness_minutes} MINUTES")
    return events.filter((F.col("status") == "failure") & on_time)


def alarm_counts(events: DataFrame, lateness_minutes: int = 10, watermark: str = "15 minutes") -> DataFrame:
    failed = counted_failures(events.withWatermark("started_at", watermark), lateness_minutes)
    once = failed.dropDuplicates(["run_id", "step", "started_at"])
    w = F.window("started_at", f"{WINDOW_SECONDS} seconds")
    return (once.groupBy("step", w.alias("w")).agg(F.count(F.lit(1)).alias("failures"))
                .select("step", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "failures"))


def run_failure_alarm_stream(spark: SparkSession, events_dir: str, schema: str, checkpoint_dir: str,
                             out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alarm over every event file available now; returns the alarm
    table (latest count per step and window).  Files must have modification times in
    the order of their events' logged_at."""
    counts = alarm_counts(_events(spark, events_dir, schema, max_files_per_trigger))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
              .parquet(f"{out_dir}/updates/batch_id={batch_id:012d}"))

    query = start_stateful(spark, counts.writeStream.outputMode("update").foreachBatch(write_updates)
                           .option("checkpointLocation", f"{checkpoint_dir}/table").trigger(availableNow=True))
    query.awaitTermination()
    emitted = alarm_counts(_events(spark, events_dir, schema, max_files_per_trigger))
    alarms = start_stateful(spark, emitted.writeStream.outputMode("append").format("parquet")
                            .option("path", f"{out_dir}/emitted")
                            .option("checkpointLocation", f"{checkpoint_dir}/emitted").trigger(availableNow=True))
    alarms.awaitTermination()
    return latest_alarms(spark, out_dir)


def _events(spark: SparkSession, events_dir: str, schema: str, max_files_per_trigger: int | None) -> DataFrame:
    return in_batches(spark.readStream.schema(schema), max_files_per_trigger).parquet(events_dir)


def latest_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = read_if_written(spark, f"{out_dir}/updates", "step string, window_start timestamp, "
                              "window_end timestamp, failures bigint, batch_id bigint")
    latest = updates.groupBy("step", "window_start", "window_end").agg(
        F.max_by("failures", "batch_id").alias("failures"))
    return latest.filter(F.col("failures") >= 1)
