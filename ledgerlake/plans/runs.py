"""Job run monitoring: step metrics, failure alarms and a step recorder for
our own jobs."""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import workspace
from ledgerlake.tables import read_table

RUN_EVENT_SCHEMA = ("run_id string, job string, table_name string, step string, status string, "
                    "started_at timestamp, ended_at timestamp, logged_at timestamp, "
                    "rows_loaded bigint, error_type string, message string")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class _Step:
    rows: int | None = None


class StepRecorder:
    """Times the steps of one job run and appends one run event per step
    (success or failure, duration, rows) to a run-events table with the same
    columns as ``step_events``.  A failed step is recorded and re-raised."""

    def __init__(self, spark: SparkSession, table_dir: str, job: str, table_name: str,
                 run_id: str | None = None):
        self.spark, self.table_dir, self.job, self.table_name = spark, table_dir, job, table_name
        self.run_id = run_id or f"run-{uuid.uuid4().hex}"

    @contextlib.contextmanager
    def step(self, name: str):
        started, handle = _now(), _Step()
        try:
            yield handle
        except Exception as exc:
            self._append(name, "failure", started, handle.rows, type(exc).__name__, str(exc))
            raise
        self._append(name, "success", started, handle.rows, None, None)

    def _append(self, step, status, started, rows, error_type, message):
        ended = _now()
        row = (self.run_id, self.job, self.table_name, step, status, started, ended, ended,
               rows if rows is not None else 0, error_type, message)
        self.spark.createDataFrame([row], RUN_EVENT_SCHEMA).write.mode("append").parquet(self.table_dir)


def unique_events(events: DataFrame) -> DataFrame:
    """Events delivered more than once (same run_id and step) count once."""
    return events.dropDuplicates(["run_id", "step"])


def step_durations(events: DataFrame) -> DataFrame:
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return events.withColumn("seconds", seconds)


def step_metrics(events: DataFrame) -> DataFrame:
    """Successes, failures, mean and top duration and rows loaded per job and
    step."""
    e = step_durations(unique_events(events))
    return e.groupBy("job", "step").agg(
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failure").alias("failures"),
        F.avg("seconds").alias("avg_seconds"), F.max("seconds").alias("max_seconds"),
        F.sum(F.when(F.col("status") == "success", F.col("rows_loaded"))).alias("rows_loaded"))


def step_metrics_summary(spark: SparkSession, data_dir: str, table_dir: str | None = None
                         ) -> DataFrame:
    """Per-step metrics of the run events.  Per-run step metrics are appended
    to a run-metrics table as a side output."""
    table_dir = table_dir or workspace(spark, "run_metrics")
    events = read_table(spark, data_dir, "step_events")
    per_run = step_durations(unique_events(events)).select(
        "run_id", "job", "table_name", "step", "status", "seconds", "rows_loaded")
    per_run.write.mode("append").parquet(table_dir)
    return step_metrics(events)


STEP_METRICS_SUMMARY_SQL = """
SELECT job, step, COUNT(*) FILTER (WHERE status = 'success') AS successes,
       COUNT(*) FILTER (WHERE status = 'failure') AS failures,
       AVG(s) AS avg_seconds, MAX(s) AS max_seconds,
       CAST(SUM(CASE WHEN status = 'success' THEN rows_loaded END) AS BIGINT) AS rows_loaded
FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS s FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, step) AS rn FROM step_events) WHERE rn = 1)
GROUP BY job, step
"""


def failure_windows(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Failed events per step and tumbling ``minutes`` window on started_at
    (windows aligned to the epoch); only windows with a failure appear."""
    failed = unique_events(events).filter(F.col("status") == "failure")
    w = F.window("started_at", f"{minutes} minutes")
    return (failed.groupBy("step", w.alias("w")).agg(F.count(F.lit(1)).alias("failures"))
                  .select("step", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "failures"))


def failure_alarm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alarm row for every five-minute period with a failed step."""
    return failure_windows(read_table(spark, data_dir, "step_events"))


FAILURE_ALARM_WINDOWS_SQL = """
SELECT step, ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, COUNT(*) AS failures
FROM (SELECT step, to_timestamp(floor(epoch(started_at) / 300) * 300) AS ws FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, step) AS rn FROM step_events)
      WHERE rn = 1 AND status = 'failure')
GROUP BY 1, 2
"""
