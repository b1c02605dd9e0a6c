"""Hourly weather payloads: per-payload statistics, readings as rows with gap
filling, and the hourly load job.

Payloads hold parallel arrays; they are turned into rows with ``transform``
and ``inline`` inside the scan stage, with no Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_utc_timestamp
from ledgerlake.operators.latest import first_per_key
from ledgerlake.operators.windows import with_fills
from ledgerlake.plans.runs import StepRecorder
from ledgerlake.session import workspace
from ledgerlake.tables import read_table

HOURLY_ARRAYS = ("time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m")


def _non_null(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def _mean(arr: Column) -> Column:
    vals = _non_null(arr)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(vals) > 0, total / F.size(vals))


def weather_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload: readings, temperature min/max/mean, mean humidity and top
    wind speed in metres per second, over the non-NULL array elements."""
    p = read_table(spark, data_dir, "weather_pulls", "pull_id", "station", "hourly")
    temps = F.col("hourly.temperature_2m")
    return p.select(
        "pull_id", "station", F.size(_non_null(temps)).alias("readings"),
        F.array_min(temps).alias("temp_min"), F.array_max(temps).alias("temp_max"),
        _mean(temps).alias("temp_mean"),
        _mean(F.col("hourly.relative_humidity_2m")).alias("humidity_mean"),
        (F.array_max(F.col("hourly.wind_speed_10m")) / F.lit(3.6)).alias("wind_max_ms"))


WEATHER_DAILY_STATS_SQL = """
SELECT pull_id, station, CAST(len(list_filter(hourly.temperature_2m, lambda x: x IS NOT NULL)) AS INTEGER) AS readings,
       list_min(hourly.temperature_2m) AS temp_min, list_max(hourly.temperature_2m) AS temp_max,
       list_avg(hourly.temperature_2m) AS temp_mean,
       list_avg(hourly.relative_humidity_2m) AS humidity_mean,
       list_max(hourly.wind_speed_10m) / 3.6 AS wind_max_ms
FROM weather_pulls
"""


def equal_lengths(hourly: Column) -> Column:
    size = F.size(hourly["time"])
    cond = F.lit(True)
    for a in HOURLY_ARRAYS[1:]:
        cond = cond & (F.size(hourly[a]) == size)
    # A NULL array has no length and so equals none.
    return F.coalesce(cond & hourly["time"].isNotNull(), F.lit(False))


def readings(pulls: DataFrame) -> DataFrame:
    """One row per array position of payloads whose four arrays have equal
    length: time (UTC), temp_c, humidity_pct, wind_kmh."""
    h = F.col("hourly")
    rows = F.transform(h["time"], lambda t, i: F.struct(
        t.alias("time_text"), h["temperature_2m"][i].alias("temp_c"),
        h["relative_humidity_2m"][i].alias("humidity_pct"),
        h["wind_speed_10m"][i].alias("wind_kmh")))
    keep = [c for c in pulls.columns if c != "hourly"]
    exploded = pulls.filter(equal_lengths(h)).select(*keep, F.inline(rows))
    return exploded.select(*keep, parse_utc_timestamp("time_text", "yyyy-MM-dd'T'HH:mm").alias("time"),
                           "temp_c", "humidity_pct", "wind_kmh")


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature per station, gaps filled forward and backward.

    Repeated readings of a station and time keep the latest pull.  Filling
    runs per (station, day) with values carried between days, so the busiest
    station is spread over many tasks.
    """
    pulls = read_table(spark, data_dir, "weather_pulls", "pull_id", "station", "fetched_at", "hourly")
    r = readings(pulls)
    best = first_per_key(r, ["station", "time"],
                         [F.col("fetched_at").desc_nulls_last(), F.col("pull_id").desc()])
    filled = with_fills(best.select("station", "time", "temp_c"), "station", "time", "temp_c",
                        F.to_date("time"), "temp_ffill", "temp_bfill")
    return filled.select("station", "time", "temp_c", "temp_ffill", "temp_bfill")


WEATHER_GAP_FILL_SQL = """
WITH r AS (
  SELECT pull_id, station, fetched_at,
         strptime(hourly.time[i], '%Y-%m-%dT%H:%M')::TIMESTAMPTZ AS time,
         hourly.temperature_2m[i] AS temp_c
  FROM (SELECT *, unnest(range(1, len(hourly.time) + 1)) AS i FROM weather_pulls
        WHERE len(hourly.time) = len(hourly.temperature_2m)
          AND len(hourly.time) = len(hourly.relative_humidity_2m)
          AND len(hourly.time) = len(hourly.wind_speed_10m))),
best AS (SELECT station, time, temp_c FROM (
  SELECT *, row_number() OVER (PARTITION BY station, time ORDER BY fetched_at DESC NULLS LAST, pull_id DESC) AS rn
  FROM r) WHERE rn = 1)
SELECT station, time, temp_c,
  last_value(temp_c IGNORE NULLS) OVER (PARTITION BY station ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_ffill,
  first_value(temp_c IGNORE NULLS) OVER (PARTITION BY station ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_bfill
FROM best
"""


def hourly_readings(pulls: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Readings with a temperature, stamped with the run time text."""
    r = readings(pulls).filter(F.col("temp_c").isNotNull())
    stamp = run_at.strftime("%Y-%m-%d %H:%M:%S")
    return r.select("pull_id", "station", "time", "temp_c", "humidity_pct", "wind_kmh",
                    F.lit(stamp).alias("pipeline_run_at"))


def hourly_weather_load(spark: SparkSession, data_dir: str, run_at: dt.datetime | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """The hourly weather job: extract payloads with the declared nested
    schema, quarantine payloads with unequal arrays, transform to readings,
    write CSV with a header, and record each step's outcome."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    out_dir = out_dir or workspace(spark, "hourly_weather")
    rec = StepRecorder(spark, f"{out_dir}/run_events", job="hourly_weather_load",
                       table_name="weather_pulls")
    with rec.step("extract"):
        pulls = spark.read.schema(WEATHER_SCHEMA).parquet(f"{data_dir}/weather_pulls.parquet")
    with rec.step("transform"):
        bad = pulls.filter(~equal_lengths(F.col("hourly"))).select("pull_id", "station", "fetched_at")
        bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
        out = hourly_readings(pulls, run_at)
    with rec.step("load") as s:
        out.write.mode("errorifexists").option("header", True).csv(f"{out_dir}/readings")
        back = spark.read.schema(READINGS_SCHEMA).option("header", True).csv(f"{out_dir}/readings")
        s.rows = back.count()
    return back


WEATHER_SCHEMA = ("pull_id bigint, station string, fetched_at timestamp, "
                  "hourly struct<time: array<string>, temperature_2m: array<double>, "
                  "relative_humidity_2m: array<int>, wind_speed_10m: array<double>>")
READINGS_SCHEMA = ("pull_id bigint, station string, time timestamp, temp_c double, "
                   "humidity_pct int, wind_kmh double, pipeline_run_at string")

HOURLY_WEATHER_LOAD_SQL = """
SELECT pull_id, station, strptime(hourly.time[i], '%Y-%m-%dT%H:%M')::TIMESTAMPTZ AS time,
       hourly.temperature_2m[i] AS temp_c, hourly.relative_humidity_2m[i] AS humidity_pct,
       hourly.wind_speed_10m[i] AS wind_kmh
FROM (SELECT *, unnest(range(1, len(hourly.time) + 1)) AS i FROM weather_pulls
      WHERE len(hourly.time) = len(hourly.temperature_2m)
        AND len(hourly.time) = len(hourly.relative_humidity_2m)
        AND len(hourly.time) = len(hourly.wind_speed_10m))
WHERE hourly.temperature_2m[i] IS NOT NULL
"""
