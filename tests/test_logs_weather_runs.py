"""Logs, weather and run monitoring against SQL, plus small cases built here
(the log lines are made up for the test)."""

import datetime as dt

import pytest

from conftest import check_against_sql, duck_for, assert_same_rows
from ledgerlake.plans import logs, runs, weather

CASES = [
    (logs.log_parse, logs.LOG_PARSE_SQL),
    (logs.log_level_report, logs.LOG_LEVEL_REPORT_SQL),
    (weather.weather_daily_stats, weather.WEATHER_DAILY_STATS_SQL),
    (weather.weather_gap_fill, weather.WEATHER_GAP_FILL_SQL),
    (runs.step_metrics_summary, runs.STEP_METRICS_SUMMARY_SQL),
    (runs.failure_alarm_windows, runs.FAILURE_ALARM_WINDOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)


def test_prefixed_lines_do_not_parse(spark):
    lines = spark.createDataFrame([
        ("a", 1, "2024-01-01 00:00:16,105 - INFO - started"),
        ("a", 2, "  2024-01-01 00:00:17,000 - ERROR - disk full  "),
        ("a", 3, "app - 2024-01-01 00:00:18,000 - INFO - prefixed"),
        ("a", 4, "2024-01-01 00:00:19,000 - info - lower case"),
        ("a", 5, "2024-01-01 00:00:20,000 - TRACE - unknown"),
        ("a", 6, ""),
    ], "log_file string, line_no int, line string")
    got = logs.parse_log_lines(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.log_level, r.message) for r in got] == [(1, "INFO", "started"), (2, "ERROR", "disk full")]
    assert got[0].log_time == dt.datetime(2024, 1, 1, 0, 0, 16, 105000)


def test_hourly_load_drops_null_temperatures(spark, data_dir, tmp_path):
    run_at = dt.datetime(2025, 3, 1, 12, 0, 0)
    out = weather.hourly_weather_load(spark, data_dir, run_at=run_at, out_dir=str(tmp_path))
    assert out.columns == ["pull_id", "station", "time", "temp_c", "humidity_pct", "wind_kmh",
                           "pipeline_run_at"]
    assert {r.pipeline_run_at for r in out.select("pipeline_run_at").distinct().collect()} == {"2025-03-01 12:00:00"}
    expected = duck_for(data_dir).execute(weather.HOURLY_WEATHER_LOAD_SQL).df()
    assert_same_rows(out.drop("pipeline_run_at"), expected)
    events = spark.read.parquet(str(tmp_path / "run_events"))
    assert sorted(r.step for r in events.collect()) == ["extract", "load", "transform"]


def test_three_readings_one_null_gives_two_rows(spark):
    pulls = spark.createDataFrame(
        [(1, "S", {"time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"],
                   "temperature_2m": [1.0, None, 3.0], "relative_humidity_2m": [50, 51, 52],
                   "wind_speed_10m": [3.6, 7.2, 0.0]})],
        "pull_id bigint, station string, hourly struct<time: array<string>, temperature_2m: array<double>, "
        "relative_humidity_2m: array<int>, wind_speed_10m: array<double>>")
    out = weather.hourly_readings(pulls, dt.datetime(2024, 1, 1))
    assert out.count() == 2
