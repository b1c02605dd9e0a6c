"""Array reports and the UDF-based report against SQL or a plain Python
version; cleaning operators on frames built here."""

import math

import pytest

from conftest import check_against_sql
from ledgerlake.operators.cleaning import ColumnNameClash, normalize_column_names, recode, rows_with_nulls
from ledgerlake.plans import exam_subjects, weather_arrays


@pytest.mark.parametrize("query,sql", [
    (weather_arrays.weather_hourly_profile, weather_arrays.WEATHER_HOURLY_PROFILE_SQL),
    (exam_subjects.exam_subject_results, exam_subjects.EXAM_SUBJECT_RESULTS_SQL),
], ids=["weather_hourly_profile", "exam_subject_results"])
def test_matches_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)


def _features(pull):
    t = list(pull.hourly.temperature_2m)
    n = len(t)
    wind = list(pull.hourly.wind_speed_10m)
    vals = [w for w in wind if w is not None]
    hum = sorted({h for h in pull.hourly.relative_humidity_2m if h is not None})
    nn = [x for x in t if x is not None]
    peak = t.index(max(nn)) if nn else None
    return {
        "temps_f": [None if x is None else x * 9 / 5 + 32 for x in t],
        "temp_changes": [None if a is None or b is None else a - b for a, b in zip(t[1:], t[:-1])],
        "first_block": t[:6],
        "humidity_levels": hum,
        "missing_hours": [i for i, x in enumerate(t) if x is None],
        "peak_hour": peak,
        "temp_blocks": [t[i:i + 6] for i in range(0, n, 6)],
        "wind_with_mean": wind + [sum(vals) / len(vals)] if vals else wind,
    }


def _close(a, b):
    if isinstance(a, list):
        return isinstance(b, list) and len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_payload_features_equal_python(spark, data_dir):
    pulls = {r.pull_id: r for r in spark.read.parquet(f"{data_dir}/weather_pulls.parquet").collect()}
    for row in weather_arrays.weather_payload_features(spark, data_dir).collect():
        want = _features(pulls[row.pull_id])
        for k, v in want.items():
            assert _close(row[k], v), (row.pull_id, k, row[k], v)


def test_cleaning_operators(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 3.0), (3, "c", 4.0)],
                               "`Emp Id` int, `Emp-Names` string, `Salary(INR)` double")
    assert normalize_column_names(df).columns == ["emp_id", "emp_names", "salaryinr"]
    assert rows_with_nulls(df).count() == 2
    clash = spark.createDataFrame([(1, 2)], "`A b` int, `a-b` int")
    with pytest.raises(ColumnNameClash):
        normalize_column_names(clash)
    got = [r.g for r in df.select(recode("Emp Id", {1: "one", 3: "three"}).alias("g")).collect()]
    assert got == ["one", None, "three"]
