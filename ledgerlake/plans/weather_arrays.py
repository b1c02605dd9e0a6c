"""Array reports over hourly weather payloads, computed with Spark's
higher-order array functions (no Python)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.weather import equal_lengths
from ledgerlake.tables import read_table


def weather_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and hour of the day (array position 0-23): number of
    temperature readings, their mean, and the top wind speed, over all
    payloads with equal-length arrays.  Reduces the arrays along the hour
    axis: one row per element, then a grouped aggregate."""
    pulls = read_table(spark, data_dir, "weather_pulls", "station", "hourly")
    h = F.col("hourly")
    per_hour = F.transform(h["temperature_2m"], lambda t, i: F.struct(
        i.alias("hour"), t.alias("temp"), h["wind_speed_10m"][i].alias("wind")))
    rows = pulls.filter(equal_lengths(h)).select("station", F.inline(per_hour))
    return rows.groupBy("station", "hour").agg(
        F.count("temp").alias("readings"), F.avg("temp").alias("temp_mean"),
        F.max("wind").alias("wind_max"))


WEATHER_HOURLY_PROFILE_SQL = """
SELECT station, CAST(i - 1 AS INTEGER) AS hour, COUNT(hourly.temperature_2m[i]) AS readings,
       AVG(hourly.temperature_2m[i]) AS temp_mean, MAX(hourly.wind_speed_10m[i]) AS wind_max
FROM (SELECT *, unnest(range(1, len(hourly.time) + 1)) AS i FROM weather_pulls
      WHERE len(hourly.time) = len(hourly.temperature_2m)
        AND len(hourly.time) = len(hourly.relative_humidity_2m)
        AND len(hourly.time) = len(hourly.wind_speed_10m))
GROUP BY 1, 2
"""


def weather_payload_features(spark: SparkSession, data_dir: str, block: int = 6) -> DataFrame:
    """Array features of each payload:

    * ``temps_f``: temperatures in Fahrenheit (element-wise with a scalar);
    * ``temp_changes``: change from the previous hour (element-wise between
      two arrays, NULL where either reading is missing);
    * ``first_block``: the first ``block`` readings (slice);
    * ``humidity_levels``: distinct non-NULL humidity values, sorted;
    * ``missing_hours``: positions whose temperature is NULL (set difference
      between all positions and the positions with a reading);
    * ``peak_hour``: first position of the highest temperature;
    * ``temp_blocks``: the temperatures reshaped row-major into rows of
      ``block`` readings;
    * ``wind_with_mean``: wind speeds with their mean appended.
    """
    pulls = read_table(spark, data_dir, "weather_pulls", "pull_id", "hourly")
    t = F.col("hourly.temperature_2m")
    n = F.size(t)
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    with_reading = F.filter(positions, lambda i: F.get(t, i).isNotNull())
    wind = F.col("hourly.wind_speed_10m")
    wind_vals = F.filter(wind, lambda x: x.isNotNull())
    wind_mean = F.try_divide(F.aggregate(wind_vals, F.lit(0.0), lambda a, x: a + x), F.size(wind_vals))
    blocks = F.transform(F.sequence(F.lit(0), F.ceil(n / F.lit(block)).cast("int") - 1),
                         lambda b: F.slice(t, b * block + 1, block))
    return pulls.select(
        "pull_id",
        F.transform(t, lambda x: x * 9 / 5 + 32).alias("temps_f"),
        F.zip_with(F.slice(t, 2, F.greatest(n - 1, F.lit(0))), F.slice(t, 1, F.greatest(n - 1, F.lit(0))),
                   lambda cur, prev: cur - prev).alias("temp_changes"),
        F.slice(t, 1, block).alias("first_block"),
        F.array_sort(F.array_distinct(F.filter(F.col("hourly.relative_humidity_2m"),
                                                lambda x: x.isNotNull()))).alias("humidity_levels"),
        F.array_except(positions, with_reading).alias("missing_hours"),
        (F.array_position(t, F.array_max(t)) - 1).cast("int").alias("peak_hour"),
        F.when(n > 0, blocks).otherwise(F.array()).alias("temp_blocks"),
        F.when(F.size(wind_vals) > 0, F.array_append(wind, wind_mean)).otherwise(wind).alias("wind_with_mean"))
