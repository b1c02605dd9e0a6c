"""Application log parsing and level counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_utc_timestamp
from ledgerlake.functions.text import strip_space
from ledgerlake.operators.cleaning import recode
from ledgerlake.tables import read_table

# The five log levels, in severity order.
LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")

# 'yyyy-MM-dd HH:mm:ss,SSS - LEVEL - message', matched from the start.
LOG_LINE = (r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) - ("
            + "|".join(LOG_LEVELS) + r") - (.*)$")


def parse_log_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Lines that follow the log format, as log_time, log_level, message.
    The line is stripped of surrounding white space first."""
    t = strip_space(text_col)
    parsed = lines.withColumn("_t", t).filter(F.col("_t").rlike(LOG_LINE))
    out = parsed.select(
        *[c for c in lines.columns if c != text_col],
        parse_utc_timestamp(F.regexp_extract("_t", LOG_LINE, 1), "yyyy-MM-dd HH:mm:ss,SSS").alias("log_time"),
        F.regexp_extract("_t", LOG_LINE, 2).alias("log_level"),
        F.regexp_extract("_t", LOG_LINE, 3).alias("message"))
    return out.filter(F.col("log_time").isNotNull())


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed application log lines; other lines are dropped."""
    lines = read_table(spark, data_dir, "app_log_lines", "log_file", "line_no", "line")
    return parse_log_lines(lines).select("log_file", "line_no", "log_time", "log_level", "message")


_SQL_STRIPPED = r"regexp_replace(line, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')"
_SQL_LOG_LINE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) - ("
                 + "|".join(LOG_LEVELS) + r") - ((?s:.*))$")

LOG_PARSE_SQL = f"""
SELECT log_file, line_no, log_time, log_level, message FROM (
  SELECT log_file, line_no,
         TRY_STRPTIME(regexp_extract(t, '{_SQL_LOG_LINE}', 1), '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMPTZ AS log_time,
         regexp_extract(t, '{_SQL_LOG_LINE}', 2) AS log_level,
         regexp_extract(t, '{_SQL_LOG_LINE}', 3) AS message
  FROM (SELECT *, {_SQL_STRIPPED} AS t FROM app_log_lines)
  WHERE regexp_matches(t, '{_SQL_LOG_LINE}'))
WHERE log_time IS NOT NULL
"""


# A time as in LOG_LINE, anywhere in a line.
LOG_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
SEVERITY = {level: 10 * k for k, level in enumerate(LOG_LEVELS, 1)}
LINES_PER_SLICE = 200_000


def log_incidents(lines: DataFrame, least_severity: int = SEVERITY["ERROR"],
                  lines_per_slice: int = LINES_PER_SLICE) -> DataFrame:
    """Entries of ``least_severity`` or more in ``lines`` (log_file, line_no, line), each
    with the lines that follow it up to the next entry.

    A line in the log format starts an entry; any other line with a time ends the one
    before.  Long files are searched in slices; what is open at the end of a slice is
    carried into the next.
    """
    text = strip_space("line")
    level = F.regexp_extract("_text", LOG_LINE, 2)
    starts = F.col("_text").rlike(LOG_LINE)
    serious = starts & (recode("_level", SEVERITY) >= least_severity)
    # The line number of a serious entry, or 0 where none is open from here on.
    marked = (lines.withColumn("_text", text).where(F.col("_text") != "")
                   .withColumn("_level", level)
                   .withColumn("_mark", F.when(serious, F.col("line_no")).when(F.col("_text").rlike(LOG_TIME), 0))
                   .withColumn("_slice", F.floor(F.col("line_no") / lines_per_slice))
                   .select("log_file", "_slice", "line_no", "_mark", F.when(~F.col("_mark").eqNullSafe(0), F.col("_text"))
                           .alias("_text")))
    slices = Window.partitionBy("log_file").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marked.groupBy("log_file", "_slice")
                     .agg(F.max_by("_mark", F.when(F.col("_mark").isNotNull(), F.col("line_no"))).alias("_last"))
                     .select("log_file", "_slice", F.last("_last", ignorenulls=True).over(slices).alias("_before")))
    here = Window.partitionBy("log_file", "_slice").orderBy("line_no")
    held = (marked.withColumn("_here", F.last("_mark", ignorenulls=True).over(here))
                  .join(carried, ["log_file", "_slice"]).withColumn("_entry", F.coalesce("_here", "_before"))
                  .where((F.col("_entry") > 0) & F.col("_text").isNotNull()))
    is_entry = F.col("line_no") == F.col("_entry")
    entries = held.groupBy("log_file", F.col("_entry").alias("line_no")).agg(
        F.max(F.when(is_entry, F.col("_text"))).alias("_text"),
        F.sort_array(F.collect_list(F.when(~is_entry, F.struct("line_no", "_text")))).alias("_details"))
    return entries.withColumn("log_level", level).select(
        "log_file", "line_no",
        parse_utc_timestamp(F.regexp_extract("_text", LOG_LINE, 1), "yyyy-MM-dd HH:mm:ss,SSS").alias("log_time"),
        "log_level", recode("log_level", SEVERITY).alias("severity"),
        F.regexp_extract("_text", LOG_LINE, 3).alias("message"),
        F.when(F.size("_details") > 0, F.array_join("_details._text", "\n")).alias("details"))


_SQL_SEVERITY = "CASE level " + " ".join(f"WHEN '{name}' THEN {n}" for name, n in SEVERITY.items()) + " END"

LOG_INCIDENTS_SQL = f"""
WITH lines AS (
  SELECT log_file, line_no, t, regexp_extract(t, '{_SQL_LOG_LINE}', 2) AS level
  FROM (SELECT *, {_SQL_STRIPPED} AS t FROM app_log_lines) WHERE t <> ''),
marked AS (
  SELECT *, CASE WHEN {_SQL_SEVERITY} >= 40 THEN line_no WHEN regexp_matches(t, '{LOG_TIME}') THEN 0 END AS mark FROM lines),
held AS (
  SELECT *, last_value(mark IGNORE NULLS) OVER (PARTITION BY log_file ORDER BY line_no) AS entry FROM marked),
details AS (
  SELECT log_file, entry, string_agg(t, chr(10) ORDER BY line_no) AS details FROM held WHERE line_no <> entry GROUP BY 1, 2)
SELECT h.log_file, h.line_no,
       TRY_STRPTIME(regexp_extract(t, '{_SQL_LOG_LINE}', 1), '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMPTZ AS log_time,
       level AS log_level, {_SQL_SEVERITY} AS severity, regexp_extract(t, '{_SQL_LOG_LINE}', 3) AS message, d.details
FROM held h LEFT JOIN details d ON d.log_file = h.log_file AND d.entry = h.line_no WHERE h.line_no = h.entry
"""


def log_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed line count for each of the five levels, zeros included."""
    parsed = log_parse(spark, data_dir)
    counts = parsed.groupBy("log_level").agg(F.count(F.lit(1)).alias("line_count"))
    levels = spark.createDataFrame([(lvl,) for lvl in LOG_LEVELS], "log_level string")
    return (levels.join(F.broadcast(counts), "log_level", "left")
                  .select("log_level", F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count")))


LOG_LEVEL_REPORT_SQL = f"""
SELECT l.log_level, COALESCE(c.n, 0) AS line_count
FROM (VALUES {', '.join(f"('{x}')" for x in LOG_LEVELS)}) AS l(log_level)
LEFT JOIN (SELECT log_level, COUNT(*) AS n FROM ({LOG_PARSE_SQL}) GROUP BY 1) c
  ON l.log_level = c.log_level
"""
