"""Repair days of the stored sales table from the files named for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import normalized_name
from ledgerlake.plans.staged import SALES_COLUMNS, SALES_LINE_SCHEMA
from ledgerlake.sinks.daily import DailyTable
from ledgerlake.sinks.versioned import truncate
from ledgerlake.sources.files import file_inventory, read_csv_prefix

FIRST_DAY, LAST_DAY = dt.date(2025, 6, 1), dt.date(2025, 6, 30)


def file_day(path: str) -> Column:
    """The date in a staged file's path (``dt=yyyy-MM-dd``) as text; NULL without one."""
    found = F.regexp_extract(path, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(found != "", found)


def per_file_marks(rows: DataFrame) -> DataFrame:
    """Day, row count and a sum of row hashes for each source file; equal rows in any
    order give equal marks."""
    hashed = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in SALES_COLUMNS])
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                           F.sum(hashed.cast("decimal(38,0)")).alias("marks"))


def backfill_days(spark: SparkSession, stage_dir: str, stored: DailyTable, raw_root: str, raw_table: str,
                  log_dir: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
                  run_at: dt.datetime | None = None) -> DataFrame:
    """Replace the stored rows of the staged files dated ``first`` to ``last`` by what the
    files hold; returns the whole stored table.

    The files are read into ``raw_table``, which is emptied first, with tidied column
    names and as text.  Values that do not fit the column types stop the run before it
    changes anything.  Only days whose rows differ from their files are written again,
    so a second run leaves the stored table as it is.  Each loaded file gets a line in
    the text files of ``log_dir``.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    in_range = file_day("path").between(first.isoformat(), last.isoformat())
    paths = [row["path"] for row in file_inventory(spark, stage_dir, "*.csv").where(in_range).collect()]
    if not paths:
        return stored.rows()
    text_schema = ", ".join(f"{name} string" for name in ("source_file", *SALES_COLUMNS))
    truncate(spark, raw_root, raw_table, text_schema)
    read_csv_prefix(spark, stage_dir, SALES_COLUMNS, "*.csv", [f"{stage_dir.rstrip('/')}/{path}" for path in paths],
                    normalized_name, exact=True).write.insertInto(raw_table)
    typed = spark.table(raw_table).select(*[F.col(f"`{f.split()[0]}`").cast(f.split(" ", 1)[1]).alias(f.split()[0])
                                            for f in SALES_LINE_SCHEMA.split(", ")])
    loaded = per_file_marks(typed)
    names = spark.createDataFrame([(path,) for path in paths], "source_file string")
    line = F.concat_ws(" ", F.lit(run_at.strftime("%Y-%m-%d %H:%M:%S")), F.lit("loaded"), "source_file",
                       F.concat(F.lit("rows="), F.coalesce("rows", F.lit(0)).cast("string")))
    days = {path.split("dt=")[1][:10] for path in paths}
    before = per_file_marks(stored.rows(days)).toDF("source_file", "rows_before", "marks_before")
    same = F.col("rows").eqNullSafe(F.col("rows_before")) & F.col("marks").eqNullSafe(F.col("marks_before"))
    changed = (names.join(loaded, "source_file", "left").join(before, "source_file", "left").where(~same)
                    .select(file_day("source_file").alias("day")).distinct())
    damaged = {row["day"] for row in changed.collect()}
    if damaged:
        kept = stored.rows(damaged).join(names, "source_file", "left_anti")
        repaired = typed.where(file_day("source_file").isin(*damaged))
        stored.replace_days(kept.unionByName(repaired), file_day("source_file"), "source_file")
    names.join(loaded, "source_file", "left").select(line.alias("value")).coalesce(1).write.mode("append").text(log_dir)
    return stored.rows()
