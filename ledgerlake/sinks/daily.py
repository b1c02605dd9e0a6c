"""A stored table whose days can be replaced one by one.

Every run that writes has a folder with one sub-folder a day, and a manifest lists which
run's folder holds which day.  Replacing days adds a run and a new version of the
manifest; the files of other days are neither read nor written, and readers see either
the old or the new version.  One writer at a time is assumed.  Folders that are no longer listed
stay until the owner of the table clears them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.tables import read_if_written

MANIFEST = "version long, day string, run string"


class DailyTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def manifest(self) -> tuple[int, dict[str, str]]:
        """The current version, and the run that holds each day (one entry a day)."""
        listed = read_if_written(self.spark, f"{self.root}/manifest", MANIFEST)
        version = listed.agg(F.max("version")).first()[0]
        rows = [] if version is None else listed.where(F.col("version") == version).collect()
        return version or 0, {row["day"]: row["run"] for row in rows}

    def rows(self, days: set[str] | None = None) -> DataFrame:
        """The stored rows, of all days or of ``days`` alone."""
        found = self.spark.createDataFrame([], self.schema)
        by_run: dict[str, list[str]] = {}
        for day, run in self.manifest()[1].items():
            if days is None or day in days:
                by_run.setdefault(run, []).append(day)
        for run, held in by_run.items():
            stored = self.spark.read.schema(f"{self.schema}, _day string").parquet(f"{self.root}/data/{run}")
            found = found.union(stored.where(F.col("_day").isin(held)).drop("_day"))
        return found

    def replace_days(self, rows: DataFrame, day: Column, together: str) -> None:
        """Put ``rows`` in place of what is stored for the days they belong to.  Rows with
        one value of ``together``, which should be finer than a day, go to one file."""
        version, runs = self.manifest()
        run = uuid.uuid4().hex
        tasks = self.spark.sparkContext.defaultParallelism
        (rows.withColumn("_day", F.coalesce(day, F.lit("none"))).repartition(tasks, together)
             .write.partitionBy("_day").parquet(f"{self.root}/data/{run}"))
        written = self.spark.read.schema("_day string").parquet(f"{self.root}/data/{run}").distinct().collect()
        runs |= {row["_day"]: run for row in written}
        # One small file, so the version appears all at once.
        (self.spark.createDataFrame([(version + 1, *entry) for entry in runs.items()], MANIFEST).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/manifest"))
