"""A keyed table maintained by a stream as a change log (merge on read).

Each micro-batch appends only its own candidate rows (the best version per
key and file) under ``changes/batch_id=<id>``, overwriting that folder, so a
replayed micro-batch replaces its own output and the cost of a micro-batch
grows with the batch, not with the table.  The table is the sequential-upsert
closed form over the compacted base and all later changes, ordered by load
rank (the file name).  ``compact`` folds the changes into a new base.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.merge import merge_in_load_order
from ledgerlake.tables import exists


class ChangeLogTable:
    def __init__(self, spark: SparkSession, root: str, key: str, rank_col: str = "_load_rank"):
        self.spark, self.root, self.key, self.rank_col = spark, root.rstrip("/"), key, rank_col

    def _read(self, sub: str) -> DataFrame | None:
        path = f"{self.root}/{sub}"
        return self.spark.read.parquet(path) if exists(self.spark, path) else None

    def append(self, candidates: DataFrame, batch_id: int) -> None:
        """Record one micro-batch's candidates (must carry ``rank_col``)."""
        candidates.write.mode("overwrite").parquet(f"{self.root}/changes/batch_id={batch_id:012d}")

    def _base(self) -> tuple[DataFrame | None, int]:
        bases = self._read("base")
        if bases is None:
            return None, -1
        last = bases.agg(F.max("through")).first()[0]
        return bases.filter(F.col("through") == last).drop("through"), int(last)

    def current(self) -> DataFrame | None:
        base, through = self._base()
        changes = self._read("changes")
        parts = []
        if base is not None:
            parts.append(base.withColumn(self.rank_col, F.lit("")))
        if changes is not None:
            parts.append(changes.filter(F.col("batch_id") > through).drop("batch_id"))
        if not parts:
            return None
        pool = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return merge_in_load_order(pool, self.key, self.rank_col)

    def compact(self) -> None:
        """Write the current table as a new base covering every change so far."""
        changes = self._read("changes")
        if changes is None:
            return
        through = changes.agg(F.max("batch_id")).first()[0]
        current = self.current()
        current.withColumn("through", F.lit(through)).write.mode("overwrite") \
            .parquet(os.path.join(self.root, "base", f"through={through}"))
