"""As-of join: give each row the version of its key that held at its time.

Versions and rows are put in one order, by key and time, over range slices that may
split a key.  In a slice the last version so far is carried down to the rows; what
the next slice starts with comes from a table with one row per slice and key.  No row
is compared with a range of versions, and a key with a large share of all rows is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.windows import in_slices


def as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: Column | str, order: Column | str,
          values: Sequence[str]) -> DataFrame:
    """Add ``values`` of the key's latest version that began at or before the row's
    ``at``; rows older than every version get the first one.

    ``since`` says when a version begins, as the type of ``at``; ``order`` settles which
    of those with one ``since`` is the latest.  Rows without key or time, and those
    whose key has no version, get NULLs.  No row is lost or multiplied.
    """
    # Equal rows may lie in different slices: their hash parts a long tie.
    lines = rows.select(F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), F.col(at).alias("_at"),
                        F.xxhash64(*rows.columns).alias("_tie"))
    started = versions.select(F.struct(*values).alias("_version"), F.col(key).alias("_key"),
                              (F.col(since) if isinstance(since, str) else since).alias("_at"),
                              (F.col(order) if isinstance(order, str) else order).alias("_order"))
    dated = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    placed = in_slices(lines.where(dated).unionByName(started.where(dated), allowMissingColumns=True),
                       [F.col("_key"), F.col("_at"), F.col("_row").isNotNull(), F.col("_order"), F.col("_tie")])
    is_version = F.col("_version").isNotNull()
    edges = placed.groupBy("_slice", "_key").agg(
        F.min_by("_version", F.when(is_version, F.col("_place"))).alias("_first"),
        F.max_by("_version", F.when(is_version, F.col("_place"))).alias("_last"))
    slices = Window.partitionBy("_key").orderBy("_slice")
    everywhere = slices.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = edges.select("_slice", "_key",
                         F.last("_last", ignorenulls=True)
                          .over(slices.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                         F.first("_first", ignorenulls=True).over(everywhere).alias("_earliest"))
    here = Window.partitionBy("_slice", "_key").orderBy("_place")
    found = (placed.withColumn("_here", F.last("_version", ignorenulls=True).over(here))
                   .where(F.col("_row").isNotNull()).join(edges, ["_slice", "_key"])
                   .select("_row", F.coalesce("_here", "_before", "_earliest").alias("_version")))
    undated = lines.where(~dated).select("_row", F.lit(None).cast(found.schema["_version"].dataType).alias("_version"))
    return found.unionByName(undated).select("_row.*", "_version.*")
