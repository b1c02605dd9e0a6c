"""Keyed upserts of change rows into a table.

Rules: a source row is inserted when its key is absent; it replaces the
stored row only when its ``updated_at`` is strictly later (never when either
side is NULL).  Applying a sequence of batches one after another has a closed
form, so a whole backlog of files is merged in one job: per key, the first
candidate in load order wins if its time is NULL (it can never be replaced);
otherwise the candidate with the latest non-NULL time wins, the earliest in
load order among equal times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.latest import feed_version_order, first_per_key


def best_versions(rows: DataFrame, keys: Sequence[str], prefix: Sequence[Column] = ()) -> DataFrame:
    """The best version per key: greatest updated_at (NULL lowest), then
    ``prefix`` tie-breakers, then smallest amount, product, customer_name."""
    return first_per_key(rows, keys, feed_version_order(prefix))


def merge_upsert(target: DataFrame, source: DataFrame, key: str, ts: str = "updated_at"
                 ) -> DataFrame:
    """Upsert ``source`` (one row per key) into ``target`` (one row per key).
    Returns the merged rows with ``action``: inserted, updated or unchanged."""
    cols = [c for c in target.columns]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    j = t.join(s, F.col(f"t_{key}") == F.col(f"s_{key}"), "full")
    action = (F.when(F.col(f"t_{key}").isNull(), "inserted")
               .when(F.col(f"s_{key}").isNotNull() & (F.col(f"s_{ts}") > F.col(f"t_{ts}")), "updated")
               .otherwise("unchanged"))
    j = j.withColumn("action", action)
    take_source = F.col("action") != "unchanged"
    return j.select(*[F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
                      for c in cols], "action")


def merge_in_load_order(candidates: DataFrame, key: str, load_rank: str, ts: str = "updated_at"
                        ) -> DataFrame:
    """Result of upserting ``candidates`` (at most one per key and load step)
    one load step after another, in ascending ``load_rank`` (any orderable
    column, e.g. a file name), into an empty table.  Stored rows can be
    included with a rank below every load step."""
    payload_cols = [c for c in candidates.columns if c != load_rank]
    payload = F.struct(*[F.col(c) for c in payload_cols])
    latest_first = F.when(F.col(ts).isNotNull(),
                          F.struct((-F.unix_micros(F.col(ts))).alias("t"), F.col(load_rank).alias("r")))
    agg = candidates.groupBy(key).agg(
        F.min_by(payload, F.col(load_rank)).alias("_first"),
        F.min_by(payload, latest_first).alias("_latest"))
    chosen = F.when(F.col(f"_first.{ts}").isNull(), F.col("_first")).otherwise(F.col("_latest"))
    return agg.select(chosen.alias("_row")).select("_row.*")
