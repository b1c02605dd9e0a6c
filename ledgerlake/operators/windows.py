"""Window computations that stay balanced when one key is huge.

A window ``partitionBy(key)`` puts all rows of a key in one task.  With one
customer holding a large share of all orders that task dominates the job, and
an un-partitioned window (a global rank) runs the whole table in one task.
The operators here put the rows in order over range slices, which may split a
key or a day, work within the slices and carry what the next slice needs in a
table with one row per slice (and key).  Spark picks the number of slices by the
size of the data.  Running totals need no slices: they add up one row per key and
date.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage


def in_slices(df: DataFrame, order: Sequence[Column], slices: int | None = None) -> DataFrame:
    """``df`` in ``order`` over range slices: adds ``_slice`` and ``_place``, the
    position in the slice from 1.  Written once, so that all readers see the same
    slices."""
    ranged = df.repartitionByRange(slices, *order) if slices else df.repartitionByRange(*order)
    # The id has the slice in its upper bits and the position in the lower 33.
    placed = ranged.sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    return cut_lineage(placed.withColumn("_slice", F.shiftright("_id", 33))
                             .withColumn("_place", F.col("_id") - F.shiftleft("_slice", 33) + 1).drop("_id"))


def row_numbers(df: DataFrame, order: Sequence[Column], out: str = "row_number",
                slices: int | None = None) -> DataFrame:
    """Add ``out`` = position of each row under ``order`` over the whole frame
    (``order`` must break all ties), without a single-task window over the rows."""
    placed = in_slices(df, order, slices)
    # One number per slice, however many rows there are.
    sizes = placed.groupBy("_slice").agg(F.max("_place").alias("size")).orderBy("_slice").collect()
    starts = accumulate((r["size"] for r in sizes), initial=0)
    before = df.sparkSession.createDataFrame([(r["_slice"], n) for r, n in zip(sizes, starts)],
                                             "_slice long, _before long")
    return (placed.join(F.broadcast(before), "_slice").withColumn(out, F.col("_before") + F.col("_place"))
                  .drop("_slice", "_place", "_before"))


def _join_same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> DataFrame:
    """Inner join on ``names``, with NULL equal to NULL."""
    renamed = right.withColumnsRenamed({n: f"_same_{n}" for n in names})
    same = reduce(Column.__and__, [F.col(n).eqNullSafe(F.col(f"_same_{n}")) for n in names])
    return left.join(renamed, same).drop(*[f"_same_{n}" for n in names])


def ranks(df: DataFrame, value: str, tiebreak: str, key: str | None = None,
          descending: bool = True, slices: int | None = None) -> DataFrame:
    """Add ``row_number``, ``rank`` and ``dense_rank`` by ``value`` (NULLs
    last), per ``key`` or over the whole frame; ``row_number`` breaks ties by
    ``tiebreak`` ascending.

    All rows are numbered in one order by key, value and tie-breaker, and all
    distinct values likewise; ranks are distances from where the key starts.
    """
    by_value = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [F.col(key).asc_nulls_last(), by_value] if key else [by_value]
    rows = row_numbers(df, [*order, F.col(tiebreak).asc_nulls_last()], "_row", slices)
    names = [key, value] if key else [value]
    values = row_numbers(rows.groupBy(*names).agg(F.min("_row").alias("_first")), order, "_nth", slices)
    if key:
        starts = values.groupBy(key).agg((F.min("_first") - 1).alias("_rows"), (F.min("_nth") - 1).alias("_values"))
        values = _join_same(values, starts, [key])
    else:
        values = values.withColumns({"_rows": F.lit(0), "_values": F.lit(0)})
    return _join_same(rows, values, names).select(
        *df.columns, (F.col("_row") - F.col("_rows")).alias("row_number"),
        (F.col("_first") - F.col("_rows")).alias("rank"), (F.col("_nth") - F.col("_values")).alias("dense_rank"))


def running_sum(df: DataFrame, key: str, order_col: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows with ``order_col`` at
    or before this row's (ties share the value).  NULL values are ignored; NULL
    when every value so far is NULL.  Rows without ``key`` or ``order_col`` go.

    Only one row per key and date passes through the window.
    """
    totals = df.groupBy(key, order_col).agg(F.sum(value).alias("_total"))
    upto = Window.partitionBy(key).orderBy(order_col)
    return df.join(totals.select(key, order_col, F.sum("_total").over(upto).alias(out)), [key, order_col])


def with_neighbors(df: DataFrame, key: str, order_cols: Sequence[str], values: Sequence[str],
                   slices: int | None = None) -> DataFrame:
    """Add ``prev_<v>`` and ``next_<v>`` for each of ``values``: the value on
    the key's previous and next row in ``order_cols`` order (NULL at the ends).

    ``order_cols`` must order the rows of a key totally; rows without ``key`` go.
    """
    placed = in_slices(df, [F.col(c) for c in (key, *order_cols)], slices)
    row = F.struct(*values)
    here = Window.partitionBy("_slice", key).orderBy("_place")
    across = Window.partitionBy(key).orderBy("_slice")
    edges = (placed.groupBy("_slice", key)
                   .agg(F.min_by(row, "_place").alias("_first"), F.max_by(row, "_place").alias("_last"))
                   .select("_slice", key, F.lag("_last").over(across).alias("_before"),
                           F.lead("_first").over(across).alias("_after")))
    near = (placed.withColumns({"_prev": F.lag(row).over(here), "_next": F.lead(row).over(here)})
                  .join(edges, ["_slice", key]))
    found = {f"prev_{v}": F.coalesce("_prev", "_before")[v] for v in values}
    found |= {f"next_{v}": F.coalesce("_next", "_after")[v] for v in values}
    return near.withColumns(found).select(*df.columns, *found)


def with_fills(df: DataFrame, key: str, order_col: str, value: str, bucket: Column,
               forward: str, backward: str) -> DataFrame:
    """Add ``forward`` = the latest non-NULL ``value`` at or before the row and
    ``backward`` = the earliest non-NULL value at or after it, per ``key`` in
    ``order_col`` order (leading/trailing gaps stay NULL).

    Filled inside ``(key, bucket)`` groups, with the last/first non-NULL value
    of earlier/later buckets carried over from a per-bucket table.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(order_col)
    up_to = w.rowsBetween(Window.unboundedPreceding, 0)
    from_here = w.rowsBetween(0, Window.unboundedFollowing)
    local = (b.withColumn("_ff", F.last(value, ignorenulls=True).over(up_to))
              .withColumn("_bf", F.first(value, ignorenulls=True).over(from_here)))
    present = F.col(value).isNotNull()
    edges = b.groupBy(key, "_bucket").agg(
        F.max_by(F.col(value), F.when(present, F.col(order_col))).alias("_last_nn"),
        F.min_by(F.col(value), F.when(present, F.col(order_col))).alias("_first_nn"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    edges = edges.select(
        key, "_bucket",
        F.last("_last_nn", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
         .alias("_carry_ff"),
        F.first("_first_nn", ignorenulls=True).over(wb.rowsBetween(1, Window.unboundedFollowing))
         .alias("_carry_bf"))
    joined = local.join(edges, [key, "_bucket"])
    return (joined.withColumn(forward, F.coalesce(F.col("_ff"), F.col("_carry_ff")))
                  .withColumn(backward, F.coalesce(F.col("_bf"), F.col("_carry_bf")))
                  .drop("_bucket", "_ff", "_bf", "_carry_ff", "_carry_bf"))
