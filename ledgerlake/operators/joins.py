"""Join helpers: key validation and join-size counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyNotUniqueError(ValueError):
    """The side that must be unique per key holds a key more than once."""


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "right side") -> None:
    """Fail unless every key value occurs at most once in ``df`` (NULL keys
    never match in a join and are not checked)."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    repeated = (df.filter(not_null).groupBy(*keys).count()
                  .filter(F.col("count") > 1).limit(1).count())
    if repeated:
        raise KeyNotUniqueError(f"{what} is not unique on {list(keys)}")


def validated_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Many-to-one join: fails before joining when ``right`` repeats a key."""
    require_unique(right, keys)
    return left.join(right, list(keys), how)


def join_kind_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Row counts of inner, left, right, full, left_semi, left_anti and cross
    joins of ``left`` and ``right`` on ``key`` equality, without building any
    of them.

    Both sides are reduced to row counts per key (map-side combined); a full
    outer join of those two small tables gives every count in one aggregate.
    """
    lk = left.groupBy(key).agg(F.count(F.lit(1)).alias("l"))
    rk = right.groupBy(key).agg(F.count(F.lit(1)).alias("r"))
    both = lk.join(rk, lk[key].eqNullSafe(rk[key]), "full")
    keyed = F.coalesce(lk[key], rk[key]).isNotNull()
    l_ = F.coalesce(F.col("l"), F.lit(0))
    r_ = F.coalesce(F.col("r"), F.lit(0))
    sums = both.agg(
        F.sum(F.when(keyed, l_ * r_).otherwise(0)).alias("inner"),
        F.sum(F.when(keyed & (r_ > 0), l_).otherwise(0)).alias("semi"),
        F.sum(F.when(~keyed | (r_ == 0), l_).otherwise(0)).alias("left_only"),
        F.sum(F.when(~keyed | (l_ == 0), r_).otherwise(0)).alias("right_only"),
        F.sum(l_).alias("left_rows"), F.sum(r_).alias("right_rows"))
    counts = [("inner", F.col("inner")),
              ("left", F.col("inner") + F.col("left_only")),
              ("right", F.col("inner") + F.col("right_only")),
              ("full", F.col("inner") + F.col("left_only") + F.col("right_only")),
              ("left_semi", F.col("semi")),
              ("left_anti", F.col("left_rows") - F.col("semi")),
              ("cross", F.col("left_rows") * F.col("right_rows"))]
    kinds = F.array(*[F.struct(F.lit(k).alias("join_kind"), c.alias("row_count")) for k, c in counts])
    out = sums.select(F.inline(kinds))
    return out.select("join_kind", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
