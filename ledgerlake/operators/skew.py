"""Look for partitions that a hot key has made much larger than the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_per_partition(df: DataFrame) -> DataFrame:
    """Rows in each partition of ``df`` as it is currently partitioned, to
    spot partitions that a hot key has made much larger than the others."""
    return (df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
              .orderBy(F.col("rows").desc()))
