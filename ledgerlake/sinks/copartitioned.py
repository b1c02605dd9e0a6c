"""Tables stored alike by a key, so that joins on it need no shuffle.

Both tables are cut into the same number of buckets by the hash of the key and sorted
by it.  Spark then joins bucket with bucket, for every query that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_by_key(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` below ``path`` as the catalog table ``name``, in ``buckets`` by
    ``key``; returns the table.

    Rows are dealt out by bucket first, or each writing task would add a small file to
    every bucket.  Adaptive execution cuts a bucket that is much larger than the others
    into several files, so a key with very many rows is written by several tasks.
    """
    # The same hash that Spark deals keys to buckets by.
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    dealt = df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
