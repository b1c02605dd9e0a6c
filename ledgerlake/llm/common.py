"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import ship_package
from ledgerlake.tables import read_table

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", *columns)


def in_python(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``df.mapInPandas``, once the executors can import this package."""
    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def word_count(text: Column) -> Column:
    """Words in ``text`` as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_slice(key: Column, rows: int, rows_per_slice: int) -> Column:
    """The leading bits of a 64-bit hash, so that slices follow the order of
    the (unsigned) hash and hold about ``rows_per_slice`` rows each."""
    bits = max(0, math.ceil(math.log2(max(1, rows) / rows_per_slice))) if rows else 0
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")
