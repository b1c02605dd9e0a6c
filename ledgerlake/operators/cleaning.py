"""Small cleaning operators on whole frames."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ColumnNameClash(ValueError):
    """Two columns normalise to the same name."""


def normalized_name(name: str) -> str:
    """Strip and lower-case; spaces and hyphens become ``_``; parentheses
    are removed ('Salary(INR)' -> 'salaryinr', 'Emp-Names' -> 'emp_names')."""
    n = name.strip().lower()
    n = re.sub(r"[()]", "", n)
    return re.sub(r"[\s\-]+", "_", n)


def normalize_column_names(df: DataFrame) -> DataFrame:
    names = [normalized_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ColumnNameClash(f"columns clash after normalising: {names}")
    return df.toDF(*names)


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with at least one missing value."""
    return df.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns]))


def recode(col: str, mapping: dict) -> F.Column:
    """Recode through a dictionary; values not in it give NULL."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), F.col(col))
