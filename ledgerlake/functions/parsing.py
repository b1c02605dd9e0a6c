"""Strict parsing of text into typed values.

Bad input becomes NULL instead of raising (``try_*`` functions), whatever the
ANSI setting of the session.  Timestamps are read as UTC explicitly, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import col_of

# Plain integer text, optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Plain decimal text: digits with an optional fraction, optional sign.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_utc_timestamp(c: str | Column, fmt: str) -> Column:
    """Parse wall-clock text in ``fmt`` as a UTC instant; NULL when it fails."""
    return F.try_to_timestamp(F.concat(col_of(c), F.lit(" +0000")), F.lit(fmt + " Z"))


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a real calendar date in exactly ``fmt``; NULL otherwise."""
    return F.try_to_date(col_of(c), fmt)


def integer_or_null(c: str | Column, type_name: str = "bigint") -> Column:
    """Integer text to ``type_name``; anything else (or overflow) gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def decimal_or_null(c: str | Column, type_name: str = "double") -> Column:
    """Plain decimal text to ``type_name``; anything else gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(type_name))


def date_id(c: str | Column) -> Column:
    """A date as the integer yyyymmdd."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
