"""Column expressions for cleaning text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
``trim`` only removes spaces; the helpers here remove any surrounding white
space (spaces, tabs, line breaks), which is what the cleaning rules mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of white space; (?U) makes \s cover Unicode white
# space such as the no-break space, not only ASCII space, tab and line breaks.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def empty_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def clean_text(c: str | Column) -> Column:
    """Stripped text; empty becomes NULL."""
    return empty_to_null(strip_space(c))


def clean_upper(c: str | Column) -> Column:
    """Stripped, upper-cased text; empty becomes NULL (category, country codes)."""
    return empty_to_null(F.upper(strip_space(c)))


def clean_lower(c: str | Column) -> Column:
    """Stripped, lower-cased text; empty becomes NULL (statuses, payment methods)."""
    return empty_to_null(F.lower(strip_space(c)))


def collapse_space(c: str | Column) -> Column:
    """Runs of white space become one space, then the ends are stripped."""
    return strip_space(F.regexp_replace(col_of(c), _SPACE_RUN, " "))


def is_blank(c: str | Column) -> Column:
    """NULL, empty or white space only."""
    c = col_of(c)
    return c.isNull() | (strip_space(c) == "")
