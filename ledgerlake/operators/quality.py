"""Data-quality rules evaluated as Spark aggregates.

A rule set is data (``Rule`` records).  All row-level rules of one table run
in a single aggregate, so a table is scanned once for them; uniqueness,
duplicate-row and foreign-key rules are grouped counts and anti joins.  The
result has one row per rule: table_name, rule, column_name, passed, fails.

Semantics: not_null fails NULL, empty and blank text; unique and
no_duplicate_rows fail every copy; range (inclusive), values and fk fail
NULL; format skips NULL and blank values; no_future passes NULL and
unparseable dates; row_count fails with 1 when the size is out of bounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.text import is_blank

RESULT_SCHEMA = "table_name string, rule string, column_name string, passed boolean, fails bigint"


@dataclass(frozen=True)
class Rule:
    table: str
    rule: str
    column: str = "*"
    low: float | None = None
    high: float | None = None
    pattern: str | None = None
    allowed: tuple | None = None
    allowed_from: tuple[str, str] | None = None
    parent: tuple[str, str] | None = None
    date_formats: tuple[str, ...] = ("yyyy-MM-dd",)
    as_of: dt.date | None = None


ROW_RULES = {"not_null", "range", "format", "no_future", "values", "row_count"}


def _fails_condition(df: DataFrame, r: Rule) -> Column:
    c = F.col(r.column) if r.column != "*" else None
    if r.rule == "not_null":
        if isinstance(df.schema[r.column].dataType, T.StringType):
            return is_blank(c)
        return c.isNull()
    if r.rule == "range":
        v = c.try_cast("double") if isinstance(df.schema[r.column].dataType, T.StringType) \
            else c.cast("double")
        bad = v.isNull() | F.isnan(v)
        if r.low is not None:
            bad = bad | (v < r.low)
        if r.high is not None:
            bad = bad | (v > r.high)
        return bad
    if r.rule == "format":
        return ~is_blank(c) & ~c.rlike(f"(?U)^(?:{r.pattern})")
    if r.rule == "no_future":
        parsed = F.coalesce(*[F.try_to_date(c, fmt) for fmt in r.date_formats])
        return F.coalesce(parsed > F.lit(r.as_of), F.lit(False))
    if r.rule == "values":
        return ~F.coalesce(c.isin(list(r.allowed)), F.lit(False))
    raise ValueError(f"not a row rule: {r.rule}")


def _result(r: Rule, fails: Column) -> Column:
    return F.struct(F.lit(r.table).alias("table_name"), F.lit(r.rule).alias("rule"),
                    F.lit(r.column).alias("column_name"), fails.cast("bigint").alias("fails"))


def _row_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All row-level rules of one table in one aggregate."""
    aggs = []
    for i, r in enumerate(rules):
        if r.rule == "row_count":
            n = F.count(F.lit(1))
            bad = F.lit(False)
            if r.low is not None:
                bad = bad | (n < r.low)
            if r.high is not None:
                bad = bad | (n > r.high)
            aggs.append(F.when(bad, 1).otherwise(0).alias(f"r{i}"))
        else:
            aggs.append(F.count_if(_fails_condition(df, r)).alias(f"r{i}"))
    counts = df.agg(*aggs)
    return counts.select(F.inline(F.array(*[_result(r, F.col(f"r{i}")) for i, r in enumerate(rules)])))


def _unmatched_rows(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` has no match in ``parents`` (NULL never
    matches), as a one-row count.  Child rows are counted per value first,
    so a value held by a large share of the rows is one row in the anti join."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    return per_value.join(parents, column, "left_anti").agg(F.sum("_rows"))


def _keyed_rule(tables: Mapping[str, DataFrame], r: Rule) -> DataFrame:
    df = tables[r.table]
    if r.rule == "unique":
        fails = df.groupBy(r.column).count().filter(F.col("count") > 1).agg(F.sum("count"))
    elif r.rule == "no_duplicate_rows":
        fails = df.groupBy(*df.columns).count().filter(F.col("count") > 1).agg(F.sum("count"))
    elif r.rule in ("fk", "values"):
        ptable, pcol = r.parent if r.rule == "fk" else r.allowed_from
        parents = tables[ptable].select(F.col(pcol).alias(r.column)).filter(F.col(r.column).isNotNull()).distinct()
        fails = _unmatched_rows(df, r.column, parents)
    else:
        raise ValueError(f"unknown rule {r.rule}")
    return fails.select(F.inline(F.array(_result(r, F.coalesce(F.col(fails.columns[0]), F.lit(0))))))


def run_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` over ``tables`` (name to frame)."""
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.rule in ROW_RULES and not (r.rule == "values" and r.allowed_from is not None):
            by_table.setdefault(r.table, []).append(r)
        else:
            parts.append(_keyed_rule(tables, r))
    for name, rs in by_table.items():
        parts.append(_row_rules(tables[name], rs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "column_name", (F.col("fails") == 0).alias("passed"), "fails")


def summarize(results: DataFrame) -> DataFrame:
    """Rules run, passed and failed per table, and pass rate in percent
    rounded half-even to one decimal."""
    return results.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("passed").alias("passed"),
        F.count_if(~F.col("passed")).alias("failed")) \
        .withColumn("pass_rate", F.bround(F.lit(100.0) * F.col("passed") / F.col("total"), 1))


def key_violations(tables: Mapping[str, DataFrame], constraints: Sequence[tuple]) -> DataFrame:
    """Violations of declared keys with SQL constraint meaning.

    ``constraints`` holds (name, 'primary_key', table, column) or
    (name, 'foreign_key', table, column, parent_table, parent_column).  A
    primary key is violated by NULL keys and by every row of a repeated key;
    a foreign key by non-NULL values without a parent (NULL children pass).
    """
    parts = []
    for con in constraints:
        name, kind, table, column = con[:4]
        df = tables[table].select(column)
        if kind == "primary_key":
            v = df.groupBy(column).count().agg(
                F.sum(F.when(F.col(column).isNull() | (F.col("count") > 1), F.col("count")).otherwise(0)))
        else:
            ptable, pcol = con[4], con[5]
            parents = tables[ptable].select(F.col(pcol).alias(column)).filter(F.col(column).isNotNull()).distinct()
            v = _unmatched_rows(df.filter(F.col(column).isNotNull()), column, parents)
        parts.append(v.select(F.lit(name).alias("constraint_name"), F.lit(kind).alias("kind"),
                              F.coalesce(F.col(v.columns[0]), F.lit(0)).cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("holds", F.col("violations") == 0)
