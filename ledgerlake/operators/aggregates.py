"""Aggregate functions written in Python that work in parts.

A grouped pandas function gets all rows of a group in one task.  An aggregate here
keeps a small state instead: tasks update states from the rows they hold, states of a
group are merged, and the last one gives the result.  A group with a large share of
all rows is therefore summed up by many tasks, and only its states meet.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.session import ship_package

# States are merged in groups of this many tasks first, then all together.
TASKS_PER_MERGE = 200
# A task hands on its states when it holds this many.
GROUPS_IN_TASK = 50_000


class PartialAggregate(ABC):
    """An aggregate over ``columns`` that gives the fields of ``result``."""

    columns: Sequence[str]
    result: str

    @abstractmethod
    def summarize(self, rows: pd.DataFrame):
        """The state of some rows of a group."""

    @abstractmethod
    def merge(self, a, b):
        """The state of the rows behind both states."""

    @abstractmethod
    def finish(self, state) -> tuple:
        """The result for all rows of a group."""


def aggregate_by(df: DataFrame, keys: Sequence[str], aggregate: PartialAggregate) -> DataFrame:
    """``aggregate`` for each group of ``keys`` (NULL is a group): the keys and the
    fields of its result."""
    ship_package(df.sparkSession)
    names = list(keys)
    given = df.select(*names, *[F.col(c) for c in aggregate.columns if c not in names])
    by_key = T.StructType([df.schema[name] for name in names])
    partial = T.StructType([*by_key, T.StructField("_state", T.BinaryType())])

    def frame(states: dict) -> pd.DataFrame:
        rows = [(*key, pickle.dumps(state)) for key, state in states.items()]
        return pd.DataFrame(rows, columns=partial.names, dtype=object)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, object] = {}
        for batch in batches:
            for key, rows in batch.groupby(names, dropna=False, sort=False):
                key = tuple(None if pd.isna(k) else k for k in key)
                state = aggregate.summarize(rows)
                states[key] = aggregate.merge(states[key], state) if key in states else state
            if len(states) > GROUPS_IN_TASK:
                yield frame(states)
                states = {}
        yield frame(states)

    def merged(rows: pd.DataFrame):
        state = None
        for packed in rows["_state"]:
            found = pickle.loads(packed)
            state = found if state is None else aggregate.merge(state, found)
        return state

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[names].head(1).assign(_state=[pickle.dumps(merged(rows))])

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        result = pd.DataFrame([aggregate.finish(merged(rows))], columns=fields, dtype=object)
        return pd.concat([rows[names].head(1).reset_index(drop=True), result], axis=1)

    fields = T.StructType.fromDDL(aggregate.result).names
    states = given.mapInPandas(summarize, partial)
    nearby = states.withColumn("_tasks", F.floor(F.spark_partition_id() / TASKS_PER_MERGE))
    return (nearby.groupBy(*names, "_tasks").applyInPandas(merge, partial)
                  .groupBy(*names).applyInPandas(finish, T.StructType([*by_key, *T.StructType.fromDDL(aggregate.result)])))
