"""The one-job merge of many load steps equals applying the upserts one
step at a time, for random candidates (keys, times with NULLs and ties)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.operators.merge import merge_in_load_order

candidate = st.tuples(st.integers(0, 4), st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3)))


def sequential(rows):
    state = {}
    for key, rank, hour, value in sorted(rows, key=lambda r: r[1]):
        if key not in state:
            state[key] = (hour, value)
        elif hour is not None and state[key][0] is not None and hour > state[key][0]:
            state[key] = (hour, value)
    return {k: v for k, (h, v) in state.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(candidate, max_size=25))
def test_closed_form_equals_sequential(spark, raw):
    # At most one candidate per key and load step, as the loaders guarantee.
    seen, rows = set(), []
    for i, (key, rank, hour) in enumerate(raw):
        if (key, rank) not in seen:
            seen.add((key, rank))
            rows.append((key, rank, hour, f"v{i}"))
    df = spark.createDataFrame(
        [(k, r, None if h is None else dt.datetime(2024, 1, 1, h), v) for k, r, h, v in rows],
        "k long, r int, updated_at timestamp, v string")
    got = {row.k: row.v for row in merge_in_load_order(df, "k", "r").collect()} if rows else {}
    assert got == sequential(rows)
