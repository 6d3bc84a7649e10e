"""Properties of latest-per-key and merging, checked against plain Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isobar.operators.latest import latest_by_key, merge_latest
from isobar.schemas import MINUTE

T0 = dt.datetime(2026, 4, 6)

row = st.tuples(
    st.integers(0, 2),  # location
    st.integers(0, 3),  # minute
    st.integers(0, 5),  # broker second
    st.integers(0, 1),  # partition
    st.one_of(st.none(), st.floats(0, 10, allow_nan=False)),
)


def _frame(spark, rows):
    data = [
        (float(loc), float(loc), T0 + dt.timedelta(minutes=m), p, T0 + dt.timedelta(seconds=s), part, i, 0)
        for i, (loc, m, s, part, p) in enumerate(rows)
    ]
    schema = "lat double, lon double, timestamp timestamp_ntz, precipitation double, received timestamp, partition int, offset bigint, pos int"
    return spark.createDataFrame(data, schema)


def _expected(rows):
    latest = {}
    for i, (loc, m, s, part, p) in sorted(enumerate(rows), key=lambda x: (x[1][2], x[1][3], x[0])):
        latest[(loc, m)] = p
    return latest


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_latest_matches_dict_in_arrival_order(spark, rows):
    got = {
        (int(r["lat"]), int((r["timestamp"] - T0).total_seconds() // 60)): r["precipitation"]
        for r in latest_by_key(_frame(spark, rows)).collect()
    }
    assert got == _expected(rows)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25), st.permutations([0, 1, 2]))
def test_batch_split_and_order_do_not_matter(spark, rows, order):
    df = _frame(spark, rows)
    table = spark.createDataFrame([], MINUTE.struct())
    for rest in order:
        table = merge_latest(table, df.filter(F.col("offset") % 3 == rest), MINUTE, keep_position=True)
    got = {
        (int(r["lat"]), int((r["timestamp"] - T0).total_seconds() // 60)): r["precipitation"]
        for r in table.collect()
    }
    assert got == _expected(rows)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_loading_twice_changes_nothing(spark, rows):
    df = _frame(spark, rows)
    empty = spark.createDataFrame([], MINUTE.struct())
    once = merge_latest(empty, df, MINUTE, keep_position=True)
    twice = merge_latest(once, df, MINUTE, keep_position=True)
    assert sorted(once.collect()) == sorted(twice.collect())
