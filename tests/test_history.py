"""History and repair of the hourly table on small made-up records."""

from __future__ import annotations

import datetime as dt

import pytest

from isobar.operators.flatten import accepted, hourly_candidates
from isobar.operators.history import as_of, versions
from isobar.operators.latest import merge_latest
from isobar.operators.parse import parse_records
from isobar.plans import history
from isobar.plans.common import accepted_rows, upserted
from isobar.schemas import HOURLY
from isobar.sources.tables import read_stored
from tests.conftest import folder
from tests.helpers import T0, records

HOUR = 1_775_433_600


def body(*hours: str) -> str:
    return '{"lat":1,"lon":2,"hourly":[%s]}' % ",".join(hours)


def hour(dt_: int, humidity: float | None) -> str:
    return '{"dt":%d,"humidity":%s}' % (dt_, "null" if humidity is None else humidity)


def test_a_version_opens_only_where_a_value_changes(spark):
    bodies = [body(hour(HOUR, h), *more) for h, more in [(1, []), (1, []), (None, []), (None, [hour(HOUR, 5)]), (1, []), (5, [hour(HOUR, 1)])]]
    messages = records(spark, bodies)
    rows = accepted(hourly_candidates(parse_records(messages.union(messages))))
    stored = spark.createDataFrame([(1.0, 2.0, dt.datetime(2026, 4, 6), *[None] * 9, 1.0, None)], HOURLY.struct())
    found = versions(stored, rows, HOURLY).orderBy("version").collect()
    minute = lambda n: None if n is None else T0 + dt.timedelta(minutes=n)
    told = [(r.version, r.loaded_from, r.loaded_to, r.humidity) for r in found]
    assert told == [(i + 1, minute(a), minute(b), h) for i, (a, b, h) in enumerate([(None, 2, 1), (2, 3, None), (3, 4, 5), (4, None, 1)])]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_history_holds_the_table_as_it_stood(spark, data):
    path = folder(data)
    kept = history.hourly_forecast_history(spark, path)
    rows = accepted_rows(spark, path, "hourly", distinct=False)
    stored = read_stored(spark, path, HOURLY)
    middle = dt.datetime(2026, 4, 9, 12)
    for found, want in [
        (kept.where("loaded_to is null").select(*HOURLY.columns), upserted(spark, path, HOURLY)),
        (as_of(kept, middle, HOURLY), merge_latest(stored, rows.where(rows.received <= middle), HOURLY)),
    ]:
        assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_repair_reads_milliseconds_and_amounts_of_one_hour(spark, tmp_path):
    bodies = [
        body('{"dt":%d,"rain":{"1h":0.5},"snow":2}' % HOUR, '{"dt":%d999,"rain":"7"}' % (HOUR + 3600)),
        body('{"dt":%d,"rain":{"3h":1},"snow":{"1h":"1"}}' % (HOUR + 7200), '{"dt":%d,"humidity":1}' % (HOUR + 10800)),
    ]
    records(spark, bodies).write.parquet(f"{tmp_path}/weather_messages.parquet")
    stored = [(1.0, 2.0, dt.datetime(2026, 4, 6, h), *[None] * 10, "old") for h in (0, 9)]
    spark.createDataFrame(stored, HOURLY.struct()).write.parquet(f"{tmp_path}/stored_hourly.parquet")
    found = history.hourly_repair_backfill(spark, str(tmp_path)).orderBy("timestamp").collect()
    assert [(r.timestamp.hour, r.change, r.rain, r.snow) for r in found] == [(0, "changed", 0.5, 2.0), (1, "added", None, None)]
