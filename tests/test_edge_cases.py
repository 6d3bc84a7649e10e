"""Hand-written bodies covering the parse, flatten, quarantine and merge rules.

The bodies are made up for the tests. Epoch 1704067200 is 2024-01-01 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from isobar.operators.flatten import accepted, current_candidates, hourly_candidates, minute_candidates, rejected_rows
from isobar.operators.latest import latest_by_key, merge_latest
from isobar.operators.parse import parse_records
from isobar.schemas import CURRENT, HOURLY, MINUTE, payload_schema
from tests.helpers import records

BODIES = [
    '{"lat":10.5,"lon":20.25,"current":{"dt":1704067200,"temp":273.15,"humidity":80,'
    '"weather":[{"description":"mist"},{"description":"rain"}]},'
    '"hourly":[{"dt":1704067200,"temp":283.15},{"dt":1704070800,"temp":283.15,"rain":0.5}],'
    '"minutely":[{"dt":1704067200,"precipitation":0},{"dt":1704067260,"precipitation":400}]}',
    '{"lat":10.5,"lon":20.25,"extra":1,"current":{"dt":1704067290,"temp":293.15,"weather":[]},'
    '"hourly":[{"dt":1704070800,"temp":298.15}],"minutely":[]}',
    '{"lat":10.5,"lon":20.25,"minutely":[{"dt":1704067200,"precipitation":1},'
    '{"dt":1704067200,"precipitation":2},{"precipitation":3}]}',
    '{"lat":-5,"lon":30,"current":{"dt":1704067200},"hourly":[{"dt":1704067200,"rain":{"mm":0.5},"temp":293.15}]}',
    '{"message":"limit"}',
    '{"lat":10.5,"lon":',
    None,
    '[1, 2]',
    '{"lat":1,"lon":2,"current":{"dt":1704067200000},"hourly":[{"dt":1704067200000}]}',
]


def _t(h, m=0, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def _recs(spark):
    return parse_records(records(spark, BODIES))


def test_parse_status(spark):
    got = {r["offset"]: r["status"] for r in _recs(spark).collect()}
    assert [got[i] for i in range(len(BODIES))] == [
        "ok", "ok", "ok", "ok", "ok", "malformed_json", "malformed_json", "malformed_json", "ok",
    ]


def test_final_tables(spark):
    recs = _recs(spark)
    cur = latest_by_key(accepted(current_candidates(recs))).select(*CURRENT.columns)
    assert sorted(cur.collect()) == sorted(
        [
            (10.5, 20.25, _t(0), 32.0, 80.0, "mist"),
            (10.5, 20.25, _t(0, 1, 30), 68.0, None, None),
            (-5.0, 30.0, _t(0), None, None, None),
        ]
    )
    hourly = latest_by_key(accepted(hourly_candidates(recs))).select("lat", "lon", "timestamp", "temp", "rain")
    assert sorted(tuple(r) for r in hourly.collect()) == sorted(
        [(10.5, 20.25, _t(0), 50.0, None), (10.5, 20.25, _t(1), 77.0, None), (-5.0, 30.0, _t(0), 68.0, None)]
    )
    minute = latest_by_key(accepted(minute_candidates(recs))).select(*MINUTE.columns)
    assert sorted(tuple(r) for r in minute.collect()) == sorted(
        [(10.5, 20.25, _t(0), 2.0), (10.5, 20.25, _t(0, 1), 400.0)]
    )


def test_rejects(spark):
    rej = {(r["target"], r["offset"], r["pos"], r["reason"]) for r in rejected_rows(_recs(spark)).collect()}
    assert rej == {
        ("current", 2, 0, "null_key"),
        ("minute", 2, 2, "null_key"),
        ("current", 4, 0, "null_key"),
        ("current", 5, 0, "malformed_json"),
        ("current", 6, 0, "malformed_json"),
        ("current", 7, 0, "malformed_json"),
        ("current", 8, 0, "null_key"),
        ("hourly", 8, 0, "null_key"),
    }


def test_wrong_shape_keeps_siblings(spark):
    row = accepted(hourly_candidates(_recs(spark))).filter(F.col("offset") == 3).collect()[0]
    assert row["rain"] is None and row["temp"] == 68.0


def test_stored_rows_rank_first_and_nothing_is_deleted(spark):
    stored = spark.createDataFrame(
        [(10.5, 20.25, _t(0), 1.0, 2.0, "old"), (1.0, 1.0, _t(5), 3.0, 4.0, "kept")], CURRENT.struct()
    )
    rows = accepted(current_candidates(_recs(spark)))
    merged = {(r["lat"], r["lon"], r["timestamp"]): r for r in merge_latest(stored, rows, CURRENT).collect()}
    assert merged[(10.5, 20.25, _t(0))]["description"] == "mist"
    assert merged[(1.0, 1.0, _t(5))]["description"] == "kept"
    assert len(merged) == 4


def test_time_conversion_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        body = '{"lat":1,"lon":2,"hourly":[{"dt":1730620800},{"dt":1730624400}]}'
        got = sorted(r["timestamp"] for r in accepted(hourly_candidates(parse_records(records(spark, [body])))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 11, 3, 8), dt.datetime(2024, 11, 3, 9)]


def test_single_precision_parse(spark):
    body = '{"lat":34.0901,"lon":2,"current":{"dt":1704067200,"temp":293.15}}'
    schema = payload_schema(float_fields=("lat", "lon", "current.temp", "current.humidity"))
    row = accepted(current_candidates(parse_records(records(spark, [body]), schema))).collect()[0]
    assert row["lat"] == 34.0900993347168
    assert row["temp"] == 67.99998901367192


def test_hourly_series_layout(spark):
    assert HOURLY.columns == [
        "lat", "lon", "timestamp", "temp", "feels_like", "wind_speed", "wind_gust", "clouds", "uvi",
        "rain", "snow", "pop", "humidity", "description",
    ]


def test_invalid_utf8_never_stops_a_job(spark):
    from isobar.sources.messages import decoded

    # Made-up record whose key and body hold invalid UTF-8 bytes.
    df = records(spark, ['{"lat":1,"lon":2}']).withColumn("key", F.lit(bytearray(b"DE:\xff1")))
    df = df.withColumn("value", F.lit(bytearray(b'{"lat":1,"lon":2,"x":"\xfe"}')))
    row = decoded(df).collect()[0]
    assert row["key_text"] == "DE:�1"
    assert "�" in row["body"]
    assert parse_records(df).collect()[0]["status"] == "ok"
