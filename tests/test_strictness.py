"""Bad bodies, exact numbers, database types, polling rounds and lost connections."""

from __future__ import annotations

import time
import urllib.error
import urllib.request

import pytest
from pyspark.sql import functions as F

from isobar.functions.text import decimal_text, fold_text, normalise_postal_code
from isobar.functions.weather import first_description
from isobar.operators.flatten import accepted, current_candidates, hourly_candidates, minute_candidates, rejected_rows
from isobar.operators.parse import parse_records, payload_summary
from isobar.sources.polling import polling_source
from isobar.sources.transport import HttpTransport, fetch_one
from tests.helpers import records

# Deliberately corrupted bodies, made up for the test, and whether they are JSON objects.
BODIES = {
    '{"lat":1.5} trailing text': False,
    "{'lat':1.5}": False,
    '{"lat":NaN}': False,
    '{"lat":1.5': False,
    "{}],[{}": False,
    "{},{}": False,
    '{"lat":1.5}, null]x': False,
    '{"lat":1.5}, {"_end":7}]x': False,
    "[]": False,
    "null": False,
    "": False,
    '{"lat":"1.5","lon":"2.5"}': True,
    '{"current":5}': True,
    '{"lat":"NaN"}': True,
    ' {"other":1} ': True,
}


def test_only_one_json_object_is_ok(spark):
    rows = parse_records(records(spark, [*BODIES])).orderBy("offset").select("status", "p.lat").collect()
    assert [r.status == "ok" for r in rows] == [*BODIES.values()]
    assert all(r.lat is None for r in rows)


def test_every_array_element_fails_alone(spark):
    """Bodies with elements that are no objects, made up for the test."""
    bodies = [
        '{"lat":1,"lon":2,"hourly":[5,{"dt":7,"temp":300},null,[{"dt":9}],"{\\"dt\\":9}",{"dt":8,"rain":{"1h":1}}]}',
        '{"lat":1,"lon":2,"minutely":[{"dt":7,"precipitation":0.5},"a",{"dt":"8"}]}',
        '{"lat":1,"lon":2,"current":{"dt":7,"weather":[{"description":"rain"},5]}}',
        '{"lat":1,"lon":2,"hourly":[{"dt":7,"temp":300,"weather":[{"description":"rain"},5]},{"dt":8,"weather":[5,{"description":"x"}]}]}',
        '{"lat":1,"lon":2,"hourly":5,"minutely":{"dt":7}}',
        '{"lat":1,"lon":2,"hour\\u006cy":[5,{"dt":7}]}',
    ]
    parsed = parse_records(records(spark, bodies)).cache()
    sizes = [(r.n_hourly, r.n_minutely) for r in payload_summary(parsed).orderBy("offset").collect()]
    assert sizes == [(6, None), (None, 3), (None, None), (2, None), (None, None), (2, None)]
    loaded = accepted(hourly_candidates(parsed)).orderBy("offset", "pos").select("offset", "pos", "description").collect()
    assert [tuple(r) for r in loaded] == [(0, 1, None), (0, 5, None), (3, 0, "rain"), (3, 1, None), (5, 1, None)]
    assert [(r.offset, r.pos) for r in accepted(minute_candidates(parsed)).collect()] == [(1, 0)]
    assert accepted(current_candidates(parsed)).select("description").first()[0] == "rain"
    refused = rejected_rows(parsed, ("hourly", "minute")).orderBy("offset", "pos").collect()
    assert [(r.offset, r.pos) for r in refused] == [(0, 0), (0, 2), (0, 3), (0, 4), (1, 1), (1, 2), (5, 0)]


def test_numeric_description_is_no_text(spark):
    bodies = ['{"current":{"weather":[{"description":%s}]}}' % d for d in ("800", '"800"', "null", '{"a":1}')]
    parsed = parse_records(records(spark, bodies)).orderBy("offset")
    assert [r[0] for r in parsed.select(first_description(F.col("p.current.weather"))).collect()] == [None, "800", None, None]


def test_small_and_large_numbers_keep_every_digit(spark):
    values = [1.2345678901234567e-4 / 10**k for k in range(12)] + [-1e-5, 5e-324, 1.5e7, 123456789.125, 1e22]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", decimal_text("v").alias("text")).collect()
    assert all("E" not in r.text and float(r.text) == r.v for r in rows)


def test_text_is_fully_folded_and_stripped(spark):
    texts = ["ſnow", "µ", "Straße", "ﬃ", "A B", "plain Text"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(fold_text("t")).collect()] == [t.casefold() for t in texts]
    assert frame.where("t like 'A%'").select(normalise_postal_code("t")).first()[0] == "AB"


def test_restarted_polling_goes_on_at_the_round_that_is_due():
    source = polling_source(lambda *_: (200, ""))
    reader = source({"locations": "unused", "interval_s": "90"}).streamReader(None)
    due = int(time.time() // 90)
    assert reader.initialOffset()["round"] in (due, due + 1)
    assert reader.latestOffset()["round"] - due in (1, 2)


def test_lost_connection_is_retried_and_kept(monkeypatch):
    def refuse(*_, **__):
        raise urllib.error.URLError(TimeoutError("made up for the test"))

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    with pytest.raises(TimeoutError):
        HttpTransport("key")("http://unused/?a=1", 1, 0, 1, 0.1)
    assert fetch_one(HttpTransport("key"), "http://unused/?a=1", 1, 0, 3, 0.1) == (None, 3, None)
