"""Audits without reference SQL: checked against brute force, error bounds or round trips."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from isobar.operators.flatten import accepted, current_candidates, hourly_candidates, minute_candidates
from isobar.operators.parse import parse_records
from isobar.operators.sketches import heavy_hitters
from isobar.plans import feed, feed_health
from isobar.schemas import DECLARED_SHAPES, WEATHER_ELEMENT_SHAPES
from tests.conftest import duck, folder


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _brute_shapes(path):
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT DISTINCT topic, \"partition\", \"offset\", decode(value) FROM '{path}/weather_messages.parquet' WHERE value IS NOT NULL"
    ).fetchall()
    values, records = Counter(), {}
    for *ident, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        found = []

        def check(obj, prefix, fields):
            for f, kind in fields.items():
                if f in obj and obj[f] is not None and _kind(obj[f]) != kind:
                    found.append(prefix + f)

        def elements(obj, name, path, fields, weather=False):
            arr = obj.get(name)
            if not isinstance(arr, list):
                return
            for e in arr:
                if e is None:
                    continue
                if not isinstance(e, dict):
                    found.append(path)
                    continue
                check(e, path + ".", fields)
                if weather:
                    elements(e, "weather", path + ".weather", WEATHER_ELEMENT_SHAPES)

        top = {k: t for k, t in DECLARED_SHAPES.items() if "." not in k}
        check(doc, "", top)
        cur = doc.get("current")
        if isinstance(cur, dict):
            check(cur, "current.", {k[8:]: t for k, t in DECLARED_SHAPES.items() if k.startswith("current.")})
            elements(cur, "weather", "current.weather", WEATHER_ELEMENT_SHAPES)
        elements(doc, "hourly", "hourly", {k[7:]: t for k, t in DECLARED_SHAPES.items() if k.startswith("hourly.")}, True)
        elements(doc, "minutely", "minutely", {k[9:]: t for k, t in DECLARED_SHAPES.items() if k.startswith("minutely.")})
        for f in found:
            values[f] += 1
            records.setdefault(f, set()).add(tuple(ident))
    return {f: (values[f], len(records[f])) for f in values}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_shape_mismatches_match_brute_force(spark, dataset):
    got = {r["field"]: (r["n_values"], r["n_records"]) for r in feed_health.shape_mismatches(spark, folder(dataset)).collect()}
    assert got == _brute_shapes(folder(dataset))


def test_approx_distinct_locations_within_bound(spark):
    path = folder("sf0.01")
    exact = duck(path).sql(
        feed_health.TOP_LOCATIONS_BY_MESSAGES_SQL.split("counts AS")[0].rstrip().rstrip(",")
        + """
        SELECT CAST(received AS DATE) AS day, count(DISTINCT (lat, lon)) AS n FROM located GROUP BY 1"""
    ).fetchall()
    exact = {d: n for d, n in exact}
    got = {r["day"]: r["approx_locations"] for r in feed_health.approx_distinct_locations_daily(spark, path).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark):
    path = folder("sf0.01")
    from isobar.plans.common import hourly_table

    temps = {}
    for r in hourly_table(spark, path).filter(F.col("temp").isNotNull()).collect():
        temps.setdefault((r["lat"], r["lon"]), []).append(r["temp"])
    got = feed_health.approx_temperature_quantiles(spark, path).collect()
    assert len(got) == len(temps)
    for r in got:
        vals = sorted(temps[(r["lat"], r["lon"])])
        n = len(vals)
        assert r["n_temps"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, x in enumerate(vals) if x == r[name]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds_on_a_skewed_feed(spark):
    # Made-up keys: one holds a third of the rows, a few more are frequent, the rest rare.
    keys = [0] * 3000 + [1] * 900 + [2] * 600 + [3] * 380 + list(range(100, 4220))
    df = spark.createDataFrame([(float(k), float(k)) for k in keys], "lat double, lon double").repartition(7)
    n = len(keys)
    got = {r["lat"]: r["est"] for r in heavy_hitters(df, ["lat", "lon"], 200).collect()}
    true = Counter(keys)
    for k, c in true.items():
        if k in got:
            assert c - n / 201 <= got[k] <= c
        else:
            assert c < n / 201


def test_approx_top_locations_bounds(spark):
    path = folder("sf0.01")
    con = duck(path)
    base = feed_health.TOP_LOCATIONS_BY_MESSAGES_SQL.split("counts AS")[0].rstrip().rstrip(",")
    counts = {(a, b): c for a, b, c in con.sql(base + "\nSELECT lat, lon, count(*) FROM located GROUP BY ALL").fetchall()}
    n = sum(counts.values())
    got = {(r["lat"], r["lon"]): r["est_records"] for r in feed_health.approx_top_locations(spark, path).collect()}
    for loc, c in counts.items():
        if c >= 0.05 * n:
            assert loc in got
        if c < 0.04 * n:
            assert loc not in got
        if loc in got:
            assert abs(got[loc] - c) <= 0.01 * n


def test_published_payloads_flatten_to_the_same_rows(spark):
    path = folder("odd")
    pub = feed.publish_payloads(spark, path)
    assert pub.filter(F.col("topic") != "weather_curated").count() == 0
    back = pub.select(
        F.lit("weather_raw").alias("topic"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.encode("key_text", "UTF-8").alias("key"),
        "value",
    )
    again = parse_records(back)
    for build in (current_candidates, hourly_candidates, minute_candidates):
        cols = [c for c in build(again).columns if c != "received"]
        republished = accepted(build(again)).select(*cols)
        from isobar.plans.common import records

        source = accepted(build(records(spark, path))).select(*cols).dropDuplicates()
        assert republished.exceptAll(source).count() == 0
        assert source.exceptAll(republished).count() == 0


def test_description_folding_is_case_and_space_blind(spark):
    from isobar.functions import fold_text

    rows = spark.createDataFrame([("  Light Rain ",), ("light rain",), ("STRASSE",), ("straße",)], "d string")
    got = [r[0] for r in rows.select(fold_text("d")).collect()]
    assert got == ["light rain", "light rain", "strasse", "strasse"]
