"""Building blocks checked against brute force on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
import sqlite3

import pandas as pd
import pytest
from pyspark.sql import functions as F
from isobar.operators.sequence import with_previous, with_running_max_before
from isobar.sources.transport import HttpTransport, fetch

T0 = dt.datetime(2026, 4, 6)


def _series(spark):
    # Made-up feed: location 0 is hot and spans many days; others are sparse.
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        loc = 0 if i % 3 else rnd.randint(1, 5)
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 6))
        rows.append((float(loc), float(loc), t, i, rnd.choice(["clear", "rain", None]), rnd.randint(0, 1000)))
    return rows, spark.createDataFrame(rows, "lat double, lon double, t timestamp_ntz, seq int, d string, v int")


def test_previous_row_across_day_chunks(spark):
    rows, df = _series(spark)
    chunk = F.floor(F.unix_micros(F.col("t").cast("timestamp")) / 86400000000)
    got = {
        r["seq"]: (r["has_prev"], r["prev_d"], r["prev_seq"])
        for r in with_previous(df, ["lat", "lon"], ["t", "seq"], ["d", "seq"], chunk).collect()
    }
    by_loc = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3])):
        by_loc.setdefault(r[0], []).append(r)
    for seq_rows in by_loc.values():
        for i, r in enumerate(seq_rows):
            prev = seq_rows[i - 1] if i else None
            assert got[r[3]] == ((True, prev[4], prev[3]) if prev else (False, None, None))


def test_running_max_across_day_chunks(spark):
    rows, df = _series(spark)
    chunk = F.floor(F.unix_micros(F.col("t").cast("timestamp")) / 86400000000)
    got = {r["seq"]: r["m"] for r in with_running_max_before(df, ["lat", "lon"], ["t", "seq"], "v", chunk, "m").collect()}
    best = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3])):
        assert got[r[3]] == best.get(r[0])
        best[r[0]] = max(best.get(r[0], r[5]), r[5])


def test_fetch_retries_timeouts_but_not_statuses(spark):
    calls = []

    def transport(url, place_id, round_, attempt, timeout):
        # Made-up service: place 1 always times out, place 2 answers 503, place 3 needs two tries.
        calls.append(place_id)
        if place_id == 1 or (place_id == 3 and attempt == 1):
            raise TimeoutError("made-up timeout")
        if place_id == 2:
            return 503, "busy"
        return 200, f"ok {place_id} {round_}"

    reqs = spark.createDataFrame([(p, 0, f"https://x.invalid/?p={p}") for p in (1, 2, 3, 4)], "place_id long, round int, url string")
    got = {r["place_id"]: (r["status"], r["attempts"], r["body"]) for r in fetch(reqs, transport, 2).collect()}
    assert got == {1: (None, 3, None), 2: (503, 1, "busy"), 3: (200, 2, "ok 3 0"), 4: (200, 1, "ok 4 0")}


def test_credential_stays_out_of_text():
    t = HttpTransport(api_key="made-up-credential")
    assert "made-up-credential" not in repr(t)
