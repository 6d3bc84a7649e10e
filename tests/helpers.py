"""Builders for small broker-record inputs used by the tests."""

from __future__ import annotations

import datetime as dt

from isobar.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 4, 6, 0, 0, 0)


def records(spark, bodies, partition=0, start_offset=0, keys=None, times=None):
    """Broker records holding ``bodies`` (str or None), one per offset, in arrival order."""
    rows = []
    for i, body in enumerate(bodies):
        rows.append(
            (
                (keys[i] if keys else "XX:00000").encode() if (keys is None or keys[i] is not None) else None,
                body.encode() if body is not None else None,
                "weather_raw",
                partition,
                start_offset + i,
                times[i] if times else T0 + dt.timedelta(minutes=i),
                1,
            )
        )
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
