"""Flatten parsed records into the three series and set aside unusable rows.

Every flattened row keeps the identity of its record (topic, partition,
offset), its 0-based position ``pos`` in the source array (0 for the
observation) and ``received``, the broker time of the record. Together
``(received, partition, offset, pos)`` is the arrival order that decides
which revision of a reading wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions import epoch_to_timestamp, first_description, kelvin_to_fahrenheit
from isobar.operators.parse import MALFORMED, OK
from isobar.schemas import RECORD_ID

NULL_KEY = "null_key"
TRACE = [*RECORD_ID, "pos", "received"]
ARRIVAL_ORDER = ["received", "partition", "offset", "pos"]


def _ok(records: DataFrame) -> DataFrame:
    return records.filter(F.col("status") == OK)


def _coord(c: Column) -> Column:
    return c.cast("double")


def current_candidates(records: DataFrame) -> DataFrame:
    """One observation row per parsed record, even without a ``current`` object."""
    p = F.col("p")
    cur = p.current
    return _ok(records).select(
        *RECORD_ID,
        F.lit(0).alias("pos"),
        "received",
        _coord(p.lat).alias("lat"),
        _coord(p.lon).alias("lon"),
        epoch_to_timestamp(cur.dt).alias("timestamp"),
        kelvin_to_fahrenheit(cur.temp).alias("temp"),
        cur.humidity.cast("double").alias("humidity"),
        first_description(cur.weather).alias("description"),
    )


def hourly_candidates(
    records: DataFrame, with_issue: bool = False, last_per_time: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """One row per element of ``hourly``; none for an absent, null or empty array.

    With ``with_issue`` the record's observation time is carried as ``issued``
    so that forecasts can be related to the time they were made without a
    join back to the observation rows. With ``last_per_time`` an element is
    dropped when a later element of the same array has the same ``dt``; this
    happens inside the record, before unnesting, so it needs no shuffle.
    ``also`` names further fields of an element to carry along.
    """
    p = F.col("p")
    extra = [epoch_to_timestamp(p.current.dt).alias("issued")] if with_issue else []
    if last_per_time:
        arr = p.hourly
        indexed = F.transform(arr, lambda e, i: F.struct(i.alias("pos"), e.alias("h")))
        kept = F.filter(
            indexed,
            lambda x, i: ~F.coalesce(
                F.exists(F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))), lambda y: y.dt == x.h.dt),
                F.lit(False),
            ),
        )
        generator = F.inline(kept)
    else:
        generator = F.posexplode(p.hourly).alias("pos", "h")
    exploded = _ok(records).select(
        *RECORD_ID,
        "received",
        _coord(p.lat).alias("lat"),
        _coord(p.lon).alias("lon"),
        *extra,
        generator,
    )
    h = F.col("h")
    return exploded.select(
        *RECORD_ID,
        F.col("pos").cast("int").alias("pos"),
        "received",
        "lat",
        "lon",
        epoch_to_timestamp(h.dt).alias("timestamp"),
        kelvin_to_fahrenheit(h.temp).alias("temp"),
        kelvin_to_fahrenheit(h.feels_like).alias("feels_like"),
        *[h.getField(c).cast("double").alias(c) for c in ("wind_speed", "wind_gust", "clouds", "uvi", "rain", "snow", "pop", "humidity")],
        first_description(h.weather).alias("description"),
        *([F.col("issued")] if with_issue else []),
        *[h.getField(c).alias(c) for c in also],
    )


def minute_candidates(records: DataFrame) -> DataFrame:
    """One row per element of ``minutely``; precipitation passes through unclamped."""
    p = F.col("p")
    exploded = _ok(records).select(
        *RECORD_ID,
        "received",
        _coord(p.lat).alias("lat"),
        _coord(p.lon).alias("lon"),
        F.posexplode(p.minutely).alias("pos", "m"),
    )
    m = F.col("m")
    return exploded.select(
        *RECORD_ID,
        F.col("pos").cast("int").alias("pos"),
        "received",
        "lat",
        "lon",
        epoch_to_timestamp(m.dt).alias("timestamp"),
        m.precipitation.cast("double").alias("precipitation"),
    )


CANDIDATES = {"current": current_candidates, "hourly": hourly_candidates, "minute": minute_candidates}


def complete_key(rows: DataFrame) -> Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("timestamp").isNotNull()


def accepted(rows: DataFrame) -> DataFrame:
    """Rows whose key (lat, lon, timestamp) is complete."""
    return rows.filter(complete_key(rows))


def rejected_rows(records: DataFrame, targets: Sequence[str] = tuple(CANDIDATES)) -> DataFrame:
    """All rows that the series of ``targets`` cannot accept, with the reason.

    A malformed body gives one reject of the current series. Rejects are listed
    per record and unnested once, so every body is parsed once for all series.
    """
    p = F.col("p")
    placed = _coord(p.lat).isNotNull() & _coord(p.lon).isNotNull()
    none = F.array().cast("array<struct<target: string, pos: int, reason: string>>")

    def reject(target: str, pos: Column, reason: str) -> Column:
        return F.struct(F.lit(target).alias("target"), pos.cast("int").alias("pos"), F.lit(reason).alias("reason"))

    def null_key(target: str, dt: Column, pos: Column) -> Column:
        return F.when(~(placed & epoch_to_timestamp(dt).isNotNull()), reject(target, pos, NULL_KEY))

    def elements(target: str, values: Column) -> Column:
        return F.coalesce(F.array_compact(F.transform(values, lambda e, i: null_key(target, e.dt, i))), none)

    rejects = {
        "current": F.array_compact(F.array(null_key("current", p.current.dt, F.lit(0)))),
        "hourly": elements("hourly", p.hourly),
        "minute": elements("minute", p.minutely),
    }
    found = F.when(F.col("status") == OK, F.concat(none, *[rejects[t] for t in targets]))
    if "current" in targets:
        found = found.otherwise(F.array(reject("current", F.lit(0), MALFORMED)))
    return records.select(*RECORD_ID, F.inline(found)).select("target", *RECORD_ID, "pos", "reason")


def row_counts(target: str) -> Column:
    """How many rows of a series a parsed record gives: a struct of those ``accepted`` and those ``rejected``."""
    p = F.col("p")
    placed = _coord(p.lat).isNotNull() & _coord(p.lon).isNotNull()
    times = {
        "current": F.array(p.current.dt),
        "hourly": F.transform(p.hourly, lambda e: e.dt),
        "minute": F.transform(p.minutely, lambda e: e.dt),
    }[target]
    times = F.when(F.col("status") == OK, F.coalesce(times, F.array().cast("array<bigint>")))
    good = F.when(placed, F.size(F.filter(times, lambda t: epoch_to_timestamp(t).isNotNull()))).otherwise(0)
    malformed = F.lit(1 if target == "current" else 0)
    return F.struct(
        F.when(times.isNull(), 0).otherwise(good).cast("long").alias("accepted"),
        F.when(times.isNull(), malformed).otherwise(F.size(times) - good).cast("long").alias("rejected"),
    )
