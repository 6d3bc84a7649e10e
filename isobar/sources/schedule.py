"""A streaming source that polls every place at an interval of its own.

The source offset is a time: all polls due before it are done. A place's polls are due
at whole multiples of its interval after a fixed origin, so which polls lie between
two offsets follows from the offsets alone. A restarted query goes on where its
checkpoint ends; it neither skips nor repeats a poll, and after a long stop it
catches up with all that were due. The time between two offsets is cut into
slices, and each slice and file of places is a partition of its own.
"""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from isobar.sources.polling import parquet_files, read_columns
from isobar.sources.transport import Transport, fetch_one

SCHEDULE_SCHEMA = "place_id bigint, key_text string, number bigint, due timestamp, status int, attempts int, body string"


def due_polls(interval: int, origin: int, start: int, end: int) -> range:
    """Numbers of the polls due from ``start`` up to but not at ``end``; the first one, number 0, is due at ``origin``."""
    number = lambda t: max(0, -((origin - t) // interval))
    return range(number(start), number(end))


class SlicePartition(InputPartition):
    def __init__(self, start: int, end: int, path: str):
        super().__init__((start, end, path))
        self.start, self.end, self.path = start, end, path


def scheduled_source(transport: Transport, name: str = "isobar_schedule") -> type[DataSource]:
    """A DataSource class bound to ``transport``; register it with ``spark.dataSource``.

    The transport also gets the time a poll is due, as ``due`` in epoch seconds. Options:
    ``locations`` (folder of Parquet files with place_id, key_text, url, interval_s),
    ``origin`` (epoch seconds at which every place's first poll is due; default 0), ``first``
    (where a new query begins; default: now), ``until`` (no poll is due from then on;
    default: none), ``slice_s`` (default 6 hours), ``max_attempts``, ``timeout_s``.
    """

    class ScheduleReader(DataSourceStreamReader):
        def __init__(self, options: dict):
            self.locations = options["locations"]
            self.origin = int(options.get("origin", 0))
            self.first = int(options.get("first", time.time()))
            self.until = int(options["until"]) if "until" in options else None
            self.slice = int(options.get("slice_s", 21600))
            self.attempts = int(options.get("max_attempts", 3))
            self.timeout = float(options.get("timeout_s", 10))

        def initialOffset(self) -> dict:
            return {"due": self.first}

        def latestOffset(self) -> dict:
            now = int(time.time()) + 1
            return {"due": max(self.first, now if self.until is None else min(now, self.until))}

        def partitions(self, start: dict, end: dict):
            cuts = [*range(start["due"], end["due"], self.slice), end["due"]]
            return [SlicePartition(a, b, f) for a, b in zip(cuts, cuts[1:]) for f in parquet_files(self.locations)]

        def read(self, partition: SlicePartition):
            import datetime as dt

            columns = read_columns(self.locations, partition.path, ["place_id", "key_text", "url", "interval_s"])
            for place_id, key_text, url, interval in columns:
                for number in due_polls(interval, self.origin, partition.start, partition.end):
                    due = self.origin + number * interval
                    found = fetch_one(partial(transport, due=due), url, place_id, number, self.attempts, self.timeout)
                    yield (place_id, key_text, number, dt.datetime.fromtimestamp(due, dt.timezone.utc), *found)

        def commit(self, end: dict) -> None:
            pass

    class ScheduleSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SCHEDULE_SCHEMA

        def streamReader(self, schema):
            return ScheduleReader(self.options)

    return ScheduleSource


def register_schedule(spark: SparkSession, transport: Transport, name: str = "isobar_schedule") -> str:
    spark.dataSource.register(scheduled_source(transport, name))
    return name
