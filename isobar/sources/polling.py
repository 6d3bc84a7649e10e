"""A streaming source that polls every location once per round.

The source offset is the poll round. ``latestOffset`` derives the current
round from the clock (``interval_s`` apart from ``origin``), so a restarted
query resumes after the last published round and never repeats one; a
bounded run can cap the rounds with ``last_round``. A micro-batch splits
into one input partition per (round, file of locations), and each partition
fetches its locations on an executor through the injected transport.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from isobar.sources.transport import Transport, fetch_one

POLL_SCHEMA = "place_id bigint, key_text string, round int, status int, attempts int, body string"


def _filesystem(uri: str):
    """A pyarrow filesystem and the path inside it for a Hadoop-style location."""
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def parquet_files(folder: str) -> list[str]:
    import pyarrow.fs as pafs

    fs, root = _filesystem(folder)
    files = fs.get_file_info(pafs.FileSelector(root, recursive=False))
    return sorted(f.path for f in files if f.path.endswith(".parquet"))


def read_columns(folder: str, path: str, columns: list[str]):
    """Rows of some columns of one file that :func:`parquet_files` lists."""
    import pyarrow.parquet as pq

    table = pq.read_table(path, columns=columns, filesystem=_filesystem(folder)[0])
    return zip(*[table.column(c).to_pylist() for c in columns])


class RoundPartition(InputPartition):
    def __init__(self, round_: int, path: str):
        super().__init__((round_, path))
        self.round = round_
        self.path = path


def polling_source(transport: Transport, name: str = "isobar_poll") -> type[DataSource]:
    """A DataSource class bound to ``transport``; register it with ``spark.dataSource``.

    Options: ``locations`` (folder of Parquet files with place_id, key_text,
    url), ``first_round`` (default: the one that is due), ``last_round``
    (optional cap), ``interval_s`` (default 90), ``origin`` (epoch seconds of
    round 0; default: 0, so that rounds keep their numbers over restarts),
    ``max_attempts``, ``timeout_s``.
    """

    class PollReader(DataSourceStreamReader):
        def __init__(self, options: dict):
            self.locations = options["locations"]
            self.last = int(options["last_round"]) if options.get("last_round") is not None else None
            self.interval = float(options.get("interval_s", 90))
            self.origin = float(options.get("origin", 0))
            self.first = int(options["first_round"]) if options.get("first_round") is not None else self.current()
            self.max_attempts = int(options.get("max_attempts", 3))
            self.timeout = float(options.get("timeout_s", 10))

        def current(self) -> int:
            return int((time.time() - self.origin) // self.interval)

        def initialOffset(self) -> dict:
            return {"round": self.first}

        def latestOffset(self) -> dict:
            due = self.current() + 1
            if self.last is not None:
                due = min(due, self.last + 1)
            return {"round": due}

        def partitions(self, start: dict, end: dict):
            return [RoundPartition(r, p) for r in range(start["round"], end["round"]) for p in parquet_files(self.locations)]

        def read(self, partition: RoundPartition):
            for place_id, key_text, url in read_columns(self.locations, partition.path, ["place_id", "key_text", "url"]):
                status, attempts, body = fetch_one(transport, url, place_id, partition.round, self.max_attempts, self.timeout)
                yield (place_id, key_text, partition.round, status, attempts, body)

        def commit(self, end: dict) -> None:
            pass

    class PollSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return POLL_SCHEMA

        def streamReader(self, schema):
            return PollReader(self.options)

    return PollSource


def register_polling(spark: SparkSession, transport: Transport, name: str = "isobar_poll") -> str:
    spark.dataSource.register(polling_source(transport, name))
    return name
