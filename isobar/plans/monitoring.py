"""Streaming jobs over the broker records: reading, monitors and delivery dedup.

Each job streams the records of a folder until all are processed and returns its result table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from isobar.plans.common import FEED_SQL, MESSAGES, SERIES_SQL
from isobar.sources.messages import decoded, stream_messages, table_path
from isobar.sources.tables import work_folder
from isobar.streaming import monitors
from isobar.streaming.sinks import accumulate, merge_sink, read_latest, replace_by_key


def _stream(spark: SparkSession, folder: str, purpose: str):
    return work_folder(spark, purpose), stream_messages(spark, table_path(folder, MESSAGES))


def message_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records as a stream and decode keys and bodies as UTF-8 text.

    Verbatim copies are dropped by identity in streaming state; the file sink
    commits each micro-batch exactly once.
    """
    root, stream = _stream(spark, folder, "message_read")
    out = decoded(monitors.distinct_records(stream))
    q = (
        out.writeStream.format("parquet")
        .option("path", f"{root}/records")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/records")


FRESHNESS = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("last_arrival", T.TimestampType()),
        T.StructField("last_observation", T.TimestampNTZType()),
    ]
)


def stream_location_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """A continuously updated per-location table: records, last arrival, latest observation.

    Copies are dropped in streaming state; each micro-batch's per-location
    partial aggregates are added into the versioned result table, which is
    the job's state across batches.
    """
    root, stream = _stream(spark, folder, "stream_freshness")
    per_batch = monitors.location_freshness_input(stream)
    sink = merge_sink(f"{root}/freshness", FRESHNESS, _freshness_merge)
    q = per_batch.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    return read_latest(spark, f"{root}/freshness", FRESHNESS)


def _freshness_merge(current: DataFrame, batch: DataFrame) -> DataFrame:
    return accumulate(["lat", "lon"], sums=["n_records"], maxima=["last_arrival", "last_observation"])(current, batch)


COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("n_null_values", T.LongType()),
        T.StructField("total_bytes", T.LongType()),
    ]
)


def stream_message_counts_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Records, NULL bodies and body bytes per broker partition and UTC hour of broker time."""
    root, stream = _stream(spark, folder, "stream_counts")
    per_batch = monitors.message_counts_input(stream)
    sink = merge_sink(
        f"{root}/counts", COUNTS, accumulate(["window_start", "partition"], sums=["n_records", "n_null_values", "total_bytes"])
    )
    q = per_batch.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    return read_latest(spark, f"{root}/counts", COUNTS)


DELIVERIES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("digest", T.StringType()),
        T.StructField("null_value", T.BooleanType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key_text", T.StringType()),
    ]
)


def stream_dedup_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The first-arriving record of each identical key and body, kept across micro-batches."""
    root, stream = _stream(spark, folder, "stream_dedup")
    firsts = monitors.first_deliveries(stream)
    sink = merge_sink(f"{root}/deliveries", DELIVERIES, replace_by_key(["key", "digest", "null_value"]))
    q = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_latest(spark, f"{root}/deliveries", DELIVERIES).select("partition", "offset", "timestamp", "key_text")


def stream_rain_windows(spark: SparkSession, folder: str, threshold: float = 2.5) -> DataFrame:
    """Rain alerts: ten-minute windows per location whose peak rate reaches ``threshold``."""
    root, stream = _stream(spark, folder, "stream_rain")
    monitors.start_rain_windows(stream, root, f"{root}/checkpoint", threshold).awaitTermination()
    return monitors.rain_alerts(spark, root)


# Reference SQL (DuckDB) stating what each job returns; tests compare against it.
MESSAGE_READ_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", decode("key") AS key_text, decode(value) AS body,
       CAST(octet_length(value) AS INTEGER) AS body_bytes
FROM weather_messages
"""

STREAM_LOCATION_FRESHNESS_SQL = FEED_SQL + """
SELECT p.lat, p.lon, count(*) AS n_records, max(p.received) AS last_arrival, max(c."timestamp") AS last_observation
FROM parsed p LEFT JOIN current_accepted c USING (topic, "partition", "offset")
WHERE p.status = 'ok' GROUP BY p.lat, p.lon
"""

STREAM_MESSAGE_COUNTS_WINDOWED_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM weather_messages)
SELECT to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS window_start, "partition",
       count(*) AS n_records, count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS total_bytes
FROM recs GROUP BY ALL
"""

STREAM_DEDUP_DELIVERIES_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", value FROM weather_messages)
SELECT "partition", "offset", "timestamp", decode("key") AS key_text FROM recs
QUALIFY row_number() OVER (PARTITION BY "key", value ORDER BY "timestamp", "partition", "offset") = 1
"""

STREAM_RAIN_WINDOWS_SQL = SERIES_SQL + """,
w AS (
  SELECT lat, lon, make_timestamp(CAST(floor(epoch_us("timestamp") / 600000000) * 600000000 AS BIGINT)) AS window_start,
         precipitation
  FROM minute_latest
)
SELECT lat, lon, window_start, count(precipitation) AS n_minutes, max(precipitation) AS max_precip,
       avg(precipitation) AS mean_precip
FROM w GROUP BY ALL HAVING max(precipitation) >= 2.5
"""
