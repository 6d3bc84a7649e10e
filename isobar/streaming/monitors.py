"""Streaming monitors over the broker records.

Each monitor is a Structured Streaming query whose final table does not
depend on how records are split into micro-batches, and none drops a record
for lateness: no watermark is set, because forecast times lie in the future
and stale bodies arrive hours after they were issued.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions import utf8_text
from isobar.functions.weather import utc_hour_start, wall_time_seconds
from isobar.operators.flatten import accepted, current_candidates, minute_candidates
from isobar.operators.parse import OK, parse_records
from isobar.schemas import MINUTE, RECORD_ID
from isobar.sources.tables import ensure_table, stored_schema, upsert_parquet


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop verbatim copies across micro-batches (state keyed by record identity).

    The state holds one small key per record ever seen; use the RocksDB
    state store provider for large feeds.
    """
    return records.dropDuplicates(RECORD_ID)


def location_freshness_input(records: DataFrame) -> DataFrame:
    """Per micro-batch and location: new distinct records, last arrival, latest observation.

    Copies are dropped in streaming state (the only stateful operator); the
    per-batch partial aggregates are then added into the result table by
    the sink, which therefore carries the per-location state.
    """
    parsed = parse_records(distinct_records(records))
    ok = parsed.filter(F.col("status") == OK)
    obs = current_candidates(ok)
    return obs.select(
        "lat",
        "lon",
        F.lit(1).cast("long").alias("n_records"),
        F.col("received").alias("last_arrival"),
        F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.col("timestamp")).alias("last_observation"),
    )


def message_counts_input(records: DataFrame) -> DataFrame:
    """Per new distinct record: its UTC hour of broker time, partition, NULL flag and bytes."""
    slim = distinct_records(records.select(*RECORD_ID, "timestamp", F.octet_length("value").alias("n_bytes")))
    return slim.select(
        utc_hour_start("timestamp").alias("window_start"),
        "partition",
        F.lit(1).cast("long").alias("n_records"),
        F.when(F.col("n_bytes").isNull(), 1).otherwise(0).cast("long").alias("n_null_values"),
        F.coalesce(F.col("n_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def first_deliveries(records: DataFrame) -> DataFrame:
    """Per identical (key, body): the first-arriving record, kept in aggregation state.

    Bodies are reduced to their SHA-256 digest before grouping. In update
    mode a later micro-batch holding an earlier-arriving copy replaces the
    row, so the final table is right whatever the batch boundaries.
    """
    slim = records.select(
        "key",
        F.sha2(F.coalesce("value", F.lit(b"").cast("binary")), 256).alias("digest"),
        F.col("value").isNull().alias("null_value"),
        F.struct("timestamp", "partition", "offset").alias("arrival"),
    )
    agg = slim.groupBy("key", "digest", "null_value").agg(F.min("arrival").alias("first"))
    return agg.select(
        "key",
        "digest",
        "null_value",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"),
        utf8_text("key").alias("key_text"),
    )


RAIN_WINDOWS = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("n_minutes", T.LongType()),
        T.StructField("max_precip", T.DoubleType()),
        T.StructField("mean_precip", T.DoubleType()),
        T.StructField("alert", T.BooleanType()),
        T.StructField("day", T.DateType()),
    ]
)


def rain_windows(minutes: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Ten-minute windows per location over its minute rows; ``alert`` where the peak rate reaches ``threshold``."""
    start = F.timestamp_add(
        "SECOND",
        F.floor(wall_time_seconds("timestamp") / 600) * 600,
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
    )
    windows = minutes.groupBy("lat", "lon", start.alias("window_start")).agg(
        F.count("precipitation").alias("n_minutes"),
        F.max("precipitation").alias("max_precip"),
        F.avg("precipitation").alias("mean_precip"),
    )
    alert = F.coalesce(F.col("max_precip") >= threshold, F.lit(False))
    return windows.select("*", alert.alias("alert"), F.to_date("window_start").alias("day"))


def start_rain_windows(records: DataFrame, root: str, checkpoint: str, threshold: float = 2.5):
    """Start keeping the table of rain windows under ``root`` while records stream in; load what is there and stop.

    The latest revision of every minute is kept in a table by day, with the
    arrival position that wrote it. A batch updates its minutes there, then the
    windows of the days it touched (``alert`` turns false once a revision lowers
    a window below the threshold). A window never reaches into a second day.
    """
    spark = records.sparkSession
    minutes, windows = f"{root}/minutes", f"{root}/windows"
    ensure_table(spark, MINUTE, minutes)
    spark.createDataFrame([], RAIN_WINDOWS).write.mode("ignore").partitionBy("day").parquet(windows)

    def body(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = upsert_parquet(session, accepted(minute_candidates(parse_records(batch))), MINUTE, minutes)
        if days:
            touched = session.read.schema(stored_schema(MINUTE)).parquet(minutes).where(F.col("day").isin(days))
            found = rain_windows(touched, threshold).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            found.partitionBy("day").parquet(windows)

    return records.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def rain_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The windows under ``root`` whose peak rate reaches the threshold."""
    windows = spark.read.schema(RAIN_WINDOWS).parquet(f"{root}/windows")
    return windows.where("alert").drop("alert", "day")
