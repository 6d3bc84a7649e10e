"""Jobs over single records: parse, flatten, quarantine and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions import epoch_to_timestamp
from isobar.operators.flatten import accepted, current_candidates
from isobar.operators.flatten import rejected_rows as all_rejects
from isobar.operators.parse import OK, payload_summary
from isobar.plans.common import FEED_SQL, accepted_rows, messages, records
from isobar.schemas import RECORD_ID, payload_schema
from isobar.sources.tables import written

REJECT_ID = ["target", *RECORD_ID, "pos"]


def parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's parse status, coordinates, observation time and array sizes."""
    return payload_summary(records(spark, folder)).dropDuplicates(RECORD_ID)


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One observation row per record whose key is complete (all revisions kept)."""
    rows = accepted_rows(spark, folder, "current")
    return rows.select(*RECORD_ID, "lat", "lon", "timestamp", "temp", "humidity", "description")


def hourly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hourly forecast element whose key is complete."""
    rows = accepted_rows(spark, folder, "hourly")
    return rows.select(
        *RECORD_ID, "pos", "lat", "lon", "timestamp", "temp", "feels_like", "wind_speed", "wind_gust",
        "clouds", "uvi", "rain", "snow", "pop", "humidity", "description",
    )


def minute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per per-minute precipitation element whose key is complete."""
    rows = accepted_rows(spark, folder, "minute")
    return rows.select(*RECORD_ID, "pos", "lat", "lon", "timestamp", "precipitation")


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects table: every row the series cannot accept, with the reason, once per row identity."""
    return written(all_rejects(records(spark, folder)).dropDuplicates(REJECT_ID), "rejects")


def current_rows_float32(spark: SparkSession, folder: str) -> DataFrame:
    """Observation rows with coordinates and measures parsed as 32-bit floats.

    This reproduces stored values of deployments that declared those fields
    as single precision: 34.0901 is kept as 34.0900993347168. Such rows must
    not share a table with double-precision rows, as their keys differ.
    """
    schema = payload_schema(float_fields=("lat", "lon", "current.temp", "current.humidity"))
    rows = accepted(current_candidates(records(spark, folder, schema))).dropDuplicates([*RECORD_ID, "pos"])
    return rows.select(*RECORD_ID, "lat", "lon", "timestamp", "temp", "humidity", "description")


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows and distinct source records per target series and reason."""
    rej = rejected_rows(spark, folder)
    return rej.groupBy("target", "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_distinct(*[F.col(c) for c in RECORD_ID]).alias("records"),
    )


def reject_trend_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per target, reason and UTC hour of broker time, to spot feed breakage.

    Rejects are counted per record with higher-order functions (no
    unnesting), copies removed on the compact per-record rows, and summed
    per hour with map-side combining.
    """
    from isobar.functions.weather import utc_hour_start

    recs = records(spark, folder)
    p = F.col("p")
    ok = F.col("status") == OK
    coords = p.lat.isNotNull() & p.lon.isNotNull()

    def bad(arr):
        n = F.coalesce(F.size(arr), F.lit(0))
        n = F.when(n < 0, 0).otherwise(n)
        return F.when(ok, n - _accepted_in(arr, coords)).otherwise(0)

    cur_bad = F.when(ok & ~(coords & epoch_to_timestamp(p.current.dt).isNotNull()), 1).otherwise(0)
    per_record = recs.select(
        *RECORD_ID,
        utc_hour_start("received").alias("hour"),
        F.array(
            F.struct(F.lit("current").alias("target"), F.lit("malformed_json").alias("reason"), F.when(~ok, 1).otherwise(0).alias("n")),
            F.struct(F.lit("current").alias("target"), F.lit("null_key").alias("reason"), cur_bad.alias("n")),
            F.struct(F.lit("hourly").alias("target"), F.lit("null_key").alias("reason"), bad(p.hourly).alias("n")),
            F.struct(F.lit("minute").alias("target"), F.lit("null_key").alias("reason"), bad(p.minutely).alias("n")),
        ).alias("counts"),
    ).dropDuplicates(RECORD_ID)
    flat = per_record.select("hour", F.inline("counts")).filter(F.col("n") > 0)
    return flat.groupBy("hour", "target", "reason").agg(
        F.sum("n").cast("long").alias("rejected"), F.count(F.lit(1)).alias("records")
    )


def _accepted_in(arr, lat_ok):
    """Number of array elements whose time converts, when the coordinates are present."""
    n = F.size(F.filter(arr, lambda e: epoch_to_timestamp(e.dt).isNotNull()))
    return F.when(lat_ok & arr.isNotNull(), n).otherwise(F.lit(0))


def rows_per_message(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each record contributes to every series and how many it rejects.

    Counted on the parsed arrays with higher-order functions, so no record
    is unnested just to be counted back.
    """
    recs = records(spark, folder)
    p = F.col("p")
    ok = F.col("status") == OK
    coords = p.lat.isNotNull() & p.lon.isNotNull()
    cur = F.when(ok & coords & epoch_to_timestamp(p.current.dt).isNotNull(), 1).otherwise(0)
    hourly = F.when(ok, _accepted_in(p.hourly, coords)).otherwise(0)
    minute = F.when(ok, _accepted_in(p.minutely, coords)).otherwise(0)
    n_h = F.coalesce(F.size(p.hourly), F.lit(0))
    n_m = F.coalesce(F.size(p.minutely), F.lit(0))
    n_h = F.when(n_h < 0, 0).otherwise(n_h)
    n_m = F.when(n_m < 0, 0).otherwise(n_m)
    rejected = F.when(ok, (1 - cur) + (n_h - hourly) + (n_m - minute)).otherwise(1)
    return recs.select(
        *RECORD_ID,
        cur.cast("int").alias("current_rows_n"),
        hourly.cast("int").alias("hourly_rows_n"),
        minute.cast("int").alias("minute_rows_n"),
        rejected.cast("int").alias("rejected_n"),
    ).dropDuplicates(RECORD_ID)


# Reference SQL (DuckDB) stating what each job returns; tests compare against it.

PARSE_PAYLOADS_SQL = FEED_SQL + """
SELECT topic, "partition", "offset", status, lat, lon,
  CASE WHEN json_type(body, '$.current.dt') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(body, '$.current.dt') AS BIGINT) END AS current_dt,
  CASE WHEN json_type(body, '$.hourly') = 'ARRAY' THEN CAST(json_array_length(body, '$.hourly') AS INTEGER) END AS n_hourly,
  CASE WHEN json_type(body, '$.minutely') = 'ARRAY' THEN CAST(json_array_length(body, '$.minutely') AS INTEGER) END AS n_minutely
FROM parsed
"""

CURRENT_ROWS_SQL = FEED_SQL + """
SELECT topic, "partition", "offset", lat, lon, "timestamp", temp, humidity, description FROM current_accepted
"""

HOURLY_ROWS_SQL = FEED_SQL + """
SELECT topic, "partition", "offset", pos, lat, lon, "timestamp", temp, feels_like, wind_speed, wind_gust,
       clouds, uvi, rain, snow, pop, humidity, description
FROM hourly_accepted
"""

MINUTE_ROWS_SQL = FEED_SQL + """
SELECT topic, "partition", "offset", pos, lat, lon, "timestamp", precipitation FROM minute_accepted
"""

_REJECTS_CTE = """,
rejects AS (
  SELECT 'current' AS target, topic, "partition", "offset", 0 AS pos, 'malformed_json' AS reason
  FROM parsed WHERE status = 'malformed_json'
  UNION ALL
  SELECT 'current', topic, "partition", "offset", pos, 'null_key' FROM current_candidates
  WHERE lat IS NULL OR lon IS NULL OR "timestamp" IS NULL
  UNION ALL
  SELECT 'hourly', topic, "partition", "offset", pos, 'null_key' FROM hourly_candidates
  WHERE lat IS NULL OR lon IS NULL OR "timestamp" IS NULL
  UNION ALL
  SELECT 'minute', topic, "partition", "offset", pos, 'null_key' FROM minute_candidates
  WHERE lat IS NULL OR lon IS NULL OR "timestamp" IS NULL
)"""

REJECTED_ROWS_SQL = FEED_SQL + _REJECTS_CTE + """
SELECT target, topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, reason FROM rejects
"""

REJECT_SUMMARY_SQL = FEED_SQL + _REJECTS_CTE + """
SELECT target, reason, count(*) AS rejected, count(DISTINCT (topic, "partition", "offset")) AS records
FROM rejects GROUP BY target, reason
"""

ROWS_PER_MESSAGE_SQL = FEED_SQL + _REJECTS_CTE + """
SELECT p.topic, p."partition", p."offset",
  CAST((SELECT count(*) FROM current_accepted c WHERE c.topic = p.topic AND c."partition" = p."partition" AND c."offset" = p."offset") AS INTEGER) AS current_rows_n,
  CAST((SELECT count(*) FROM hourly_accepted c WHERE c.topic = p.topic AND c."partition" = p."partition" AND c."offset" = p."offset") AS INTEGER) AS hourly_rows_n,
  CAST((SELECT count(*) FROM minute_accepted c WHERE c.topic = p.topic AND c."partition" = p."partition" AND c."offset" = p."offset") AS INTEGER) AS minute_rows_n,
  CAST((SELECT count(*) FROM rejects c WHERE c.topic = p.topic AND c."partition" = p."partition" AND c."offset" = p."offset") AS INTEGER) AS rejected_n
FROM parsed p
"""

REJECT_TREND_HOURLY_SQL = FEED_SQL + _REJECTS_CTE + """
SELECT to_timestamp(floor(epoch_us(p.received) / 3600000000) * 3600) AS hour, r.target, r.reason,
       count(*) AS rejected, count(DISTINCT (r.topic, r."partition", r."offset")) AS records
FROM rejects r JOIN parsed p USING (topic, "partition", "offset") GROUP BY ALL
"""

CURRENT_ROWS_FLOAT32_SQL = FEED_SQL + """
SELECT c.topic, c."partition", c."offset",
  CAST(CAST(c.lat AS FLOAT) AS DOUBLE) AS lat, CAST(CAST(c.lon AS FLOAT) AS DOUBLE) AS lon, c."timestamp",
  CASE WHEN json_type(p.body, '$.current.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN (CAST(CAST(CAST(json_extract(p.body, '$.current.temp') AS DOUBLE) AS FLOAT) AS DOUBLE)
             - CAST(273.15 AS DOUBLE)) * 9 / 5 + 32 END AS temp,
  CAST(CAST(c.humidity AS FLOAT) AS DOUBLE) AS humidity, c.description
FROM current_accepted c JOIN parsed p USING (topic, "partition", "offset")
"""


def publish_payloads(spark: SparkSession, folder: str, topic: str = "weather_curated") -> DataFrame:
    """Write the parsed payloads back out as keyed JSON messages and return them read back.

    The value holds only the declared fields (wrong-shaped ones are left
    out), so parsing and flattening it gives the source record's rows. The
    key is the location, which keeps all revisions of a place together.
    """
    from isobar.functions import decimal_text, utf8_text
    from isobar.sources.publish import publish_folder
    from isobar.sources.tables import work_folder

    p = F.col("p")
    recs = records(spark, folder).filter((F.col("status") == OK) & p.lat.isNotNull() & p.lon.isNotNull())
    recs = recs.dropDuplicates(RECORD_ID)
    out = recs.select(
        F.encode(F.concat_ws(",", decimal_text(p.lat), decimal_text(p.lon)), "UTF-8").alias("key"),
        F.encode(F.to_json(p), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    path = work_folder(spark, "publish")
    publish_folder(out, path)
    back = spark.read.parquet(path)
    return back.select(
        utf8_text("key").alias("key_text"), "value", "topic", "source_partition", "source_offset"
    )
