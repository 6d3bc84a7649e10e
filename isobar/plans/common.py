"""Shared loading steps of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from isobar.operators.flatten import accepted, current_candidates, hourly_candidates, minute_candidates
from isobar.operators.latest import latest_by_key, merge_latest
from isobar.operators.parse import parse_records
from isobar.schemas import CURRENT, HOURLY, MINUTE, RECORD_ID, SeriesSpec
from isobar.sources.messages import read_messages, table_path
from isobar.sources.tables import read_stored

MESSAGES = "weather_messages"


def messages(spark: SparkSession, folder: str, dealt: bool = True) -> DataFrame:
    """The folder's broker records, dealt into ``isobar.message.partitions`` parts if the session sets that."""
    parts = spark.conf.get("isobar.message.partitions", None) if dealt else None
    return read_messages(spark, table_path(folder, MESSAGES), int(parts) if parts else None)


def records(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Parsed records (verbatim copies not yet removed)."""
    return parse_records(messages(spark, folder), schema)


def accepted_rows(spark: SparkSession, folder: str, target: str, distinct: bool = True) -> DataFrame:
    """Accepted candidate rows of one series, one per (record, pos)."""
    recs = records(spark, folder)
    build = {"current": current_candidates, "hourly": hourly_candidates, "minute": minute_candidates}[target]
    rows = accepted(build(recs))
    return rows.dropDuplicates([*RECORD_ID, "pos"]) if distinct else rows


def latest_rows(spark: SparkSession, folder: str, spec: SeriesSpec) -> DataFrame:
    """Latest row per key over all records; copies need no separate removal."""
    rows = accepted_rows(spark, folder, spec.name, distinct=False)
    return latest_by_key(rows).select(*spec.columns)


def upserted(spark: SparkSession, folder: str, spec: SeriesSpec) -> DataFrame:
    """The stored table after loading every record into it."""
    stored = read_stored(spark, folder, spec)
    rows = accepted_rows(spark, folder, spec.name, distinct=False)
    return merge_latest(stored, rows, spec)


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    return upserted(spark, folder, CURRENT)


def hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    return upserted(spark, folder, HOURLY)


def minute_table(spark: SparkSession, folder: str) -> DataFrame:
    return upserted(spark, folder, MINUTE)


# Reference SQL (DuckDB dialect) for tests: the same records, parsed with
# DuckDB's own JSON reader rather than Spark's, so that the two share no
# parsing logic. Views are named after the input tables.
FEED_RECORDS_SQL = """
records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS received, "key", value
  FROM weather_messages
),
bodies AS (
  SELECT topic, "partition", "offset", received, "key", value,
    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
         THEN decode(value) END AS body
  FROM records
),
parsed AS (
  SELECT topic, "partition", "offset", received, "key", body,
    CASE WHEN body IS NULL THEN 'malformed_json' ELSE 'ok' END AS status,
    CASE WHEN json_type(body, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN json_type(body, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.lon') AS DOUBLE) END AS lon
  FROM bodies
)"""

# Observation candidates: one per parsed record.
CURRENT_CANDIDATES_SQL = """
current_candidates AS (
  SELECT topic, "partition", "offset", 0 AS pos, received, lat, lon,
    CASE WHEN json_type(body, '$.current.dt') IN ('BIGINT', 'UBIGINT')
          AND CAST(json_extract(body, '$.current.dt') AS BIGINT) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(CAST(json_extract(body, '$.current.dt') AS BIGINT) * 1000000) END AS "timestamp",
    CASE WHEN json_type(body, '$.current.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (CAST(json_extract(body, '$.current.temp') AS DOUBLE) - CAST(273.15 AS DOUBLE)) * 9 / 5 + 32 END AS temp,
    CASE WHEN json_type(body, '$.current.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.current.humidity') AS DOUBLE) END AS humidity,
    CASE WHEN json_type(body, '$.current.weather[0].description') = 'VARCHAR'
         THEN json_extract_string(body, '$.current.weather[0].description') END AS description
  FROM parsed WHERE status = 'ok'
)"""

_HOURLY_NUM = "CASE WHEN json_type(e, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.{f}') AS DOUBLE) END"

# Hourly candidates: one per element of the hourly array.
HOURLY_CANDIDATES_SQL = (
    """
hourly_elements AS (
  SELECT p.*, i AS pos, json_extract(body, '$.hourly[' || i || ']') AS e
  FROM parsed p, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.hourly') AS BIGINT))) AS i)
  WHERE status = 'ok' AND json_type(body, '$.hourly') = 'ARRAY'
),
hourly_candidates AS (
  SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, received, lat, lon,
    CASE WHEN json_type(e, '$.dt') IN ('BIGINT', 'UBIGINT')
          AND CAST(json_extract(e, '$.dt') AS BIGINT) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(CAST(json_extract(e, '$.dt') AS BIGINT) * 1000000) END AS "timestamp",
    ("""
    + _HOURLY_NUM.format(f="temp")
    + """ - CAST(273.15 AS DOUBLE)) * 9 / 5 + 32 AS temp,
    ("""
    + _HOURLY_NUM.format(f="feels_like")
    + """ - CAST(273.15 AS DOUBLE)) * 9 / 5 + 32 AS feels_like,
"""
    + ",\n".join(
        "    " + _HOURLY_NUM.format(f=f) + f" AS {f}"
        for f in ("wind_speed", "wind_gust", "clouds", "uvi", "rain", "snow", "pop", "humidity")
    )
    + """,
    CASE WHEN json_type(e, '$.weather[0].description') = 'VARCHAR'
         THEN json_extract_string(e, '$.weather[0].description') END AS description,
    CASE WHEN json_type(body, '$.current.dt') IN ('BIGINT', 'UBIGINT')
          AND CAST(json_extract(body, '$.current.dt') AS BIGINT) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(CAST(json_extract(body, '$.current.dt') AS BIGINT) * 1000000) END AS issued
  FROM hourly_elements
)"""
)

# Minute candidates: one per element of the minutely array.
MINUTE_CANDIDATES_SQL = """
minute_elements AS (
  SELECT p.*, i AS pos, json_extract(body, '$.minutely[' || i || ']') AS e
  FROM parsed p, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.minutely') AS BIGINT))) AS i)
  WHERE status = 'ok' AND json_type(body, '$.minutely') = 'ARRAY'
),
minute_candidates AS (
  SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, received, lat, lon,
    CASE WHEN json_type(e, '$.dt') IN ('BIGINT', 'UBIGINT')
          AND CAST(json_extract(e, '$.dt') AS BIGINT) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(CAST(json_extract(e, '$.dt') AS BIGINT) * 1000000) END AS "timestamp",
    CASE WHEN json_type(e, '$.precipitation') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(e, '$.precipitation') AS DOUBLE) END AS precipitation
  FROM minute_elements
)"""

# Accepted rows of the three series, before any removal of revisions.
ACCEPTED_ROWS_SQL = """
current_accepted AS (
  SELECT * FROM current_candidates WHERE lat IS NOT NULL AND lon IS NOT NULL AND "timestamp" IS NOT NULL
),
hourly_accepted AS (
  SELECT * FROM hourly_candidates WHERE lat IS NOT NULL AND lon IS NOT NULL AND "timestamp" IS NOT NULL
),
minute_accepted AS (
  SELECT * FROM minute_candidates WHERE lat IS NOT NULL AND lon IS NOT NULL AND "timestamp" IS NOT NULL
)"""

FEED_SQL = "WITH " + ",".join(
    [FEED_RECORDS_SQL, CURRENT_CANDIDATES_SQL, HOURLY_CANDIDATES_SQL, MINUTE_CANDIDATES_SQL, ACCEPTED_ROWS_SQL]
)

_HOURLY_VALUES = "temp, feels_like, wind_speed, wind_gust, clouds, uvi, rain, snow, pop, humidity, description"

# Latest row per key of each series; stored rows rank before every record.
LATEST_SQL = """,
current_latest AS (
  SELECT lat, lon, "timestamp", temp, humidity, description FROM current_accepted
  QUALIFY row_number() OVER (PARTITION BY lat, lon, "timestamp"
                             ORDER BY received DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
),
hourly_latest AS (
  SELECT lat, lon, "timestamp", {hv} FROM hourly_accepted
  QUALIFY row_number() OVER (PARTITION BY lat, lon, "timestamp"
                             ORDER BY received DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
),
minute_latest AS (
  SELECT lat, lon, "timestamp", precipitation FROM minute_accepted
  QUALIFY row_number() OVER (PARTITION BY lat, lon, "timestamp"
                             ORDER BY received DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
),
current_loaded AS (
  SELECT * FROM current_latest
  UNION ALL
  SELECT DISTINCT s.lat, s.lon, s."timestamp", s.temp, s.humidity, s.description FROM stored_current s
  WHERE NOT EXISTS (SELECT 1 FROM current_latest n
                    WHERE n.lat = s.lat AND n.lon = s.lon AND n."timestamp" = s."timestamp")
),
hourly_loaded AS (
  SELECT * FROM hourly_latest
  UNION ALL
  SELECT DISTINCT s.lat, s.lon, s."timestamp", {shv} FROM stored_hourly s
  WHERE NOT EXISTS (SELECT 1 FROM hourly_latest n
                    WHERE n.lat = s.lat AND n.lon = s.lon AND n."timestamp" = s."timestamp")
),
minute_loaded AS (
  SELECT * FROM minute_latest
  UNION ALL
  SELECT DISTINCT s.lat, s.lon, s."timestamp", s.precipitation FROM stored_minute s
  WHERE NOT EXISTS (SELECT 1 FROM minute_latest n
                    WHERE n.lat = s.lat AND n.lon = s.lon AND n."timestamp" = s."timestamp")
)""".format(hv=_HOURLY_VALUES, shv=", ".join("s." + c.strip() for c in _HOURLY_VALUES.split(",")))

SERIES_SQL = FEED_SQL + LATEST_SQL
