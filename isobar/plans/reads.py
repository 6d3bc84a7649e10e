"""The dashboard's reads over the loaded series tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.operators import reads
from isobar.plans.common import SERIES_SQL, accepted_rows, current_table, hourly_table, minute_table
from isobar.schemas import CURRENT, HOURLY, MINUTE


def hourly_earliest_100(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 earliest rows of the loaded hourly table, ascending by time."""
    return reads.earliest(hourly_table(spark, folder), 100).select("rank", *HOURLY.columns)


def current_latest_10(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most recent rows of the loaded current table."""
    return reads.latest(current_table(spark, folder), 10).select("rank", *CURRENT.columns)


def minute_latest_60(spark: SparkSession, folder: str) -> DataFrame:
    """The 60 most recent rows of the loaded minute table."""
    return reads.latest(minute_table(spark, folder), 60).select("rank", *MINUTE.columns)


def hourly_earliest_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's 100 earliest loaded hourly rows."""
    out = reads.earliest(hourly_table(spark, folder), 100, per_location=True)
    return out.select("lat", "lon", "rank", *HOURLY.columns[2:])


def current_latest_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's 10 most recent loaded observations."""
    out = reads.latest(current_table(spark, folder), 10, per_location=True)
    return out.select("lat", "lon", "rank", *CURRENT.columns[2:])


def minute_latest_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's 60 most recent loaded precipitation minutes."""
    out = reads.latest(minute_table(spark, folder), 60, per_location=True)
    return out.select("lat", "lon", "rank", "timestamp", "precipitation")


def temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: time and temperature of each location's 100 earliest loaded hours."""
    return reads.series(hourly_earliest_per_location(spark, folder), "temp")


def precipitation_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: time and precipitation of each location's 60 latest loaded minutes.

    The chart's axis range is display only; values are not clamped.
    """
    return reads.series(minute_latest_per_location(spark, folder), "precipitation")


def latest_observation_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """The newest loaded observation of every location, for a map of current conditions."""
    out = reads.latest(current_table(spark, folder), 1, per_location=True)
    return out.select(*CURRENT.columns)


HOURLY_SINCE = dt.datetime(2026, 4, 9, 0, 0, 0)


def hourly_since(spark: SparkSession, folder: str, since: dt.datetime = HOURLY_SINCE) -> DataFrame:
    """The 100 earliest loaded hourly rows at or after ``since`` (UTC wall time)."""
    out = reads.earliest(hourly_table(spark, folder), 100, since=since)
    return out.select("rank", "lat", "lon", "timestamp", "temp", "pop", "rain", "description")


def latest_forecast_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's complete hourly forecast from its most recently arrived record.

    ``dense_rank() == 1`` per location keeps only the newest record's rows;
    Spark limits the window per map task before the shuffle, so a location
    with a great many records still ships one record's rows per task.
    """
    rows = accepted_rows(spark, folder, "hourly", distinct=False)
    newest = Window.partitionBy("lat", "lon").orderBy(
        F.col("received").desc(), F.col("partition").desc(), F.col("offset").desc()
    )
    top = rows.withColumn("_r", F.dense_rank().over(newest)).filter(F.col("_r") == 1)
    per_hour = Window.partitionBy("lat", "lon", "timestamp").orderBy(F.col("pos").desc())
    one = top.withColumn("_n", F.row_number().over(per_hour)).filter(F.col("_n") == 1)
    return one.select(
        "lat", "lon", "timestamp", "partition", "offset", "temp", "feels_like", "pop", "rain", "snow",
        "wind_speed", "description",
    )


# Reference SQL (DuckDB) stating what each job returns; tests compare against it.
_HOURLY_COLS = 'lat, lon, "timestamp", temp, feels_like, wind_speed, wind_gust, clouds, uvi, rain, snow, pop, humidity, description'

HOURLY_EARLIEST_100_SQL = SERIES_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY "timestamp", lat, lon) AS INTEGER) AS rank, {_HOURLY_COLS}
FROM hourly_loaded QUALIFY rank <= 100
"""

CURRENT_LATEST_10_SQL = SERIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, lat, lon) AS INTEGER) AS rank,
       lat, lon, "timestamp", temp, humidity, description
FROM current_loaded QUALIFY rank <= 10
"""

MINUTE_LATEST_60_SQL = SERIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, lat, lon) AS INTEGER) AS rank,
       lat, lon, "timestamp", precipitation
FROM minute_loaded QUALIFY rank <= 60
"""

HOURLY_EARLIEST_PER_LOCATION_SQL = SERIES_SQL + """
SELECT lat, lon, CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY "timestamp") AS INTEGER) AS rank,
       "timestamp", temp, feels_like, wind_speed, wind_gust, clouds, uvi, rain, snow, pop, humidity, description
FROM hourly_loaded QUALIFY rank <= 100
"""

CURRENT_LATEST_PER_LOCATION_SQL = SERIES_SQL + """
SELECT lat, lon, CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY "timestamp" DESC) AS INTEGER) AS rank,
       "timestamp", temp, humidity, description
FROM current_loaded QUALIFY rank <= 10
"""

MINUTE_LATEST_PER_LOCATION_SQL = SERIES_SQL + """
SELECT lat, lon, CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY "timestamp" DESC) AS INTEGER) AS rank,
       "timestamp", precipitation
FROM minute_loaded QUALIFY rank <= 60
"""

TEMPERATURE_SERIES_SQL = SERIES_SQL + """
SELECT lat, lon, "timestamp", temp FROM hourly_loaded
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY "timestamp") <= 100
"""

PRECIPITATION_SERIES_SQL = SERIES_SQL + """
SELECT lat, lon, "timestamp", precipitation FROM minute_loaded
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY "timestamp" DESC) <= 60
"""

HOURLY_SINCE_SQL = SERIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp", lat, lon) AS INTEGER) AS rank,
       lat, lon, "timestamp", temp, pop, rain, description
FROM hourly_loaded WHERE "timestamp" >= TIMESTAMP '2026-04-09 00:00:00' QUALIFY rank <= 100
"""

LATEST_OBSERVATION_PER_LOCATION_SQL = SERIES_SQL + """
SELECT lat, lon, "timestamp", temp, humidity, description FROM current_loaded
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY "timestamp" DESC) = 1
"""

LATEST_FORECAST_PER_LOCATION_SQL = SERIES_SQL + """,
newest AS (
  SELECT * FROM hourly_accepted
  QUALIFY dense_rank() OVER (PARTITION BY lat, lon ORDER BY received DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT lat, lon, "timestamp", "partition", "offset", temp, feels_like, pop, rain, snow, wind_speed, description
FROM newest QUALIFY row_number() OVER (PARTITION BY lat, lon, "timestamp" ORDER BY pos DESC) = 1
"""
