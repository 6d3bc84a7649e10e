"""Jobs over all revisions of the hourly forecasts: their history, and a repaired rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.flatten import accepted, hourly_candidates
from isobar.operators.history import versions
from isobar.operators.parse import parse_records
from isobar.operators.repair import TOLERANT_SCHEMA, merge_with_changes, repaired_body
from isobar.plans.common import SERIES_SQL, messages, records
from isobar.schemas import HOURLY
from isobar.sources.tables import read_stored, work_folder


def _written_by_day(rows: DataFrame, path: str) -> DataFrame:
    rows.withColumn("day", F.to_date("timestamp")).write.partitionBy("day").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def hourly_forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each forecast hour, with the period in which it was the loaded one."""
    rows = accepted(hourly_candidates(records(spark, folder)))
    history = versions(read_stored(spark, folder, HOURLY), rows, HOURLY)
    return _written_by_day(history, f"{work_folder(spark, 'hourly-history')}/hourly_history")


def repaired_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table with hours and amounts that the declared schema loses; ``change`` names what they change."""
    parsed = parse_records(messages(spark, folder), TOLERANT_SCHEMA)
    rows = accepted(hourly_candidates(parsed.withColumn("p", repaired_body(F.col("p"))), also=["declared"]))
    return merge_with_changes(read_stored(spark, folder, HOURLY), rows, HOURLY)


def hourly_repair_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the hourly table with hours and amounts that the declared schema loses; return the rows this changes.

    The whole table is written in the layout of a loaded series, so an ingest can go on with it.
    """
    table = _written_by_day(repaired_hourly(spark, folder), f"{work_folder(spark, 'hourly-repair')}/hourly")
    return table.where("change is not null").select(*HOURLY.key, "change", *HOURLY.values)


# Reference SQL (DuckDB) stating what each job returns; tests compare against it.
_VALUES = ", ".join(HOURLY.values)
HOURLY_FORECAST_HISTORY_SQL = SERIES_SQL + f""",
revisions AS (
  SELECT lat, lon, "timestamp", received, "partition", "offset", {_VALUES} FROM hourly_accepted
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset", "timestamp" ORDER BY pos DESC) = 1
  UNION ALL
  SELECT DISTINCT lat, lon, "timestamp", NULL, NULL, NULL, {_VALUES} FROM stored_hourly
),
compared AS (
  SELECT *, row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER w OR row_number() OVER w = 1 AS opens
  FROM revisions
  WINDOW w AS (PARTITION BY lat, lon, "timestamp" ORDER BY received NULLS FIRST, "partition", "offset")
)
SELECT lat, lon, "timestamp", CAST(row_number() OVER w AS INTEGER) AS version, received AS loaded_from,
       lead(received) OVER w AS loaded_to, {_VALUES}
FROM compared WHERE opens
WINDOW w AS (PARTITION BY lat, lon, "timestamp" ORDER BY received NULLS FIRST, "partition", "offset")
"""

_AMOUNT = """CASE WHEN json_type(e.e, '$.{a}') = 'OBJECT' AND json_type(e.e, '$.{a}."1h"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(e.e, '$.{a}."1h"') AS DOUBLE) ELSE c.{a} END AS {a}"""
REPAIRED_HOURS_SQL = SERIES_SQL + f""",
repaired_candidates AS (
  SELECT c.* REPLACE (
    CASE WHEN json_type(e.e, '$.dt') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(e.e, '$.dt') AS BIGINT) > 253402300799
         THEN make_timestamp(CAST(json_extract(e.e, '$.dt') AS BIGINT) // 1000 * 1000000) ELSE c."timestamp" END AS "timestamp",
    {_AMOUNT.format(a="rain")},
    {_AMOUNT.format(a="snow")})
  FROM hourly_candidates c JOIN hourly_elements e USING (topic, "partition", "offset", pos)
),
repaired_latest AS (
  SELECT lat, lon, "timestamp", {_VALUES} FROM repaired_candidates
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lat, lon, "timestamp"
                             ORDER BY received DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
)"""
HOURLY_REPAIR_BACKFILL_SQL = REPAIRED_HOURS_SQL + f"""
SELECT r.lat, r.lon, r."timestamp", CASE WHEN h.lat IS NULL THEN 'added' ELSE 'changed' END AS change,
       {", ".join("r." + v for v in HOURLY.values)}
FROM repaired_latest r LEFT JOIN hourly_loaded h ON r.lat = h.lat AND r.lon = h.lon AND r."timestamp" = h."timestamp"
WHERE h.lat IS NULL OR row({", ".join("r." + v for v in HOURLY.values)}) IS DISTINCT FROM row({", ".join("h." + v for v in HOURLY.values)})
"""
