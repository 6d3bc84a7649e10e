"""Jobs that keep the latest revision of every reading and merge into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.plans.common import SERIES_SQL, accepted_rows, latest_rows, messages, upserted
from isobar.plans.feed import rejected_rows
from isobar.schemas import CURRENT, HOURLY, MINUTE
from isobar.sources.tables import read_stored, upsert_parquet, work_folder, written
from isobar.streaming.ingest import IngestTables, prepare_tables, process_batch, table


def current_latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Latest observation per (lat, lon, timestamp); the last record to arrive wins whole."""
    return latest_rows(spark, folder, CURRENT)


def hourly_latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Latest hourly forecast per (lat, lon, valid hour); newer polls revise overlapping hours."""
    return latest_rows(spark, folder, HOURLY)


def minute_latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Latest per-minute precipitation per (lat, lon, minute)."""
    return latest_rows(spark, folder, MINUTE)


def current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current table written after merging every record's observation row; unusable rows go to the rejects table."""
    rejected_rows(spark, folder)
    return written(upserted(spark, folder, CURRENT), "current")


def hourly_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table written after merging every record's forecast rows."""
    return written(upserted(spark, folder, HOURLY), "hourly")


def minute_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The minute table written after merging every record's precipitation rows."""
    return written(upserted(spark, folder, MINUTE), "minute")


def _hourly_tables(spark: SparkSession, folder: str, purpose: str) -> IngestTables:
    """Tables of a new load that begin with the stored hourly rows."""
    tables = IngestTables(work_folder(spark, purpose))
    prepare_tables(spark, tables, ("hourly",), {"hourly": read_stored(spark, folder, HOURLY).dropDuplicates(list(HOURLY.key))})
    return tables


def out_of_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the hourly rows in three batches by offset modulo 3, in the order 2, 0, 1.

    The result equals loading them in arrival order, because each stored row
    remembers the arrival position that wrote it.
    """
    tables = _hourly_tables(spark, folder, "out_of_order")
    rows = accepted_rows(spark, folder, "hourly", distinct=False)
    for rest in (2, 0, 1):
        upsert_parquet(spark, rows.filter(F.pmod("offset", F.lit(3)) == rest), HOURLY, tables.series("hourly"))
    return table(spark, tables, "hourly")


def upsert_replay_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Load all records into the hourly table twice; the second load changes neither the table nor the rejects."""
    tables = _hourly_tables(spark, folder, "replay")
    for run in ("first", "second"):
        process_batch(spark, messages(spark, folder), 0, tables, ("hourly",), run=run)
    return table(spark, tables, "hourly")


# Reference SQL (DuckDB) stating what each job returns; tests compare against it.
CURRENT_LATEST_BY_KEY_SQL = SERIES_SQL + "\nSELECT * FROM current_latest"
HOURLY_LATEST_BY_KEY_SQL = SERIES_SQL + "\nSELECT * FROM hourly_latest"
MINUTE_LATEST_BY_KEY_SQL = SERIES_SQL + "\nSELECT * FROM minute_latest"
CURRENT_UPSERT_SQL = SERIES_SQL + "\nSELECT * FROM current_loaded"
HOURLY_UPSERT_SQL = SERIES_SQL + "\nSELECT * FROM hourly_loaded"
MINUTE_UPSERT_SQL = SERIES_SQL + "\nSELECT * FROM minute_loaded"
