"""Versions of a series: which values a key had, and from when to when.

A series table holds the last revision of every key. Its history keeps all of
them with the period in which each was the loaded one, so the table can be
read as it stood at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.latest import with_null_position
from isobar.schemas import SeriesSpec

ORDER = ["received", "partition", "offset", "pos"]


def versions(stored: DataFrame, incoming: DataFrame, spec: SeriesSpec) -> DataFrame:
    """One row per version of a key: ``version, loaded_from, loaded_to`` and the values.

    ``incoming`` rows carry their arrival position. They follow the ``stored`` row in
    order of arrival, and of rows that one record has for a key only the
    last counts. A row that differs from the one before it in any value opens the next
    version; copies of a record are equal and open none. ``loaded_from`` is NULL for
    a stored row, ``loaded_to`` for the last version.
    """
    columns = [*spec.columns, *ORDER]
    rows = with_null_position(stored.select(*spec.columns), ORDER).select(*columns).unionByName(incoming.select(*columns))
    by_key = Window.partitionBy(*spec.key)
    arrival = by_key.orderBy(*ORDER)
    record = F.struct(*ORDER[:-1])
    # Copies of a record, and its several rows for one key, stand side by side.
    last = F.lead(F.lit(True)).over(arrival).isNull() | ~F.lead(record).over(arrival).eqNullSafe(record)
    values = F.struct(*spec.values)
    kept = rows.withColumn("_last", last).where("_last")
    opens = F.lag(F.lit(True)).over(arrival).isNull() | ~F.lag(values).over(arrival).eqNullSafe(values)
    opened = kept.withColumn("_opens", opens).where("_opens")
    return opened.select(
        *spec.key,
        F.row_number().over(arrival).alias("version"),
        F.col("received").alias("loaded_from"),
        F.lead("received").over(arrival).alias("loaded_to"),
        *spec.values,
    )


def as_of(history: DataFrame, time: dt.datetime, spec: SeriesSpec) -> DataFrame:
    """The series as it stood when everything received up to ``time`` was loaded."""
    loaded = F.col("loaded_from").isNull() | (F.col("loaded_from") <= F.lit(time))
    return history.where(loaded & (F.col("loaded_to").isNull() | (F.col("loaded_to") > F.lit(time)))).select(*spec.columns)
