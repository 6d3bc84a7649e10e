"""Ordered reads of a series table: top-k overall and per location.

Both forms are ``row_number() <= k`` over a window. Spark plans them with a
partial WindowGroupLimit before the shuffle, so every map task forwards at
most k rows per group: no global sort of the table, and a location holding
a large share of the rows still sends only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOCATION = ("lat", "lon")


def ranked(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group (or overall) by ``order``."""
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def earliest(df: DataFrame, k: int, per_location: bool = False, since=None) -> DataFrame:
    """The k earliest rows, ascending by time with ties broken by lat then lon.

    ``since`` (a TIMESTAMP_NTZ literal or Column) moves the window forward:
    only rows at or after it are read. The filter reaches the scan of a
    stored table, where Parquet statistics and date partitions prune it.
    """
    if since is not None:
        bound = since if isinstance(since, Column) else F.lit(since).cast("timestamp_ntz")
        df = df.filter(F.col("timestamp") >= bound)
    order = [F.col("timestamp").asc(), F.col("lat").asc(), F.col("lon").asc()]
    return ranked(df, k, order, LOCATION if per_location else ())


def latest(df: DataFrame, k: int, per_location: bool = False) -> DataFrame:
    """The k most recent rows, descending by time with ties by lat then lon."""
    order = [F.col("timestamp").desc(), F.col("lat").asc(), F.col("lon").asc()]
    return ranked(df, k, order, LOCATION if per_location else ())


def series(df: DataFrame, measure: str) -> DataFrame:
    """Chart data: location, time and one measure, nothing filtered or filled."""
    return df.select("lat", "lon", "timestamp", measure)
