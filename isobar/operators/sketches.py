"""Bounded-memory summaries that Spark merges across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heavy_hitters(df: DataFrame, keys: Sequence[str], k: int, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent combinations of ``keys`` with their estimated number of rows, ``est``.

    Every task keeps one sketch of at most ``tracked`` combinations, and Spark merges the
    sketches. An estimate is off by less than ``4 / tracked`` of all rows.
    """
    kind = T.StructType([df.schema[c] for c in keys])
    item = df.select(F.to_json(F.struct(*keys)).alias("item"))
    top = item.agg(F.expr(f"approx_top_k(item, {int(k)}, {int(tracked)})").alias("top"))
    found = top.select(F.inline("top").alias("item", "est"))
    return found.select(F.from_json("item", kind).alias("key"), "est").select("key.*", "est")
