"""Latest revision per key, and merging new rows into a stored series.

A key (lat, lon, timestamp) can be revised by many records. The row that
arrived last wins whole, NULL measures included, even when its body is
older than an earlier one. Rows of a table that already exists rank before
every incoming row unless they remember their own arrival position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.flatten import ARRIVAL_ORDER
from isobar.schemas import SeriesSpec

KEY = ("lat", "lon", "timestamp")


def _desc(order: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order]


def latest_by_key(rows: DataFrame, key: Sequence[str] = KEY, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Keep, per key, the row greatest in ``order`` (NULL positions rank lowest).

    ``row_number() == 1`` over a window lets Spark insert a partial
    WindowGroupLimit before the shuffle, so each map task forwards at most
    one row per key: revisions are combined map-side and a heavily revised
    key never travels in full. Verbatim copies of a record produce equal rows
    with equal positions, so whichever copy wins the result is the same.
    """
    w = Window.partitionBy(*key).orderBy(*_desc(order))
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_null_position(stored: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Give stored rows an empty arrival position so every record outranks them."""
    types = {"received": "timestamp", "partition": "int", "offset": "bigint", "pos": "int"}
    missing = [F.lit(None).cast(types.get(c, "bigint")).alias(c) for c in order if c not in stored.columns]
    return stored.select("*", *missing)


def merge_latest(
    stored: DataFrame,
    incoming: DataFrame,
    spec: SeriesSpec,
    order: Sequence[str] = ARRIVAL_ORDER,
    keep_position: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` rows into ``stored``: one row per key of either side.

    A key with incoming rows takes the values of its latest incoming row, all
    value columns overwritten (NULLs included); a stored key without incoming
    rows keeps its values; nothing is deleted. Stored rows may carry their
    own arrival position (columns named in ``order``) -- then an incoming row
    replaces one only when it arrived later, which makes loads idempotent
    and independent of the order in which batches are applied. With
    ``keep_position`` the winning position is returned with each row.
    """
    cols = spec.columns + list(order)
    both = with_null_position(stored.select(*[c for c in cols if c in stored.columns]), order).select(*cols)
    both = both.unionByName(incoming.select(*cols))
    merged = latest_by_key(both, spec.key, order)
    return merged.select(*(cols if keep_position else spec.columns))
