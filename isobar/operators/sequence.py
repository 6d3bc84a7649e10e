"""Ordered comparisons within a group, split so that no group lands on one task.

A window partitioned by location alone sends all rows of a location to a
single task; when one location sends a third of the feed that task holds a
third of the data. Here each group is cut into chunks of a coarse ordering
bucket (a day, say). Windows run per (group, chunk), and one summary row per
chunk carries what the next chunk needs from it, so the hot group is spread
over as many tasks as it has chunks. Results equal a single window per group.

The chunk column must be non-decreasing in the order (ordering rows by
``(chunk, order)`` equals ordering by ``order``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    chunk: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` within each group ``by``; ``order`` must be
    unique within a group. Adds ``has_prev`` (false on a group's first row).
    """
    by, order, carry = list(by), list(order), list(carry)
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*by, "_chunk").orderBy(*order)
    d = d.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
        (F.row_number().over(w) == 1).alias("_first_in_chunk"),
    )
    last = (
        df.withColumn("_chunk", chunk)
        .groupBy(*by, "_chunk")
        .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    )
    wc = Window.partitionBy(*by).orderBy("_chunk")
    last = last.select(*[F.col(b).alias(f"_k_{b}") for b in by], F.col("_chunk").alias("_k_chunk"), F.lag("_last").over(wc).alias("_before"))
    cond = None
    for b in by:
        c = d[b].eqNullSafe(last[f"_k_{b}"])
        cond = c if cond is None else cond & c
    cond = cond & (d["_chunk"] == last["_k_chunk"])
    j = d.join(last, cond, "left")
    first = F.col("_first_in_chunk")
    out = j.select(
        *df.columns,
        *[F.when(first, F.col("_before").getField(c)).otherwise(F.col(f"_lag_{c}")).alias(prefix + c) for c in carry],
        F.when(first, F.col("_before").isNotNull()).otherwise(F.lit(True)).alias("has_prev"),
    )
    return out


def with_running_max_before(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the group strictly before each row."""
    by, order = list(by), list(order)
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*by, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_chunk", F.max(value).over(w))
    sums = d.groupBy(*by, "_chunk").agg(F.max(value).alias("_chunk_max"))
    wc = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        *[F.col(b).alias(f"_k_{b}") for b in by],
        F.col("_chunk").alias("_k_chunk"),
        F.max("_chunk_max").over(wc).alias("_before"),
    )
    cond = None
    for b in by:
        c = d[b].eqNullSafe(sums[f"_k_{b}"])
        cond = c if cond is None else cond & c
    cond = cond & (d["_chunk"] == sums["_k_chunk"])
    j = d.join(sums, cond, "left")
    return j.select(*df.columns, F.greatest(F.col("_in_chunk"), F.col("_before")).alias(name))
