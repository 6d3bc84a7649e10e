"""Keyed result tables maintained by ``foreachBatch``, one version per micro-batch.

Each micro-batch merges its rows into the newest complete version and writes
the result as version ``v=<batch id>``. Spark writes ``_SUCCESS`` last, and
readers take the newest version that has it, so a table is replaced
atomically; a re-run batch overwrites its own version, so retries are
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete versions under ``root``, ascending."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """The newest complete version (older than ``before`` when given), or an empty table."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={vs[-1]:012d}")


def merge_sink(root: str, schema, merge: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function that merges each batch into a versioned table."""

    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_latest(spark, root, schema, before=batch_id)
        merged = merge(current, batch.select(*[f.name for f in schema.fields]))
        merged.write.mode("overwrite").parquet(f"{root}/v={batch_id:012d}")

    return body


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Batch rows replace stored rows with the same key (null-safe key equality)."""

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        cond = None
        for k in keys:
            c = current[k].eqNullSafe(batch[k])
            cond = c if cond is None else cond & c
        kept = current.join(batch, cond, "left_anti")
        return kept.unionByName(batch)

    return merge


def accumulate(keys: Sequence[str], sums: Sequence[str] = (), maxima: Sequence[str] = ()) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Batch partial aggregates are combined with stored ones: counts add, maxima take the max."""

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        both = current.unionByName(batch)
        aggs = [F.sum(c).cast("long").alias(c) for c in sums] + [F.max(c).alias(c) for c in maxima]
        return both.groupBy(*keys).agg(*aggs)

    return merge
