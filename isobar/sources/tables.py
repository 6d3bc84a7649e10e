"""Stored series tables: read, create if absent, and upsert as Parquet."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.operators.flatten import ARRIVAL_ORDER
from isobar.operators.latest import latest_by_key, merge_latest
from isobar.schemas import SeriesSpec
from isobar.sources.messages import table_path


def read_stored(spark: SparkSession, folder: str, spec: SeriesSpec, name: str | None = None) -> DataFrame:
    """A stored series table in its declared column order and types.

    Copies of a key, should a table hold any, are collapsed by the merge that
    reads it (they tie on position and are equal), not by an extra shuffle.
    """
    df = spark.read.parquet(table_path(folder, name or f"stored_{spec.name}"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.struct().fields])


def use_shared_checkpoints(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from its configuration if it has none yet.

    Where ``spark.checkpoint.dir`` is unset, the session's warehouse takes its
    place. Both must be storage that every executor can reach.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_work")
    return context.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's tables, under the session's shared checkpoint folder."""
    return f"{use_shared_checkpoints(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written as a table in a fresh work folder and read back."""
    path = work_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def versions(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """Numbers of a versioned table's versions (folders ``v=<number>``) in ascending order."""
    if not path_exists(spark, path):
        return []
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [st.getPath() for st in fs.listStatus(root) if st.isDirectory()]
    return sorted(int(f.getName()[2:]) for f in folders if not complete or fs.exists(hadoop.Path(f, "_SUCCESS")))


def next_version(spark: SparkSession, path: str) -> int:
    return max(versions(spark, path, complete=False), default=0) + 1


def ensure_table(spark: SparkSession, spec: SeriesSpec, path: str, with_position: bool = True) -> None:
    """Create an empty series table at ``path`` when none exists (idempotent)."""
    schema = spec.struct()
    df = spark.createDataFrame([], schema)
    if with_position:
        df = _with_empty_position(df)
    df = df.withColumn("day", F.to_date("timestamp"))
    df.write.mode("ignore").partitionBy("day").parquet(path)


def stored_schema(spec: SeriesSpec):
    """Layout of a Parquet series table: columns, arrival position and the day partition."""
    schema = spec.struct()
    fields = list(schema.fields) + [
        T.StructField("received", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("day", T.DateType()),
    ]
    return T.StructType(fields)


def _with_empty_position(df: DataFrame) -> DataFrame:
    types = {"received": "timestamp", "partition": "int", "offset": "bigint", "pos": "int"}
    return df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in types.items()])


def read_table(spark: SparkSession, spec: SeriesSpec, path: str, with_position: bool = False) -> DataFrame:
    """A Parquet series table, optionally with the arrival position of each row."""
    df = spark.read.schema(stored_schema(spec)).parquet(path)
    cols = spec.columns + (list(ARRIVAL_ORDER) if with_position else [])
    return df.select(*cols)


def upsert_parquet(spark: SparkSession, rows: DataFrame, spec: SeriesSpec, path: str, days: list | None = None) -> list:
    """Merge accepted rows into a day-partitioned Parquet series table, and return the days they touch.

    Only the days touched by ``rows`` are read and rewritten (dynamic
    partition overwrite). The touched days -- a handful per batch, bounded by
    the span of forecast times -- become a literal partition filter, so the
    stored table's other days are never listed or read; callers that know
    them pass ``days``, otherwise they are collected here. Each row remembers
    the arrival position of the record that wrote it, so a replayed or
    out-of-order batch never replaces a newer value: the load is idempotent.
    """
    incoming = latest_by_key(rows.select(*spec.columns, *ARRIVAL_ORDER)).withColumn("day", F.to_date("timestamp"))
    cached = days is None
    if cached:
        incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
        days = [r["day"] for r in incoming.select("day").distinct().collect()]
    try:
        if not days:
            return days
        stored = spark.read.schema(stored_schema(spec)).parquet(path).filter(F.col("day").isin(days))
        merged = merge_latest(stored, incoming, spec, keep_position=True).withColumn("day", F.to_date("timestamp"))
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(path)
        )
        return days
    finally:
        if cached:
            incoming.unpersist()
