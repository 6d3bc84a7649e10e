"""Intermediate tables in the storage that the driver and all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, or under the warehouse where that is unset."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid4().hex}"


def stored(frame: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """``frame`` written once and read back, so that later steps neither repeat nor lose its work."""
    spark = frame.sparkSession
    path = shared_folder(spark, name)
    frame.write.option("compression", codec).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
