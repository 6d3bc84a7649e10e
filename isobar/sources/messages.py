"""Broker records, as a batch or as a stream, in the Kafka record layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions import utf8_text
from isobar.schemas import MESSAGE_SCHEMA, RECORD_ID


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Broker records stored as Parquet (an archive of a topic, or a test copy).

    An archive of a few large row groups is read by as few tasks; give
    ``partitions`` to deal its records out before they are parsed.
    """
    df = spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    return df.repartition(partitions) if partitions else df


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", stream: bool = True) -> DataFrame:
    """Records of one topic straight from Kafka (needs the Kafka connector jar)."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
        .select(*[f.name for f in MESSAGE_SCHEMA.fields])
    )


def stream_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records read as a stream from a folder of Parquet files in the record layout.

    Each new file is one unit of arrival; ``max_files_per_trigger`` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern, so that a table of one file streams like a folder of files.
    return reader.parquet(f"{folder.rstrip('/')}*")


def decoded(records: DataFrame) -> DataFrame:
    """Keys and bodies as UTF-8 text, with the body's byte length."""
    return records.select(
        *RECORD_ID,
        "timestamp",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("body"),
        F.octet_length("value").alias("body_bytes"),
    )


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record identity; verbatim copies collapse to one.

    Project to the needed ``columns`` first so that the shuffle carries as
    little as possible (never the bodies unless asked for).
    """
    cols = columns or records.columns
    return records.select(*cols).dropDuplicates(RECORD_ID)
