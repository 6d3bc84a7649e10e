"""Publish bodies as keyed broker messages: to Kafka, or to a folder offline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partitions of the topic that a folder stands for.
PARTITIONS = 12


def as_messages(df: DataFrame, key: str, value: str, topic: str, keep: list[str] | None = None) -> DataFrame:
    """Broker layout: ``key`` and ``value`` as bytes and the topic name.

    String columns are encoded as UTF-8; binary columns pass unchanged.
    ``keep`` names extra columns carried along (such as source positions).
    """
    types = dict(df.dtypes)

    def as_bytes(c: str):
        return F.col(c) if types[c] == "binary" else F.encode(F.col(c), "UTF-8")

    return df.select(
        *(keep or []),
        as_bytes(key).alias("key"),
        as_bytes(value).alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` messages to a Kafka topic (needs the Kafka connector jar)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_folder(messages: DataFrame, path: str) -> None:
    """Append messages to a folder of Parquet files (offline stand-in for a topic)."""
    messages.write.mode("append").parquet(path)


def start_publishing(
    messages: DataFrame, topic: str, checkpoint: str, servers: str | None = None, folder: str | None = None, interval: str | None = None
):
    """Publish a stream of ``key, value, timestamp, number`` to a broker topic, or offline to a folder of broker records.

    ``timestamp`` is the time a message is about, and ``number`` is unique among the messages of that
    second. Without ``interval``, what is there is published and the stream stops.

    The folder holds each message once, whatever happens to the stream, and reads like an archive of the
    topic. A broker (which needs the Kafka connector jar) may get messages of an interrupted
    batch twice; they carry the time in a header, by which readers can tell.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    if folder:
        # Keyed messages keep to one partition, and positions grow over time.
        records = messages.select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            F.pmod(F.xxhash64("key"), F.lit(PARTITIONS)).cast("int").alias("partition"),
            (F.unix_seconds("timestamp") * (1 << 31) + F.col("number")).alias("offset"),
            "timestamp",
            F.lit(0).alias("timestampType"),
        )
        writer = records.writeStream.format("parquet").option("path", folder)
    else:
        due = F.struct(F.lit("due").alias("key"), F.encode(F.unix_seconds("timestamp").cast("string"), "UTF-8").alias("value"))
        records = messages.select("key", "value", F.array(due).alias("headers"))
        writer = records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
