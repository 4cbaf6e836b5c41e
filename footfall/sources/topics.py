"""Readers for topic messages from Kafka or a Parquet table of consumed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.tables import SCHEMAS, stream_files

DEFAULT_TOPIC = "hotitems"
KAFKA_SCHEME = "kafka://"


def parse_kafka_servers(address: str) -> str | None:
    """Return the brokers in an address like ``kafka://host:9092,other:9092``; None for a path."""
    return (
        address.removeprefix(KAFKA_SCHEME) if address.startswith(KAFKA_SCHEME) else None
    )


def stream_topic(
    spark: SparkSession, address: str, topic: str = DEFAULT_TOPIC, batch_limit: int = 0
) -> DataFrame:
    """Stream a topic's messages using the ``topic_messages`` schema.

    ``batch_limit`` is the maximum number of messages (Kafka) or files (table) per micro-batch.
    """
    bootstrap_servers = parse_kafka_servers(address)
    if bootstrap_servers is None:
        messages = stream_files(
            spark, address, "parquet", SCHEMAS["topic_messages"], batch_limit
        )
        return messages.filter(F.col("topic") == topic)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if batch_limit:
        reader = reader.option("maxOffsetsPerTrigger", batch_limit)
    return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``topic_messages`` schema."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("appended_at"),
    )
