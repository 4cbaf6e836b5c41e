"""Helpers for publishing log lines as topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.topics import DEFAULT_TOPIC

MESSAGE_SCHEMA = "topic string, key string, value string"


def lines_to_messages(lines: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Convert each line to a message with a null key, without validating or changing its text."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col("line_text").alias("value"),
    )


def send_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write messages to Kafka in parallel and wait for acks from all in-sync replicas."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all"}
    messages.write.save(format="kafka", **options)
