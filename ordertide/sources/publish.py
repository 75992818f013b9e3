"""Publishing order rows as topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codec import encode_order
from ..schema import ORDER_KEY, ORDER_TOPIC
from .topic import kafka_publish_options

TOPIC_PARTITIONS = 8


def order_messages(rows: DataFrame, topic: str = ORDER_TOPIC) -> DataFrame:
    """One unkeyed JSON message per order row: (key, value, topic)."""
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        encode_order().cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def keyed_order_messages(rows: DataFrame, topic: str = ORDER_TOPIC, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """JSON messages keyed by order_id, with the topic partition each one goes to.

    All messages of one key share a partition (a hash of the key); unkeyed
    rows are spread by a hash of their payload.
    """
    value = encode_order()
    key = F.col(ORDER_KEY).cast("binary")
    spread = F.coalesce(F.col("_key"), F.col("_value"))
    return rows.select(key.alias("_key"), value.cast("binary").alias("_value")).select(
        F.col("_key").alias("key"),
        F.col("_value").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(spread), F.lit(partitions)).cast("int").alias("partition"),
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = ORDER_TOPIC) -> None:
    """Send messages with acknowledgement by all replicas and idempotent delivery."""
    opts = kafka_publish_options(bootstrap_servers, topic)
    messages.write.format("kafka").options(**opts).save()


def publish_to_folder(messages: DataFrame, topic_path: str, run_id: str) -> str:
    """Offline topic: write one publish run as its own folder.

    The folder is named by ``run_id`` and written with ``errorifexists``, so
    retrying a run that already landed cannot add a second copy.
    """
    path = f"{topic_path.rstrip('/')}/run={run_id}"
    messages.write.mode("errorifexists").parquet(path)
    return path
