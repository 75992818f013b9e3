"""The order topic as a table or a stream.

Messages carry the columns of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType). Offline, a landed topic is a
Parquet dataset with the same columns; online, the Kafka source is used with
the options built here.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import ENVELOPE_SCHEMA, MAX_MESSAGES_PER_BATCH, MESSAGE_ID, ORDER_TOPIC


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic (envelope Parquet) as a batch DataFrame."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_topic(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] = (ORDER_TOPIC,),
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """A landed topic folder as a streaming DataFrame, restricted to ``topics``.

    ``file_pattern`` limits the files read from the folder (a glob on names).
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).where(F.col("topic").isin(list(topics)))


def kafka_options(
    bootstrap_servers: str,
    topics: Iterable[str] = (ORDER_TOPIC,),
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int = MAX_MESSAGES_PER_BATCH,
    fail_on_data_loss: bool = False,
    group_id: str | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for the order stream.

    ``starting_offsets`` is ``latest``, ``earliest`` or the JSON made by
    :func:`starting_offsets_json`. With ``fail_on_data_loss`` false the stream
    carries on over offsets that are gone.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to Kafka topics (needs the spark-sql-kafka package on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def kafka_publish_options(bootstrap_servers: str, topic: str = ORDER_TOPIC) -> dict[str, str]:
    """Producer options: acknowledgement by all replicas and idempotent delivery."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }


def starting_offsets_json(rows: Iterable[tuple[str, int, int]]) -> str:
    """Kafka ``startingOffsets`` JSON from (topic, partition, offset) triples.

    A partition left out starts at its earliest offset (-2).
    """
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in rows:
        spec.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(spec, sort_keys=True)


def distinct_messages(messages: DataFrame, topics: Iterable[str] | None = (ORDER_TOPIC,)) -> DataFrame:
    """One row per message identity (topic, partition, offset) of ``topics``.

    Rows that repeat an identity are copies of one delivered message, so any
    one of them stands for it. The topic filter reaches the Parquet scan. Rows
    are dealt out before copies are dropped: payloads can only be grouped by
    sorting, and a task would else sort all that it reads from a compressed file.
    """
    if topics is not None:
        messages = messages.where(F.col("topic").isin(list(topics)))
    return messages.repartition(*MESSAGE_ID).dropDuplicates(MESSAGE_ID)


def key_value_text(messages: DataFrame) -> DataFrame:
    """Key and value bytes read as UTF-8 text, as a plain consumer sees them."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def from_start_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Messages at or after an explicit start offset of their partition.

    A partition without a start position is read from its earliest offset.
    ``start_offsets`` holds one row per (topic, partition): a tiny side.
    """
    # One row per topic partition: small by construction, so it is broadcast and
    # a busy partition's messages are never gathered by the join.
    starts = F.broadcast(
        start_offsets.dropDuplicates(["topic", "partition"]).select(
            F.col("topic").alias("_s_topic"), F.col("partition").alias("_s_partition"), "start_offset"
        )
    )
    joined = messages.join(
        starts,
        (messages["topic"] == starts["_s_topic"]) & (messages["partition"] == starts["_s_partition"]),
        "left",
    )
    return joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).select(
        *messages.columns
    )
