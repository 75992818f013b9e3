"""Health reports over the landed topic and the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codec import is_one_value, json_read_options, payload_text, reject_reason, seconds_between, utc_date
from ..schema import ORDER_FIELDS, ORDER_KEY, PARTITION_COL, VERSION_COL
from .ordered import ordered_scan


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets inside each topic partition.

    An ordered scan gives each message the next offset of its partition; a gap is where that is more than one ahead.
    Rows landed twice are neighbours with equal offsets, which leave no gap.
    """
    ids = messages.select("topic", "partition", "offset")
    scanned = ordered_scan(ids, ["topic", "partition"], [F.col("offset").asc()], carry=["offset"])
    missing = F.col("_next_offset") - F.col("offset") - 1
    return scanned.where(missing > 0).select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next_offset") - 1).alias("gap_end"),
        missing.alias("missing"),
    )


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, repeated rows, offset range, missing, times, share."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("_rows"), F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1")
    )
    per_part = per_offset.groupBy("topic", "partition").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("_rows") - 1).alias("repeated_rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_t0").alias("first_time"),
        F.max("_t1").alias("last_time"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return per_part.select(
        "topic",
        "partition",
        "messages",
        F.col("repeated_rows").cast("long").alias("repeated_rows"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        "first_time",
        "last_time",
        (F.col("messages") / topic_total).alias("share"),
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Groups of messages repeating one key and payload (NULL key equals NULL key)."""
    rows = messages.where(F.col("value").isNotNull())
    groups = rows.groupBy("key", "value").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.max("timestamp").alias("_last_t"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
        seconds_between("_last_t", "_first.timestamp").alias("span_seconds"),
    )


def duplicate_order_rows(stored: DataFrame) -> DataFrame:
    """Orders occupying two or more rows of a table."""
    rows = stored.where(F.col(ORDER_KEY).isNotNull())
    return (
        rows.groupBy(ORDER_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(PARTITION_COL).alias("categories"),
            F.max(VERSION_COL).alias("newest"),
        )
        .where(F.col("rows") >= 2)
    )


def busiest_orders(decoded: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` orders with the most messages and their share of all messages."""
    total = decoded.agg(F.count("*")).first()[0]
    counts = decoded.where(F.col(ORDER_KEY).isNotNull()).groupBy(ORDER_KEY).agg(F.count("*").alias("messages"))
    order = [F.col("messages").desc(), F.col(ORDER_KEY).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        ORDER_KEY,
        "messages",
        (F.col("messages") / F.lit(float(total or 1))).alias("share"),
    )


def decode_quality(decoded_with_status: DataFrame) -> DataFrame:
    """Per UTC day of arrival: messages, corrupt, missing key, missing time, clean."""
    reason = reject_reason("is_corrupt", ORDER_KEY)
    return (
        decoded_with_status.withColumn("_reason", reason)
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.count(F.when(F.col("_reason") == "corrupt", 1)).alias("corrupt"),
            F.count(F.when(F.col("_reason") == "missing_key", 1)).alias("missing_key"),
            F.count(F.when(F.col(VERSION_COL).isNull(), 1)).alias("null_updated_time"),
            F.count(F.when(F.col("_reason").isNull(), 1)).alias("clean"),
        )
    )


def unknown_fields(messages: DataFrame) -> DataFrame:
    """Top-level payload fields outside the order schema, per field name."""
    text = payload_text("value")
    obj = F.from_json(F.when(is_one_value(text), text), "map<string,string>", json_read_options())
    keys = messages.select("timestamp", F.explode(F.array_distinct(F.map_keys(obj))).alias("field_name"))
    return (
        keys.where(~F.col("field_name").isin(ORDER_FIELDS))
        .groupBy("field_name")
        .agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"))
    )



def partition_skew(decoded: DataFrame) -> DataFrame:
    """Per topic partition and UTC day of arrival: messages and the hottest order's share.

    Counts per (partition, day, order) are combined map-side, then the top
    order of each partition-day is picked with a top-1 window (partial limit
    before the shuffle). Ties go to the smaller order id; partition-days
    without any order id report none.
    """
    day = utc_date("timestamp").alias("day")
    per = decoded.groupBy("topic", "partition", day, ORDER_KEY).agg(F.count("*").alias("_n"))
    totals = per.groupBy("topic", "partition", "day").agg(F.sum("_n").alias("messages"))
    w = Window.partitionBy("topic", "partition", "day").orderBy(F.col("_n").desc(), F.col(ORDER_KEY).asc())
    top = (
        per.where(F.col(ORDER_KEY).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("topic", "partition", "day", F.col(ORDER_KEY).alias("hottest_order_id"), F.col("_n").alias("hottest_messages"))
    )
    out = totals.join(top, ["topic", "partition", "day"], "left")
    hottest = F.coalesce(F.col("hottest_messages"), F.lit(0)).cast("long")
    return out.select(
        "topic",
        "partition",
        "day",
        F.col("messages").cast("long").alias("messages"),
        "hottest_order_id",
        hottest.alias("hottest_messages"),
        (hottest / F.col("messages")).alias("hottest_share"),
    )
