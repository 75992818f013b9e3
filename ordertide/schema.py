"""Declared schemas and constants of the order-change domain.

Producers publish one JSON object per order version to a message topic. The
order table keeps one row per order, partitioned by ``category``; the key is
``order_id`` and the version column is ``updated_time``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names of the shop's message bus.
ORDER_TOPIC = "shop.order-updates"
AUDIT_TOPIC = "shop.audit-trail"

ORDER_KEY = "order_id"
VERSION_COL = "updated_time"
PARTITION_COL = "category"

# Wire formats of dates and times in order messages (times are UTC).
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Default admission limit of the order stream, in messages per micro-batch.
MAX_MESSAGES_PER_BATCH = 3000

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("updated_time", T.TimestampType()),
    ]
)
ORDER_FIELDS = [f.name for f in ORDER_SCHEMA.fields]
STRING_FIELDS = [f.name for f in ORDER_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# Fields that producers added to order messages later, and the table columns that hold them.
ADDED_MESSAGE_FIELDS = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("coupon", T.StructType([T.StructField("code", T.StringType()), T.StructField("pct", T.IntegerType())])),
    ]
)
ADDED_COLUMNS = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("coupon_code", T.StringType()),
        T.StructField("coupon_pct", T.IntegerType()),
    ]
)

# Columns of a message-stream source (the Kafka source's columns).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_FIELDS = [f.name for f in ENVELOPE_SCHEMA.fields]
MESSAGE_ID = ["topic", "partition", "offset"]

OFFSET_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("end_offset", T.LongType()),
    ]
)
BATCH_COMMITS_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("committed_at", T.TimestampType())]
)
START_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
    ]
)
ORDER_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)
ORDER_PROBES_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)
