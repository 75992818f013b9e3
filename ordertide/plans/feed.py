"""Jobs over the landed order topic: decoding, versions, batches and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codec import clean_fields, decode_messages, reject_reason
from ..operators import batches, reports, sessions, sketches, versions
from ..operators.merge import status_as_of
from ..schema import AUDIT_TOPIC, ENVELOPE_FIELDS, ORDER_FIELDS, ORDER_KEY, ORDER_TOPIC
from ..session import new_work_dir
from ..sources import versioned
from ..sources.topic import distinct_messages, from_start_offsets, key_value_text
from .inputs import Inputs

# Moment at which order_status_as_of reports each order's status.
STATUS_AS_OF = "2025-06-01 00:00:00 UTC"


# -- decoding -----------------------------------------------------------------
def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows, one per distinct order message."""
    return Inputs(spark, data_dir).decoded()


def source_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order topic as UTF-8 key and value text."""
    return key_value_text(Inputs(spark, data_dir).order_messages())


def multi_topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topics in one stream; only order-topic payloads are decoded."""
    msgs = distinct_messages(Inputs(spark, data_dir).messages(), (ORDER_TOPIC, AUDIT_TOPIC))
    decoded = decode_messages(msgs)
    is_order = F.col("topic") == F.lit(ORDER_TOPIC)
    return decoded.select(
        "topic", "partition", "offset", *[F.when(is_order, F.col(c)).alias(c) for c in ORDER_FIELDS]
    )


def stream_from_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages from explicit per-partition start offsets."""
    inp = Inputs(spark, data_dir)
    return from_start_offsets(inp.order_messages(), inp.start_offsets()).select(*ENVELOPE_FIELDS)


def split_orders(inp: Inputs) -> DataFrame:
    """Decoded messages written in two parts, those to use and the quarantine (``rejected``), in one pass."""
    tagged = inp.decoded(with_status=True).withColumn("reason", reject_reason("is_corrupt", ORDER_KEY))
    root = new_work_dir(inp.spark, "split-orders")

    def write(rows: DataFrame, path: str) -> None:
        rows.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(path)

    versioned.publish(tagged, root, write)
    schema = T.StructType([*tagged.schema.fields, T.StructField("rejected", T.BooleanType())])
    return inp.spark.read.schema(schema).parquet(versioned.latest(inp.spark, root))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages that are usable, trimmed and blank-to-NULL."""
    kept = split_orders(Inputs(spark, data_dir)).where("not rejected")
    return clean_fields(kept.select("topic", "partition", "offset", *ORDER_FIELDS))


def reject_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of messages that cannot become table rows, with payload text and reason."""
    return split_orders(Inputs(spark, data_dir)).where("rejected").select("topic", "partition", "offset", "raw_value", "reason")


def decode_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of corrupt, keyless, timeless and clean messages."""
    return reports.decode_quality(Inputs(spark, data_dir).decoded(keep=("timestamp",), with_status=True))


def unknown_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields the order schema does not declare."""
    return reports.unknown_fields(Inputs(spark, data_dir).order_messages())


# -- topic health -----------------------------------------------------------------
def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return reports.offset_gaps(Inputs(spark, data_dir).messages())


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition counts, offsets, repeats, times and shares."""
    return reports.partition_summary(Inputs(spark, data_dir).messages())


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of messages repeating a key and payload."""
    return reports.duplicate_deliveries(Inputs(spark, data_dir).order_messages())


def drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages without resends of a payload kept in the previous 48 hours."""
    return sessions.drop_resends(Inputs(spark, data_dir).order_messages()).select(*ENVELOPE_FIELDS)


def busiest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten orders with the most messages."""
    return reports.busiest_orders(Inputs(spark, data_dir).decoded())


# -- micro-batches ----------------------------------------------------------------
def rate_limited_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog cut into batches of at most 3,000 messages."""
    return batches.rate_limited_batches(Inputs(spark, data_dir).order_messages())


def batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per planned batch, commit state and cap check."""
    inp = Inputs(spark, data_dir)
    return batches.batch_sizes(inp.order_messages(), inp.offset_log(), inp.batch_commits())


def batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-to-commit wait per committed batch."""
    inp = Inputs(spark, data_dir)
    return batches.batch_latency(inp.order_messages(), inp.offset_log(), inp.batch_commits())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the committed position trails the newest message, per partition."""
    inp = Inputs(spark, data_dir)
    return batches.consumer_lag(inp.order_messages(), inp.offset_log(), inp.batch_commits())


def order_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages a restart reads, with the planned batch each one is replayed in."""
    inp = Inputs(spark, data_dir)
    return batches.resume_plan(inp.order_messages(), inp.offset_log(), inp.batch_commits()).select(
        *ENVELOPE_FIELDS, "replay_batch_id"
    )


# -- versions -------------------------------------------------------------------
def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's versions numbered from newest to oldest."""
    return versions.rank_versions(Inputs(spark, data_dir).decoded())


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest whole row of every order."""
    return versions.latest_per_key(Inputs(spark, data_dir).decoded())


def latest_per_key_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest row of every order within each recorded batch."""
    inp = Inputs(spark, data_dir)
    return versions.latest_per_key_per_batch(batches.assign_batches(inp.decoded(), inp.offset_log()))


def late_version_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived after a newer version of their order."""
    return versions.late_arrivals(Inputs(spark, data_dir).decoded(keep=("topic", "partition", "offset", "timestamp")))


def tied_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose newest update time has differing contents."""
    return versions.tied_latest_versions(Inputs(spark, data_dir).decoded())


def category_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose messages name several categories."""
    return versions.category_moves(Inputs(spark, data_dir).decoded())


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every order's versions, written as a table."""
    root = new_work_dir(spark, "version-history")
    versioned.publish(versions.version_history(Inputs(spark, data_dir).decoded()), root)
    return versioned.read_latest(spark, root)


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions."""
    return versions.status_transitions(Inputs(spark, data_dir).decoded())


def user_update_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' update sessions split by 30 minutes of silence."""
    return sessions.user_sessions(Inputs(spark, data_dir).decoded())


def order_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's status as it stood at a fixed moment."""
    inp = Inputs(spark, data_dir)
    return status_as_of(inp.stored(), inp.decoded(), STATUS_AS_OF)


# -- sketches -------------------------------------------------------------------
def approx_distinct_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders changed per day."""
    return sketches.distinct_orders_daily(Inputs(spark, data_dir).decoded())


def approx_publish_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the update-to-broker delay."""
    return sketches.publish_delay_quantiles(Inputs(spark, data_dir).decoded(keep=("timestamp",)))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least one percent of order messages."""
    return sketches.heavy_products(Inputs(spark, data_dir).decoded())


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, hours from an order's first Pending to its first Completed version."""
    return sketches.fulfilment_times(Inputs(spark, data_dir).decoded())


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order-topic partition and day: messages and the hottest order's share."""
    return reports.partition_skew(Inputs(spark, data_dir).decoded(keep=("topic", "partition", "offset", "timestamp")))
