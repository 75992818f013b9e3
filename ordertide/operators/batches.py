"""Micro-batch bookkeeping of the order stream.

The stream's offset log plans each micro-batch as an exclusive end offset per
topic partition; the commit log lists the batches whose output was written.
A message belongs to the smallest planned batch whose end offset for its
partition exceeds its offset.

Matching messages to planned batches is a range join. It is done as an
equi-join on (topic, partition, offset bucket), with the width of a bucket taken
from the median batch. A bucket lists the batches that end in it and the next
one after it. Only buckets that hold messages or batch ends are listed, so a
partition whose offsets jump ahead costs no more than one without gaps, hot
partitions are spread over many buckets, and no side has to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import MAX_MESSAGES_PER_BATCH
from ..functions.codec import seconds_between
from ..session import materialize


def batch_intervals(offset_log: DataFrame) -> DataFrame:
    """Non-empty offset interval [start_offset, end_offset) of each planned batch per partition.

    The first planned batch of a partition has no start (NULL). Batches that do not
    pass an earlier end offset are empty and dropped.
    """
    plan = offset_log.select("batch_id", "topic", "partition", "end_offset").dropDuplicates(
        ["batch_id", "topic", "partition"]
    )
    w = Window.partitionBy("topic", "partition").orderBy("batch_id")
    prev_end = F.max("end_offset").over(w.rowsBetween(Window.unboundedPreceding, -1))
    with_start = plan.withColumn("start_offset", prev_end)
    return with_start.where(
        F.col("end_offset").isNotNull() & (F.col("start_offset").isNull() | (F.col("start_offset") < F.col("end_offset")))
    )


def _bucket_width(intervals: DataFrame) -> int:
    width = intervals.agg(F.percentile_approx(F.col("end_offset") - F.col("start_offset"), 0.5)).first()[0]
    return max(1, int(width or MAX_MESSAGES_PER_BATCH))


def _bucket_intervals(intervals: DataFrame, messages: DataFrame, width: int) -> DataFrame:
    """Per offset bucket that holds messages: the intervals ending in it and the next one after it."""
    place = ["topic", "partition", "_bucket"]
    interval = F.struct("end_offset", "start_offset", "batch_id").alias("_interval")
    ends = intervals.select("topic", "partition", F.floor((F.col("end_offset") - 1) / width).cast("long").alias("_bucket"), interval)
    held = messages.select("topic", "partition", F.floor(F.col("offset") / width).cast("long").alias("_bucket")).distinct()
    marks = ends.unionByName(held.where(F.col("_bucket").isNotNull()), allowMissingColumns=True)
    # End offsets grow with the batches, so the least one of all later buckets belongs to the next batch.
    later = Window.partitionBy("topic", "partition").orderBy(F.col("_bucket").desc()).rangeBetween(Window.unboundedPreceding, -1)
    following = marks.withColumn("_next", F.min("_interval").over(later)).where(F.col("_interval").isNull() & F.col("_next").isNotNull())
    return ends.unionByName(following.select(*place, F.col("_next").alias("_interval")))


def assign_batches(messages: DataFrame, offset_log: DataFrame, column: str = "batch_id") -> DataFrame:
    """Add ``column``: the planned batch of each message, NULL beyond every planned end."""
    intervals = materialize(batch_intervals(offset_log), "batch-intervals")
    width = _bucket_width(intervals)
    iv = _bucket_intervals(intervals, messages, width).select(
        F.col("topic").alias("_b_topic"),
        F.col("partition").alias("_b_partition"),
        F.col("_bucket").alias("_b_bucket"),
        F.col("_interval.batch_id").alias("_b_id"),
        F.col("_interval.start_offset").alias("_b_start"),
        F.col("_interval.end_offset").alias("_b_end"),
    )
    m = messages.withColumn("_bucket", F.floor(F.col("offset") / width).cast("long"))
    cond = (
        (m["topic"] == iv["_b_topic"])
        & (m["partition"] == iv["_b_partition"])
        & (m["_bucket"] == iv["_b_bucket"])
        & (iv["_b_start"].isNull() | (m["offset"] >= iv["_b_start"]))
        & (m["offset"] < iv["_b_end"])
    )
    return m.join(iv, cond, "left").select(*messages.columns, F.col("_b_id").alias(column))


def last_committed_batch(batch_commits: DataFrame):
    """Greatest committed batch id (a one-row aggregate), or None."""
    return batch_commits.agg(F.max("batch_id")).first()[0]


def committed_positions(offset_log: DataFrame, batch_commits: DataFrame) -> DataFrame:
    """End offset per partition of the last committed batch (empty when none).

    One row per topic partition, so callers broadcast it.
    """
    last = last_committed_batch(batch_commits)
    plan = offset_log.select("batch_id", "topic", "partition", "end_offset").dropDuplicates(
        ["batch_id", "topic", "partition"]
    )
    if last is None:
        return plan.where(F.lit(False)).select("topic", "partition", F.col("end_offset").alias("committed_offset"))
    return plan.where(F.col("batch_id") == F.lit(last)).select(
        "topic", "partition", F.col("end_offset").alias("committed_offset")
    )


def batch_sizes(messages: DataFrame, offset_log: DataFrame, batch_commits: DataFrame, cap: int = MAX_MESSAGES_PER_BATCH) -> DataFrame:
    """Messages and contributing partitions per planned batch, commit state and cap check."""
    assigned = assign_batches(messages, offset_log).where(F.col("batch_id").isNotNull())
    per_batch = assigned.groupBy("batch_id").agg(
        F.count("*").alias("messages"), F.count_distinct("partition").cast("int").alias("partitions")
    )
    planned = offset_log.select("batch_id").distinct()
    commits = batch_commits.select("batch_id").distinct().withColumn("_c", F.lit(True))
    out = planned.join(per_batch, "batch_id", "left").join(commits, "batch_id", "left")
    messages_col = F.coalesce(F.col("messages"), F.lit(0)).cast("long")
    return out.select(
        "batch_id",
        messages_col.alias("messages"),
        F.coalesce(F.col("partitions"), F.lit(0)).cast("int").alias("partitions"),
        F.coalesce(F.col("_c"), F.lit(False)).alias("committed"),
        (messages_col > cap).alias("over_cap"),
    )


def batch_latency(messages: DataFrame, offset_log: DataFrame, batch_commits: DataFrame) -> DataFrame:
    """Wait from broker arrival to commit, per committed planned batch."""
    assigned = assign_batches(messages, offset_log).where(F.col("batch_id").isNotNull())
    per_batch = assigned.groupBy("batch_id").agg(
        F.count("*").alias("messages"), F.max("timestamp").alias("latest_arrival")
    )
    planned = offset_log.groupBy("batch_id").agg(F.max("batch_time").alias("planned_at"))
    commits = batch_commits.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at"))
    out = commits.join(planned, "batch_id", "inner").join(per_batch, "batch_id", "left")
    return out.select(
        "batch_id",
        F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
        "latest_arrival",
        "planned_at",
        "committed_at",
        seconds_between("committed_at", "latest_arrival").alias("end_to_end_seconds"),
        seconds_between("committed_at", "planned_at").alias("processing_seconds"),
    )


def consumer_lag(messages: DataFrame, offset_log: DataFrame, batch_commits: DataFrame) -> DataFrame:
    """Per partition: newest offset, committed position and messages not yet committed."""
    committed = F.broadcast(committed_positions(offset_log, batch_commits))
    with_pos = messages.join(committed, ["topic", "partition"], "left")
    behind = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return with_pos.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("latest_offset"),
        F.max("committed_offset").alias("committed_offset"),
        F.count(F.when(behind, 1)).alias("lag"),
    )


def resume_plan(messages: DataFrame, offset_log: DataFrame, batch_commits: DataFrame) -> DataFrame:
    """What a restart from the checkpoint reads, with each message's replayed batch.

    Messages before the last committed end offset of their partition were
    written already and are skipped. Planned but uncommitted batches are
    replayed with their recorded boundaries; messages past every planned end
    go to new batches (``replay_batch_id`` NULL).
    """
    last = last_committed_batch(batch_commits)
    committed = F.broadcast(committed_positions(offset_log, batch_commits))
    pending = messages.join(committed, ["topic", "partition"], "left").where(
        F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    ).select(*messages.columns)
    replay_log = offset_log if last is None else offset_log.where(F.col("batch_id") > F.lit(last))
    return assign_batches(pending, replay_log, "replay_batch_id")


def rate_limited_batches(messages: DataFrame, cap: int = MAX_MESSAGES_PER_BATCH, num_slices: int | None = None) -> DataFrame:
    """Cut the backlog into consecutive batches of at most ``cap`` messages.

    Messages are ordered by (offset, partition, topic), so each batch takes an
    even slice of every partition, as the stream's admission limit does. The
    global position of each message comes from a range-partitioned sort: local
    row numbers plus the row counts of all earlier slices (one small aggregate),
    so no single task sees the whole backlog. The sorted slices are written
    once so both passes see the same rows in the same places.
    """
    ids = messages.select("topic", "partition", "offset")
    n = num_slices or max(1, ids.sparkSession.sparkContext.defaultParallelism)
    ordered = materialize(
        ids.repartitionByRange(n, "offset", "partition", "topic")
        .sortWithinPartitions("offset", "partition", "topic")
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()),
        "rate-limited-slices",
    )
    counts = ordered.groupBy("_slice").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_slice", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    local = F.col("_mono") - F.shiftleft(F.col("_slice").cast("long"), 33)
    position = F.col("_before") + local
    return ordered.join(F.broadcast(starts), "_slice").select(
        "topic", "partition", "offset", F.floor(position / F.lit(cap)).cast("long").alias("batch_seq")
    )
