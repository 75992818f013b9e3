"""Landing the raw topic and running counts over it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.codec import decode_messages
from ..operators.versions import normalized_status
from ..schema import ENVELOPE_FIELDS, ENVELOPE_SCHEMA, MESSAGE_ID
from ..session import materialize
from ..sources import fs, versioned

#: Offsets of a topic partition whose messages are counted together.
OFFSET_RANGE = 1_000_000


def land_raw(source: DataFrame, landing_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every message once to a raw landing table, envelope untouched.

    Each micro-batch drops its own copies, then drops messages the landing
    table already holds. The ids of all landed rows are read for that and cut
    down to the batch's offset range of each partition before the join.
    There is no watermark, so late messages are never dropped, and a replayed
    batch appends nothing. Appends become visible when their job commits.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(MESSAGE_ID).select(*ENVELOPE_FIELDS).persist()
        try:
            if rows.isEmpty():
                return
            if fs.exists(spark, landing_path):
                ranges = F.broadcast(
                    rows.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
                )
                landed = spark.read.schema(ENVELOPE_SCHEMA).parquet(landing_path).select(*MESSAGE_ID)
                seen = landed.join(ranges, ["topic", "partition"]).where(
                    F.col("offset").between(F.col("_lo"), F.col("_hi"))
                ).select(*MESSAGE_ID)
                rows_new = rows.join(seen, MESSAGE_ID, "left_anti")
            else:
                rows_new = rows
            rows_new.write.mode("append").parquet(landing_path)
        finally:
            rows.unpersist()

    return (
        source.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def new_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which offsets lie outside the intervals [start, end), and the intervals with them."""
    before = np.searchsorted(starts, offsets, side="right") - 1
    new = np.ones(len(offsets), dtype=bool)
    new[before >= 0] = offsets[before >= 0] >= ends[before[before >= 0]]
    starts, ends = np.concatenate([starts, offsets[new]]), np.concatenate([ends, offsets[new] + 1])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    apart = starts[1:] != ends[:-1]
    return new, starts[np.append(True, apart)[: len(starts)]], ends[np.append(apart, True)[: len(ends)]]


def count_statuses(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count the messages of one range of offsets by status, each offset once."""
    starts, ends, statuses, counts = state.get if state.exists else ([], [], [], [])
    held = dict(zip(statuses, counts))
    starts, ends = np.array(starts, dtype=np.int64), np.array(ends, dtype=np.int64)
    for part in parts:
        part = part.drop_duplicates("offset")
        new, starts, ends = new_offsets(starts, ends, part["offset"].to_numpy())
        for status, n in part["order_status"][new].value_counts(dropna=False).items():
            status = None if pd.isna(status) else status
            held[status] = held.get(status, 0) + int(n)
    state.update((starts.tolist(), ends.tolist(), list(held), list(held.values())))
    names = ("topic", "partition", "range")
    yield pd.DataFrame([{**dict(zip(names, key)), "order_status": s, "messages": n} for s, n in held.items()])


def status_counts(source: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running message counts per normalized order status, published anew after each batch.

    A message counts once, however late it arrives or often it is landed. For that the state holds the offsets seen
    as intervals, so it grows with the gaps of the topic, not with its messages. Each range of offsets passes on its whole
    counts, so a replayed batch changes nothing.
    """
    rows = decode_messages(source).select(
        "topic", "partition", "offset", F.floor(F.col("offset") / OFFSET_RANGE).alias("range"), normalized_status().alias("order_status")
    )
    counts = rows.groupBy("topic", "partition", "range").applyInPandasWithState(
        count_statuses,
        "topic string, partition int, range long, order_status string, messages long",
        "starts array<long>, ends array<long>, statuses array<string>, counts array<long>",
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The state moves on once the batch is computed, so it is written a single time.
        fresh = materialize(batch, "status-counts")
        if versioned.latest(batch.sparkSession, root):
            held = versioned.read_latest(batch.sparkSession, root)
            fresh = fresh.unionByName(held.join(fresh.select("topic", "partition", "range").distinct(), ["topic", "partition", "range"], "left_anti"))
        versioned.publish(fresh, root)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts of all messages so far: order_status, messages."""
    return versioned.read_latest(spark, root).groupBy("order_status").agg(F.sum("messages").alias("messages"))
