"""Following single messages into the order table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import MESSAGE_ID, ORDER_KEY, VERSION_COL
from ..session import materialize
from .ordered import ordered_scan


def _place(message: bool) -> Column:
    """Struct that is greater for the version that an upsert prefers."""
    place = (F.col("partition"), F.col("offset")) if message else (F.lit(-1), F.lit(-1).cast("long"))
    return F.struct(
        F.col(VERSION_COL).isNotNull().alias("timed"),
        F.col(VERSION_COL).alias("time"),
        F.lit(message).alias("message"),
        place[0].alias("partition"),
        place[1].alias("offset"),
    ).alias("place")


def trace_messages(stored: DataFrame, messages: DataFrame, last_batch: int | None) -> DataFrame:
    """What became of every message after batch ``last_batch`` (None: nothing was committed).

    ``messages`` are distinct decoded messages with ``batch_id``. ``outcome`` is ``waiting`` (not committed yet), ``keyless``,
    ``current`` (supplies its order's row), ``replaced`` (supplied it after its own batch) or ``overtaken`` (never did).
    ``winner_partition`` and ``winner_offset`` name the message that supplies the row now, if one does.

    Each batch is first reduced to its best version per order; a running maximum over the batches tells which of
    these ever made it into the table.
    """
    rows = materialize(messages.select(*MESSAGE_ID, ORDER_KEY, VERSION_COL, "batch_id"), "traced-messages")
    applied = F.coalesce(F.col("batch_id") <= F.lit(last_batch).cast("long"), F.lit(False))
    seeds = stored.select(ORDER_KEY, F.lit(None).cast("long").alias("batch_id"), _place(False))
    versions = seeds.unionByName(rows.where(applied).select(ORDER_KEY, "batch_id", _place(True)))
    best = versions.where(F.col(ORDER_KEY).isNotNull()).groupBy(ORDER_KEY, "batch_id").agg(F.max("place").alias("place"))
    best = materialize(best, "traced-versions")

    scanned = ordered_scan(best, [ORDER_KEY], [F.col("batch_id").asc_nulls_first()], running_max="place")
    entered = scanned.where(F.col("place.message") & (F.col("_run_max").isNull() | (F.col("place") > F.col("_run_max"))))
    entered = entered.select("place.partition", "place.offset", F.lit(True).alias("_entered"))
    winners = best.groupBy(ORDER_KEY).agg(F.max("place").alias("_won"))

    is_current = F.col("_won.message") & (F.col("_won.partition") == F.col("partition")) & (F.col("_won.offset") == F.col("offset"))
    outcome = (
        F.when(~applied, "waiting")
        .when(F.col(ORDER_KEY).isNull(), "keyless")
        .when(is_current, "current")
        .when(F.col("_entered"), "replaced")
        .otherwise("overtaken")
    )
    by_message = applied & F.col("_won.message")
    return (
        rows.join(entered, ["partition", "offset"], "left")
        .join(winners, ORDER_KEY, "left")
        .select(
            *MESSAGE_ID,
            ORDER_KEY,
            "batch_id",
            outcome.alias("outcome"),
            F.when(by_message, F.col("_won.partition")).alias("winner_partition"),
            F.when(by_message, F.col("_won.offset")).alias("winner_offset"),
        )
    )
