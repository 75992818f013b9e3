"""Ordering the versions of an order.

The newest version of an order has the greatest ``updated_time`` (NULL is
older than any time); equal times go to the later message, i.e. the higher
partition and then the higher offset.

Top-1-per-key uses ``row_number() == 1``: Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so a hot order is cut down to one
row per map task before anything moves, the same effect as a map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import ORDER_FIELDS, ORDER_KEY, VERSION_COL
from ..session import materialize
from .ordered import ordered_scan


def newest_first(time: str = VERSION_COL) -> list[Column]:
    """Sort order from newest to oldest message version."""
    return [F.col(time).desc_nulls_last(), F.col("partition").desc_nulls_last(), F.col("offset").desc_nulls_last()]


def oldest_first(time: str = VERSION_COL) -> list[Column]:
    """Sort order from oldest to newest version (non-NULL times)."""
    return [F.col(time).asc(), F.col("partition").asc(), F.col("offset").asc()]


def arrival_order() -> list[Column]:
    """Order in which messages reached the broker."""
    return [F.col("timestamp").asc(), F.col("partition").asc(), F.col("offset").asc()]


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order`` (NULL keys form one group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rank_versions(decoded: DataFrame) -> DataFrame:
    """Number each order's versions 1, 2, ... from newest to oldest."""
    rows = decoded.select("topic", "partition", "offset", ORDER_KEY, VERSION_COL)
    scanned = ordered_scan(rows, [ORDER_KEY], newest_first())
    return scanned.select(
        "topic", "partition", "offset", ORDER_KEY, VERSION_COL, F.col("_pos").cast("int").alias("version_rank")
    )


def latest_per_key(decoded: DataFrame) -> DataFrame:
    """The whole newest row of every order (NULL order_ids form one group)."""
    return newest_per_key(decoded, [ORDER_KEY], newest_first()).select(*ORDER_FIELDS)


def latest_per_key_per_batch(decoded_in_batches: DataFrame) -> DataFrame:
    """The newest row of every order within each micro-batch (``batch_id`` column)."""
    rows = decoded_in_batches.where(F.col("batch_id").isNotNull())
    return newest_per_key(rows, ["batch_id", ORDER_KEY], newest_first()).select("batch_id", *ORDER_FIELDS)


def version_history(decoded: DataFrame) -> DataFrame:
    """Validity intervals of every order's versions (non-NULL id and time)."""
    rows = decoded.where(F.col(ORDER_KEY).isNotNull() & F.col(VERSION_COL).isNotNull()).select(
        ORDER_KEY, "topic", "partition", "offset", "order_status", "category", VERSION_COL
    )
    scanned = ordered_scan(rows, [ORDER_KEY], oldest_first(), carry=[VERSION_COL])
    return scanned.select(
        ORDER_KEY,
        "topic",
        "partition",
        "offset",
        "order_status",
        "category",
        F.col(VERSION_COL).alias("valid_from"),
        F.col(f"_next_{VERSION_COL}").alias("valid_to"),
        (~F.col("_has_next")).alias("is_current"),
    )


def normalized_status(col: str = "order_status") -> Column:
    """Status trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(F.col(col)))


def status_transitions(decoded: DataFrame) -> DataFrame:
    """Count status changes between consecutive versions of each order."""
    rows = decoded.where(F.col(ORDER_KEY).isNotNull() & F.col(VERSION_COL).isNotNull()).select(
        ORDER_KEY, "partition", "offset", VERSION_COL, normalized_status().alias("status")
    )
    scanned = ordered_scan(rows, [ORDER_KEY], oldest_first(), carry=["status"])
    pairs = scanned.where(F.col("_has_prev")).select(
        F.col("_prev_status").alias("from_status"), F.col("status").alias("to_status")
    )
    return pairs.groupBy("from_status", "to_status").agg(F.count("*").alias("transitions"))


def late_arrivals(decoded: DataFrame) -> DataFrame:
    """Messages that reached the broker after a newer version of their order."""
    rows = decoded.where(F.col(ORDER_KEY).isNotNull() & F.col(VERSION_COL).isNotNull()).select(
        "topic", "partition", "offset", "timestamp", ORDER_KEY, VERSION_COL
    )
    scanned = ordered_scan(rows, [ORDER_KEY], arrival_order(), running_max=VERSION_COL)
    with_prev = scanned.withColumn("newest_before", F.col("_run_max"))
    return with_prev.where(F.col("newest_before") > F.col(VERSION_COL)).select(
        "topic", "partition", "offset", ORDER_KEY, VERSION_COL, "newest_before"
    )


def tied_latest_versions(decoded: DataFrame) -> DataFrame:
    """Orders whose newest update time is shared by differing contents.

    Contents are counted per (order, time) first, with map-side combine, and
    only then the newest time per order is picked, so no order's full history
    is gathered in one place.
    """
    rows = decoded.where(F.col(ORDER_KEY).isNotNull() & F.col(VERSION_COL).isNotNull())
    per_time = rows.groupBy(ORDER_KEY, VERSION_COL).agg(
        F.count_distinct(F.struct(*[F.col(c) for c in ORDER_FIELDS])).alias("versions")
    )
    newest = newest_per_key(per_time, [ORDER_KEY], [F.col(VERSION_COL).desc()])
    return newest.where(F.col("versions") >= 2).select(ORDER_KEY, VERSION_COL, "versions")


def category_moves(decoded: DataFrame) -> DataFrame:
    """Orders whose messages name two or more categories, with the newest one."""
    # Read twice, but decoded once.
    named = decoded.where(F.col(ORDER_KEY).isNotNull()).select(ORDER_KEY, "category", VERSION_COL, "partition", "offset")
    rows = materialize(named, "named-categories")
    counts = (
        rows.groupBy(ORDER_KEY)
        .agg(F.count_distinct("category").alias("categories"))
        .where(F.col("categories") >= 2)
    )
    latest = newest_per_key(rows, [ORDER_KEY], newest_first()).select(
        ORDER_KEY, F.col("category").alias("latest_category")
    )
    return counts.join(latest, ORDER_KEY, "left").select(ORDER_KEY, "categories", "latest_category")
