"""Approximate statistics with bounded error, computed with mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
quantile summary) both aggregate partially on every task and merge small
sketches in the shuffle, so their cost grows with the data but their state
does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codec import seconds_between, utc_date
from ..schema import ORDER_KEY, PARTITION_COL, VERSION_COL

# Relative standard deviation of the distinct-count sketch; errors beyond
# 5% are then more than four standard deviations out.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def distinct_orders_daily(decoded: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct orders updated per UTC day of update time."""
    rows = decoded.where(F.col(ORDER_KEY).isNotNull() & F.col(VERSION_COL).isNotNull())
    return rows.groupBy(utc_date(VERSION_COL).alias("day")).agg(
        F.approx_count_distinct(ORDER_KEY, rsd).cast("double").alias("approx_orders")
    )


def publish_delay_quantiles(decoded: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of broker time minus update time, in seconds."""
    rows = decoded.where(F.col(VERSION_COL).isNotNull())
    delay = seconds_between("timestamp", VERSION_COL)
    qs = list(quantiles)
    est = rows.agg(F.percentile_approx(delay, qs, QUANTILE_ACCURACY).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("_v").alias("delay_seconds"))
    return est.select(F.inline(pairs))


def heavy_products(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of the messages that name a product.

    Counts are exact: a hash aggregate with map-side combine ships one partial
    count per product and task, which is as small as a frequency sketch would
    be and has no error.
    """
    rows = decoded.where(F.col("product_id").isNotNull())
    n = rows.agg(F.count("*")).first()[0] or 0
    counts = rows.groupBy("product_id").agg(F.count("*").cast("double").alias("approx_messages"))
    return counts.where(F.col("approx_messages") >= F.lit(share * n))


def order_value_quantiles(table: DataFrame) -> DataFrame:
    """Median and 95th percentile of price * quantity per category."""
    value = F.col("price") * F.col("quantity")
    rows = table.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    est = rows.groupBy(PARTITION_COL).agg(F.percentile_approx(value, [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"))
    return est.select(PARTITION_COL, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def fulfilment_times(decoded: DataFrame) -> DataFrame:
    """Hours from an order's first Pending version to its first Completed one, per category.

    Per order, the earliest update time with status pending and the earliest
    with status completed (trimmed, any case) are found with one aggregate;
    orders completed no earlier than they were pending count, under the
    category of their newest version. Per category: orders, average hours and
    the approximate median and 95th percentile.
    """
    from .versions import latest_per_key

    rows = decoded.where(F.col(ORDER_KEY).isNotNull() & F.col(VERSION_COL).isNotNull())
    status = F.lower(F.trim(F.col("order_status")))
    per_order = rows.groupBy(ORDER_KEY).agg(
        F.min(F.when(status == "pending", F.col(VERSION_COL))).alias("_pending"),
        F.min(F.when(status == "completed", F.col(VERSION_COL))).alias("_completed"),
    )
    done = per_order.where(F.col("_completed") >= F.col("_pending")).select(
        ORDER_KEY, (seconds_between("_completed", "_pending") / F.lit(3600.0)).alias("_hours")
    )
    latest = latest_per_key(decoded.where(F.col(ORDER_KEY).isNotNull())).select(ORDER_KEY, PARTITION_COL)
    joined = done.join(latest, ORDER_KEY)
    est = joined.groupBy(PARTITION_COL).agg(
        F.count("*").alias("orders"),
        F.avg("_hours").alias("avg_hours"),
        F.percentile_approx("_hours", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return est.select(
        PARTITION_COL, "orders", "avg_hours", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours")
    )
