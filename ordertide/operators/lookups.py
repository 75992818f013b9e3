"""Reads users ask of the current order table (one row per order_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import ORDER_FIELDS, ORDER_KEY, PARTITION_COL, VERSION_COL
from .versions import newest_per_key


def lookup_status(table: DataFrame, probes: DataFrame) -> DataFrame:
    """Status of each probe's order (exact id match), NULL when there is none."""
    t = table.select(F.col(ORDER_KEY).alias("_id"), "order_status")
    j = probes.join(t, probes[ORDER_KEY] == t["_id"], "left")
    return j.select("probe_id", probes[ORDER_KEY], "order_status")


def filter_in_list(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Table rows whose order_id is among ``ids[order_id]`` (each row once)."""
    wanted = ids.where(F.col(ORDER_KEY).isNotNull()).select(ORDER_KEY).distinct()
    return table.join(wanted, ORDER_KEY, "left_semi").select(*ORDER_FIELDS)


def count_orders(table: DataFrame, ids: DataFrame) -> DataFrame:
    """One row: how many table rows have an order_id in the list (0 when none)."""
    return filter_in_list(table, ids).agg(F.count("*").alias("order_count"))


def integrity_match(table: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe, the number of rows carrying its order_id and exactly its product name."""
    t = table.select(F.col(ORDER_KEY).alias("_id"), F.col("product_name").alias("_name"))
    cond = (probes[ORDER_KEY] == t["_id"]) & (probes["product_name"] == t["_name"])
    j = probes.join(t, cond, "left")
    return j.groupBy("probe_id").agg(F.count("_id").alias("match_count"))


def _recency():
    return [F.col(VERSION_COL).desc_nulls_last(), F.col(ORDER_KEY).desc()]


def most_recent_orders(table: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` most recently updated orders, newest first (a top-k, no full sort)."""
    top = table.select(ORDER_KEY, VERSION_COL).orderBy(*_recency()).limit(k)
    w = Window.orderBy(*_recency())
    return top.select(F.row_number().over(w).alias("rank"), ORDER_KEY, VERSION_COL)


def recent_orders_per_category(table: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` most recently updated orders of every category."""
    w = Window.partitionBy(PARTITION_COL).orderBy(*_recency())
    ranked = table.select(PARTITION_COL, ORDER_KEY, VERSION_COL, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(PARTITION_COL, "rank", ORDER_KEY, VERSION_COL)


def category_summary(table: DataFrame) -> DataFrame:
    """Per category: orders, units, revenue, completed, pending and last update."""
    status = F.lower(F.trim(F.col("order_status")))
    value = F.col("price") * F.col("quantity")
    return table.groupBy(PARTITION_COL).agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("revenue"),
        F.count(F.when(status == "completed", 1)).alias("completed"),
        F.count(F.when(status == "pending", 1)).alias("pending"),
        F.max(VERSION_COL).alias("last_update"),
    )


def latest_rows(table: DataFrame) -> DataFrame:
    """One newest row per order_id from a table that may hold several."""
    return newest_per_key(table, [ORDER_KEY], [F.col(VERSION_COL).desc_nulls_last()])
