"""Event-time windows over the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ordered import ordered_scan
from ..schema import VERSION_COL
from ..session import materialize
from ..sources import fs

WINDOW = "1 hour"
WATERMARK_DELAY = "2 hours"
WATERMARK_DELAY_SECONDS = 2 * 3600


def hourly_update_counts(decoded: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming count of updates per tumbling hour of update time, with a watermark.

    Versions older than the watermark (the greatest update time seen in earlier
    batches minus ``delay``) are dropped; window state is bounded by it.
    """
    rows = decoded.where(F.col(VERSION_COL).isNotNull()).withWatermark(VERSION_COL, delay)
    return rows.groupBy(F.window(VERSION_COL, WINDOW).alias("_w")).agg(F.count("*").alias("updates")).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "updates"
    )


def write_window_counts(counts: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of window counts, merging the windows each batch updated."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch
        if fs.exists(spark, table_path):
            old = spark.read.parquet(table_path)
            keep = old.join(batch.select("window_start"), "window_start", "left_anti")
            new = materialize(keep.unionByName(batch), "window-counts")
        new.write.mode("overwrite").parquet(table_path)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def hourly_updates_in_batches(decoded_in_batches: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Window counts exactly as the watermarked stream keeps them for recorded batches.

    ``batch_id`` says in which micro-batch each message arrived. The watermark
    of a batch is the greatest update time of all earlier batches minus the
    delay; older versions are dropped. Only one row per batch is ordered.
    """
    timed = decoded_in_batches.where(F.col("batch_id").isNotNull() & F.col(VERSION_COL).isNotNull())
    # Read twice, but decoded once.
    rows = materialize(timed.select("batch_id", VERSION_COL), "timed-updates")
    per_batch = rows.groupBy("batch_id").agg(F.max(VERSION_COL).alias("_max"))
    scanned = ordered_scan(per_batch.withColumn("_all", F.lit(0)), ["_all"], [F.col("batch_id").asc()], running_max="_max")
    marks = scanned.select("batch_id", (F.col("_run_max") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("_wm"))
    kept = rows.join(marks, "batch_id").where(F.col("_wm").isNull() | (F.col(VERSION_COL) >= F.col("_wm")))
    return kept.groupBy(F.window(VERSION_COL, WINDOW).alias("_w")).agg(F.count("*").alias("updates")).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "updates"
    )
