"""The ingest stream end to end: file stream, foreachBatch writes, checkpoint restarts."""

from __future__ import annotations

import pytest

from helpers import order
from ordertide.sources.order_table import OrderTable

# Made-up feed in three batches: new orders in two categories, then an update together with an older
# version that arrives late, then a new order beside untouched ones.
FEED = [
    [order("lamp", "Home", 8), order("novel", "Books", 9), order("atlas", "Books", 9)],
    [order("novel", "Books", 11), order("atlas", "Books", 7)],
    [order("rug", "Home", 12)],
]
LAMP, RUG = ("lamp", "Home", 8), ("rug", "Home", 12)
EXPECTED = {
    # Every touched category holds the batch alone.
    "replace": [
        [("atlas", "Books", 9), LAMP, ("novel", "Books", 9)],
        [("atlas", "Books", 7), LAMP, ("novel", "Books", 11)],
        [("atlas", "Books", 7), ("novel", "Books", 11), RUG],
    ],
    # Every order has its newest version.
    "upsert": [
        [("atlas", "Books", 9), LAMP, ("novel", "Books", 9)],
        [("atlas", "Books", 9), LAMP, ("novel", "Books", 11)],
        [("atlas", "Books", 9), LAMP, ("novel", "Books", 11), RUG],
    ],
}


def test_topic_in_one_file_or_many(spark, tmp_path, sf001):
    from ordertide.plans import table as jobs

    messages = spark.read.parquet(f"{sf001}/order_messages.parquet")
    messages.repartition(4).write.parquet(str(tmp_path / "order_messages.parquet"))
    want = {tuple(r) for r in jobs.live_status_counts(spark, sf001).collect()}
    assert {tuple(r) for r in jobs.live_status_counts(spark, str(tmp_path)).collect()} == want


def test_table_keeps_empty_and_digit_categories(spark, tmp_path):
    from ordertide.schema import ORDER_SCHEMA

    table = OrderTable(spark, str(tmp_path / "table"))
    assert table.ensure() is True
    assert table.ensure() is False
    data = [("a", None, None, None, "", None, None, None, None, None, None),
            ("b", None, None, None, "007", None, None, None, None, None, None),
            ("c", None, None, None, None, None, None, None, None, None, None)]
    table.overwrite_partitions(spark.createDataFrame(data, ORDER_SCHEMA))
    got = sorted((r["order_id"], r["category"]) for r in table.read().collect())
    assert got == [("a", ""), ("b", "007"), ("c", None)]
    before = table.current_version()
    table.compact()
    assert table.current_version() == before + 1
    assert sorted((r["order_id"], r["category"]) for r in table.read().collect()) == got
