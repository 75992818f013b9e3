"""Option builders for Kafka and catalog tables, publishing retries and compaction layout."""

from __future__ import annotations

import json
import pathlib

import pytest

from ordertide.schema import ORDER_SCHEMA
from ordertide.sources.order_table import OrderTable, create_table_sql, merge_into_sql
from ordertide.sources.publish import order_messages, publish_to_folder
from ordertide.sources.topic import kafka_options, kafka_publish_options, starting_offsets_json


def test_kafka_source_options():
    opts = kafka_options("b1:9092", ["shop.order-updates", "shop.audit-trail"], group_id="ingest")
    assert opts["subscribe"] == "shop.order-updates,shop.audit-trail"
    assert opts["startingOffsets"] == "latest"
    assert opts["maxOffsetsPerTrigger"] == "3000"
    assert opts["failOnDataLoss"] == "false"
    assert opts["kafka.group.id"] == "ingest"


def test_starting_offsets_json():
    spec = json.loads(starting_offsets_json([("shop.order-updates", 0, 42), ("shop.order-updates", 3, 7)]))
    assert spec == {"shop.order-updates": {"0": 42, "3": 7}}


def test_publish_options_require_all_replicas_and_idempotence():
    opts = kafka_publish_options("b1:9092")
    assert opts["kafka.acks"] == "all" and opts["kafka.enable.idempotence"] == "true"


def test_catalog_sql():
    ddl = create_table_sql("demo.orders")
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS demo.orders (order_id STRING")
    assert "PARTITIONED BY (category)" in ddl and "UPDATED_TIME TIMESTAMP" in ddl.upper()
    merge = merge_into_sql("demo.orders", "batch")
    assert "WHEN NOT MATCHED" in merge and "s.updated_time >= t.updated_time" in merge


def test_publish_retry_adds_no_copy(spark, tmp_path):
    rows = spark.createDataFrame([("A",) + (None,) * 10], ORDER_SCHEMA)
    path = publish_to_folder(order_messages(rows), str(tmp_path / "topic"), "run-1")
    with pytest.raises(Exception):
        publish_to_folder(order_messages(rows), str(tmp_path / "topic"), "run-1")
    assert spark.read.parquet(path).count() == 1


def test_compaction_leaves_few_files_per_partition(spark, tmp_path):
    import datetime as dt

    # Made-up orders spread over three categories and many small files.
    data = [
        (f"o{i}", "u", "p", "n", ["A", "B", None][i % 3], 1.0, 1, dt.date(2025, 1, 1), "Paid", None, dt.datetime(2025, 1, 1))
        for i in range(300)
    ]
    table = OrderTable(spark, str(tmp_path / "table"))
    table.ensure()
    table.overwrite_partitions(spark.createDataFrame(data, ORDER_SCHEMA).repartition(12))

    def files_per_partition():
        root = pathlib.Path(table.data_path().replace("file:", ""))
        return {d.name: len(list(d.rglob("*.parquet"))) for d in root.iterdir() if d.is_dir()}

    before = files_per_partition()
    assert max(before.values()) > 1
    table.compact()
    after = files_per_partition()
    assert set(after) == set(before) and max(after.values()) == 1
    assert table.read().count() == 300
