"""The order table's commits: ties, whole reads while a stream writes, restarts and repairs."""

from __future__ import annotations

import random
import threading

import pytest
from pyspark.sql import functions as F

from helpers import envelope, messages_df, order, triples
from ordertide.functions.codec import decode_messages
from ordertide.operators.merge import MESSAGE_TIES, merge_upsert
from ordertide.schema import ENVELOPE_SCHEMA, ORDER_SCHEMA
from ordertide.sources.order_table import OrderTable
from ordertide.streaming.repair import repair_quarantine


@pytest.mark.parametrize("seed", [1, 2])
def test_ties_do_not_depend_on_batch_cuts(spark, tmp_path, seed):
    rng = random.Random(seed)
    # Made-up feed over three partitions in which most versions tie.
    rows = []
    for partition in range(3):
        payloads = [order(rng.choice("abcd"), rng.choice("XYZ"), rng.choice([None, 1, 1, 2]), price=float(i)) for i in range(6)]
        rows += envelope(payloads, partition=partition)
    rng.shuffle(rows)
    stored = spark.createDataFrame([("a", *[None] * 3, "X", *[None] * 6), ("z", *[None] * 10)], ORDER_SCHEMA)

    def decoded(part):
        return decode_messages(spark.createDataFrame(part, ENVELOPE_SCHEMA))

    want = sorted(map(str, merge_upsert(stored, decoded(rows)).collect()))
    for name, cuts in (("whole", [18]), ("cut", [5, 11, 18]), ("other", [1, 9, 18])):
        table = OrderTable(spark, str(tmp_path / name))
        table.replace_all(stored)
        for start, end in zip([0, *cuts], cuts):
            table.upsert(decoded(rows[start:end]), MESSAGE_TIES)
            if name == "cut":
                table.compact()
        table.upsert(decoded(rows[:7]), MESSAGE_TIES)  # a replay
        assert sorted(map(str, table.read().collect())) == want


def test_an_unfinished_write_is_never_seen(spark, tmp_path):
    table = OrderTable(spark, str(tmp_path / "table"))
    table.replace_all(decode_messages(messages_df(spark, [order("a", "X", 1)])))
    # Rows without a commit marker, as a writer leaves them that dies half-way.
    table.read(hidden=True).write.parquet(f"{table.root}/data/commit=000000000002-deadbeef/category_key=v_X")
    assert triples(table.read().collect()) == [("a", "X", 1)]
    assert triples(table.read(keys=spark.createDataFrame([("b",)], "order_id string")).collect()) == []
    assert table.upsert(decode_messages(messages_df(spark, [])), MESSAGE_TIES) is None
    assert table.current_version() == 1


# Made-up payloads with their repair: the cleaned (order_id, price, quantity), or None for one that stays rejected.
REPAIRS = [
    ('[{"order_id": " a ", "price": 1.50}]', ("a", 1.5, None)),
    ('{"Order_ID": "b", "QUANTITY": 3}', ("b", None, 3)),
    ('{"order_id": "c", "price": " 2.5e1 ", "quantity": "4"}', ("c", 25.0, 4)),
    (' [ {"ORDER_ID": "d\\"\\u00e9", "Price": "7", "note": {"price": "x"}} ] ', ('d"é', 7.0, None)),
    ('{"order_id": "e", "Order_Id": "f", "price": "1"}', ("e", 1.0, None)),
    ('{"Order_Id": "e", "ORDER_ID": "f"}', None),
    ('[{"order_id": "g"}, {"order_id": "h"}]', None),
    ('[]', None),
    ('{"order_id": "i", "quantity": "2.5"}', None),
    ('{"order_id": "i", "quantity": 3.0}', None),
    ('{"order_id": "j", "price": "0x10"}', None),
    ('{"order_id": "k", "price": "1", "order_date": "2025-02-30"}', None),
    ('{"price": "1"}', None),
    ('{"order_id": "l", "price": "1"', None),
    ('[{"order_id": "m"}]]', None),
    ("plain text", None),
    ("", None),
    (None, None),
]


def test_text_after_the_object_is_rejected(spark):
    from ordertide.operators.reports import unknown_fields

    texts = ['{"order_id":"A","x":1}', '{"order_id":"A"}]', '{"order_id":"A","y":1}] junk', '{"order_id":"A"},{"order_id":"B"}]', '{"order_id":"A"} {}', "{'z':1}", '{"x":2} junk']
    messages = messages_df(spark, texts)
    rows = decode_messages(messages, with_status=True).orderBy("offset").collect()
    assert [(r["order_id"], r["is_corrupt"]) for r in rows] == [("A", False)] + [(None, True)] * 6
    assert [(r["field_name"], r["messages"]) for r in unknown_fields(messages).collect()] == [("x", 1)]


def test_a_large_category_is_replaced_by_several_tasks(spark, tmp_path):
    orders = OrderTable(spark, str(tmp_path / "table"))
    rows = spark.range(0, 40_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("order_id"), F.lit("X").alias("category"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        orders.replace_categories(rows)
    finally:
        spark.conf.unset(size)
    assert orders.read().count() == 40_000
    assert len(orders.read().inputFiles()) > 1


def test_a_small_upsert_writes_one_file_for_all_categories(spark, tmp_path):
    table, reader = (OrderTable(spark, str(tmp_path / "table")) for _ in range(2))
    table.ensure()
    assert len(reader.commits()) == 1
    assert table.upsert(decode_messages(messages_df(spark, [order(None)])), MESSAGE_TIES) is None
    payloads = [order(f"o{i}", f"C{i % 6}", 1) for i in range(12)]
    table.upsert(decode_messages(messages_df(spark, payloads).coalesce(1)), MESSAGE_TIES)
    table.replace_categories(decode_messages(messages_df(spark, [order("p", "C0", 2)])))
    assert [c.kind for c in reader.commits()] == ["all", "upsert", "replace"]
    written = list((tmp_path / "table/data").glob("commit=000000000002-*/**/*.parquet"))
    assert len(written) == 1
    want = [(f"o{i}", f"C{i % 6}", 1) for i in range(12) if i % 6] + [("p", "C0", 2)]
    assert triples(reader.read().collect()) == sorted(want)
