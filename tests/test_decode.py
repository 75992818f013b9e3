"""Decoding of order payloads against the declared schema."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import messages_df
from ordertide.functions.codec import clean_fields, decode_messages, encode_order, parse_order, reject_reason
from ordertide.schema import ORDER_FIELDS

# Made-up payloads covering malformed and borderline messages.
CASES = [
    ("not json", {}, True),
    ('{"order_id":"A"', {}, True),
    ('[{"order_id":"A"}]', {}, True),
    ('{"order_id":"A"} trailing', {}, True),
    ('{"order_id":"A"} {"order_id":"B"}', {}, True),
    ('{"order_id":"A"},{"order_id":"B"}', {}, True),
    ("{'order_id':'A'}", {}, True),
    ('\n {"order_id":"A"} ', {"order_id": "A"}, False),
    (None, {}, False),
    ("", {}, False),
    ("{}", {}, False),
    ('{"ORDER_ID":"A"}', {}, False),
    ('{"order_id":7,"extra":1}', {"order_id": "7"}, False),
    ('{"order_id":"A","quantity":"x","price":2.0}', {"order_id": "A", "price": 2.0}, True),
    ('{"order_id":"A","quantity":"2","price":"2.5"}', {"order_id": "A"}, True),
    ('{"order_id":"A","quantity":2.5}', {"order_id": "A"}, True),
    ('{"order_id":"A","updated_time":"bad","price":1}', {"order_id": "A", "price": 1.0}, True),
    ('{"order_id":"A","updated_time":1731846000}', {"order_id": "A", "updated_time": dt.datetime(2024, 11, 17, 12, 20)}, False),
    ('{"order_id":"A","order_date":"2024-02-30"}', {"order_id": "A"}, True),
    ('{"order_id":"A","price":"NaN"}', {"order_id": "A"}, True),
    ('{"order_id":"A","quantity":99999999999}', {"order_id": "A"}, True),
    ('{"order_id":" A ","category":"  ","order_status":"\\tDone\\n"}', {"order_id": " A ", "category": "  ", "order_status": "\tDone\n"}, False),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = messages_df(spark, [c[0] for c in CASES])
    return {r["offset"]: r for r in decode_messages(df, with_status=True).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decode_case(decoded, i):
    payload, expected, corrupt = CASES[i]
    row = decoded[i]
    got = {f: row[f] for f in ORDER_FIELDS if row[f] is not None}
    assert got == expected, payload
    assert row["is_corrupt"] is corrupt, payload


def test_clean_and_reject_partition_the_messages(spark, decoded):
    df = decode_messages(messages_df(spark, [c[0] for c in CASES]), with_status=True)
    tagged = df.withColumn("reason", reject_reason("is_corrupt", "order_id"))
    rejected = {r["offset"]: r["reason"] for r in tagged.where("reason IS NOT NULL").collect()}
    kept = clean_fields(tagged.where("reason IS NULL").select("offset", *ORDER_FIELDS)).collect()
    assert set(rejected) | {r["offset"] for r in kept} == set(range(len(CASES)))
    assert not set(rejected) & {r["offset"] for r in kept}
    assert rejected[8] == rejected[9] == rejected[10] == "missing_key"
    assert rejected[0] == "corrupt"
    padded = [r for r in kept if r["offset"] == len(CASES) - 1][0]
    assert padded["order_id"] == "A" and padded["category"] is None and padded["order_status"] == "Done"


def test_encode_round_trip(spark):
    # Made-up orders, one with non-ASCII text and quotes, one all NULL.
    rows = [
        ("ORD1", "U", "P", 'Café "quoted"', "Books", 1.1, 3, dt.date(2024, 1, 2), "Paid", None, dt.datetime(2024, 1, 2, 3, 4, 5)),
        (None, None, None, None, None, None, None, None, None, None, None),
    ]
    from ordertide.schema import ORDER_SCHEMA

    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    enc = df.select(encode_order().alias("json"))
    back = enc.select(parse_order(F.col("json")).alias("o")).select(*[f"o.{f}" for f in ORDER_FIELDS]).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_filter_on_a_decoded_field_does_not_decode_again(spark):
    usable = decode_messages(messages_df(spark, ['{"order_id":"A"}', "{}"])).where("order_id is not null")
    assert [r["order_id"] for r in usable.collect()] == ["A"]
    assert usable._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
