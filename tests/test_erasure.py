"""Erasure of customers from table, topic and files. All ids and orders are made up."""

from __future__ import annotations

import json

from helpers import envelope, order
from ordertide.operators.erasure import erase_users, naming
from ordertide.schema import AUDIT_TOPIC, ENVELOPE_SCHEMA, ORDER_FILES_SCHEMA, ORDER_SCHEMA
from ordertide.sources.order_table import OrderTable


def test_texts_name_whole_ids_only(spark):
    users = spark.createDataFrame([("U1",), ("a b-c",), ("--",), (r"x\E.y",)], "user_id string")
    texts = ["U1", '{"u":"U1"}', "U12 xU1 éU1", "u1", "say a b-c!", "a b c", "a b-cd", "1 -- 2", "1--2", r"x\E.y", r"x\E_y", "", None]
    pairs = naming(spark.createDataFrame([(t,) for t in texts], "text string"), users)
    digests = {r[0]: r[1] for r in spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("sha2(text, 256)", "text").collect()}
    found = {(digests[r["digest"]], r["user_id"]) for r in pairs.collect()}
    assert found == {("U1", "U1"), ('{"u":"U1"}', "U1"), ("say a b-c!", "a b-c"), ("1 -- 2", "--"), (r"x\E.y", r"x\E.y")}


def test_only_the_requested_customers_go(spark, tmp_path):
    gone, stays = order("o1", user_id="U1"), order("o2", user_id="U12")
    stored = spark.createDataFrame([("o1", "U1"), ("o1", "U1"), ("o2", "U12"), ("o3", None)], "order_id string, user_id string")
    stored = stored.selectExpr(*(f.name if f.name in stored.columns else f"CAST(NULL AS {f.dataType.simpleString()}) {f.name}" for f in ORDER_SCHEMA))
    rows = envelope([gone, stays, None, "broken U1"]) + envelope([gone], topic=AUDIT_TOPIC)
    messages = spark.createDataFrame(rows + rows[:1], ENVELOPE_SCHEMA)
    contents = {
        "both": json.dumps([gone, stays], indent=1), "other": json.dumps([stays], indent=1), "single": json.dumps(gone),
        "broken": "[{U1", "broken-other": "[{U12", "empty": None,
    }
    files = spark.createDataFrame([(path, None, text) for path, text in contents.items()], ORDER_FILES_SCHEMA)
    users = spark.createDataFrame([("U1",), ("nobody",)], "user_id string")

    receipts = sorted(tuple(r) for r in erase_users(stored, messages, files, users, str(tmp_path / "a")).collect())
    assert receipts == [("U1", 2, 2, 3, 0), ("nobody", 0, 0, 0, 0)]
    table, topic = OrderTable(spark, str(tmp_path / "a/orders")).read(), spark.read.parquet(str(tmp_path / "a/topic"))
    landing = spark.read.parquet(str(tmp_path / "a/files"))
    assert sorted(r["order_id"] for r in table.collect()) == ["o2", "o3"]
    assert sorted((r["topic"], r["offset"]) for r in topic.collect()) == [(AUDIT_TOPIC, 0), (rows[0][2], 1), (rows[0][2], 2)]
    left = {r["file_path"]: r["content"] for r in landing.collect()}
    assert json.loads(left.pop("both")) == [stays] and json.loads(left.pop("single")) == []
    assert left == {k: contents[k] for k in ("other", "broken-other", "empty")}

    again = erase_users(table, topic, landing, users, str(tmp_path / "b"))
    assert sorted(tuple(r) for r in again.collect()) == [("U1", 0, 0, 0, 0), ("nobody", 0, 0, 0, 0)]
    for name, old in (("topic", topic), ("files", landing)):
        assert sorted(map(str, spark.read.parquet(str(tmp_path / "b" / name)).collect())) == sorted(map(str, old.collect()))


def test_texts_stay_in_place_where_each_id_is_one_run(spark, capsys):
    users, texts = (spark.createDataFrame([("U1",), ("U2",)], f"{column} string") for column in ("user_id", "text"))
    naming(texts, users).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
