"""Jobs without an exact SQL answer, checked against their laws or a brute-force version."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.functions.codec import parse_order
from ordertide.operators import batches, sessions
from ordertide.plans import feed, table
from ordertide.plans.inputs import Inputs
from ordertide.schema import ENVELOPE_SCHEMA, ORDER_FIELDS


def _rows(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _decoded_back(df, col):
    return df.select(parse_order(F.col(col)).alias("o")).select(*[f"o.{f}" for f in ORDER_FIELDS])


def test_encode_orders_json_round_trips(spark, sf001):
    enc = table.encode_orders_json(spark, sf001)
    stored = Inputs(spark, sf001).stored()
    assert _rows(_decoded_back(enc, "json"), ORDER_FIELDS) == _rows(stored, ORDER_FIELDS)
    assert enc.where("order_id IS NULL").count() == stored.where("order_id IS NULL").count()


def test_order_publish_round_trips(spark, sf001):
    msgs = table.order_publish(spark, sf001)
    assert msgs.where("key IS NOT NULL OR topic <> 'shop.order-updates'").count() == 0
    back = _decoded_back(msgs.select(F.col("value").cast("string").alias("v")), "v")
    assert _rows(back, ORDER_FIELDS) == _rows(Inputs(spark, sf001).stored(), ORDER_FIELDS)


def test_order_publish_keyed_keeps_key_in_one_partition(spark, sf001):
    msgs = table.order_publish_keyed(spark, sf001)
    assert msgs.where("partition < 0 OR partition > 7").count() == 0
    per_key = msgs.where("key IS NOT NULL").groupBy("key").agg(F.count_distinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    keyed = msgs.where("key IS NOT NULL").select(F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v"))
    assert keyed.where(F.get_json_object("v", "$.order_id") != F.col("k")).count() == 0
    back = _decoded_back(msgs.select(F.col("value").cast("string").alias("v")), "v")
    assert _rows(back, ORDER_FIELDS) == _rows(Inputs(spark, sf001).stored(), ORDER_FIELDS)


def test_rate_limited_batches_laws(spark, sf001):
    out = feed.rate_limited_batches(spark, sf001).collect()
    msgs = Inputs(spark, sf001).order_messages().select("topic", "partition", "offset").collect()
    assert sorted((r["topic"], r["partition"], r["offset"]) for r in out) == sorted(map(tuple, msgs))
    sizes = collections.Counter(r["batch_seq"] for r in out)
    assert max(sizes.values()) <= 3000
    assert sorted(sizes) == list(range(len(sizes)))
    by_part = collections.defaultdict(list)
    for r in out:
        by_part[(r["topic"], r["partition"])].append((r["offset"], r["batch_seq"]))
    for seq in by_part.values():
        seq.sort()
        assert all(a[1] <= b[1] for a, b in zip(seq, seq[1:]))


def _brute_force_resends(rows, window_us):
    kept, last = [], {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        k = (r["key"], r["value"])
        t = r["timestamp"]
        if k in last and (t - last[k]).total_seconds() * 1e6 <= window_us:
            continue
        last[k] = t
        kept.append((r["partition"], r["offset"]))
    return sorted(kept)


def test_drop_resends_matches_brute_force(spark):
    # Made-up resends: the same payload sent again after 1, 30, 50 and 60 hours.
    base = dt.datetime(2025, 1, 1)
    hours = [0, 1, 30, 50, 60, 0, 49]
    rows = []
    for i, h in enumerate(hours):
        payload = b"same" if i < 5 else b"other"
        key = None if i == 6 else b"k"
        rows.append((key, payload, "shop.order-updates", i % 2, i, base + dt.timedelta(hours=h), 0))
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = sorted((r["partition"], r["offset"]) for r in sessions.drop_resends(df).collect())
    assert got == _brute_force_resends(df.collect(), 48 * 3600 * 1_000_000)
    assert (1, 3) in got and (0, 4) not in got


def test_drop_resent_messages_on_tables(spark, sf001):
    msgs = Inputs(spark, sf001).order_messages()
    got = sorted((r["partition"], r["offset"]) for r in feed.drop_resent_messages(spark, sf001).collect())
    assert got == _brute_force_resends(msgs.collect(), 48 * 3600 * 1_000_000)


def test_approximations_within_bounds(spark, sf001):
    dec = Inputs(spark, sf001).decoded(keep=("topic", "partition", "offset", "timestamp"))
    rows = dec.where("order_id IS NOT NULL AND updated_time IS NOT NULL").collect()
    exact = collections.defaultdict(set)
    for r in rows:
        exact[r["updated_time"].date()].add(r["order_id"])
    for r in feed.approx_distinct_orders_daily(spark, sf001).collect():
        n = len(exact[r["day"]])
        assert abs(r["approx_orders"] - n) <= 0.05 * n
    delays = sorted(
        (r["timestamp"] - r["updated_time"]).total_seconds() for r in dec.where("updated_time IS NOT NULL").collect()
    )
    n = len(delays)
    for r in feed.approx_publish_delay_quantiles(spark, sf001).collect():
        ranks = [i for i, d in enumerate(delays) if d == r["delay_seconds"]]
        assert ranks and min(abs(i + 1 - r["quantile"] * n) for i in ranks) <= 0.01 * n + 1
    counts = collections.Counter(r["product_id"] for r in dec.where("product_id IS NOT NULL").collect())
    total = sum(counts.values())
    top = {r["product_id"]: r["approx_messages"] for r in feed.approx_top_products(spark, sf001).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(top)
    assert all(counts[p] >= 0.009 * total and abs(c - counts[p]) <= 0.001 * total for p, c in top.items())


def test_order_value_quantiles_within_bounds(spark, sf001):
    current = Inputs(spark, sf001).current_table().where("price IS NOT NULL AND quantity IS NOT NULL").collect()
    groups = collections.defaultdict(list)
    for r in current:
        groups[r["category"]].append(r["price"] * r["quantity"])
    for r in table.approx_order_value_quantiles(spark, sf001).collect():
        vals = sorted(groups[r["category"]])
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            ranks = [i for i, v in enumerate(vals) if abs(v - r[col]) < 1e-9]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= max(1.0, 0.01 * n) + 1


def test_custom_stages_passes_every_message(spark, sf001):
    out = table.custom_stages(spark, sf001)
    assert out.count() == Inputs(spark, sf001).order_messages().count()


def test_batch_assignment_matches_definition(spark):
    # Made-up offset log: batch 3 plans no new message on partition 0.
    log = spark.createDataFrame(
        [(1, "t", 0, 3), (1, "t", 1, 2), (3, "t", 0, 3), (3, "t", 1, 5), (4, "t", 0, 6), (4, "t", 1, 5)],
        "batch_id long, topic string, partition int, end_offset long",
    )
    msgs = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(8)], "topic string, partition int, offset long")
    got = {(r["partition"], r["offset"]): r["batch_id"] for r in batches.assign_batches(msgs, log).collect()}
    ends = {(r["partition"], r["batch_id"]): r["end_offset"] for r in log.collect()}
    for (p, o), b in got.items():
        cands = [bid for (pp, bid), e in ends.items() if pp == p and e > o]
        assert b == (min(cands) if cands else None)


def test_fulfilment_times_match_brute_force(spark, sf001):
    dec = Inputs(spark, sf001).decoded().collect()
    first = {}
    newest = {}
    for r in dec:
        k, t = r["order_id"], r["updated_time"]
        if k is None:
            continue
        rank = (t is not None, t or dt.datetime.min, r["partition"], r["offset"])
        if k not in newest or rank > newest[k][0]:
            newest[k] = (rank, r["category"])
        if t is None or r["order_status"] is None:
            continue
        s = r["order_status"].strip().lower()
        if s in ("pending", "completed"):
            cur = first.setdefault(k, {})
            cur[s] = min(cur.get(s, t), t)
    hours = collections.defaultdict(list)
    for k, d in first.items():
        if "pending" in d and "completed" in d and d["completed"] >= d["pending"]:
            hours[newest[k][1]].append((d["completed"] - d["pending"]).total_seconds() / 3600)
    got = {r["category"]: r for r in feed.order_fulfilment_times(spark, sf001).collect()}
    assert set(got) == set(hours)
    for cat, vals in hours.items():
        vals.sort()
        r = got[cat]
        assert r["orders"] == len(vals)
        assert abs(r["avg_hours"] - sum(vals) / len(vals)) < 1e-6
        for q, col in ((0.5, "p50_hours"), (0.95, "p95_hours")):
            ranks = [i for i, v in enumerate(vals) if abs(v - r[col]) < 1e-9]
            assert ranks and min(abs(i + 1 - q * len(vals)) for i in ranks) <= max(1.0, 0.01 * len(vals)) + 1


def test_drop_resends_random_long_groups(spark):
    import random

    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    offset = 0
    # Made-up resend bursts: a few payloads resent over days, some exactly 48 hours apart.
    for g in range(12):
        key = None if g % 5 == 0 else f"k{g % 3}".encode()
        value = f"payload-{g}".encode()
        hours = [0]
        for _ in range(rng.randint(2, 40)):
            hours.append(hours[-1] + rng.choice([0, 1, 12, 24, 47, 48, 49, 72]))
        for h in hours:
            rows.append((key, value, "shop.order-updates", rng.randint(0, 3), offset, base + dt.timedelta(hours=h), 0))
            offset += 1
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = sorted((r["partition"], r["offset"]) for r in sessions.drop_resends(df).collect())
    assert got == _brute_force_resends(df.collect(), 48 * 3600 * 1_000_000)


def test_batch_assignment_with_far_offsets(spark):
    # Made-up offset log whose last planned end lies far beyond the landed messages.
    log = spark.createDataFrame(
        [(1, "t", 0, 1_000_000_005), (2, "t", 0, 1_000_000_010), (3, "t", 0, 10**15)],
        "batch_id long, topic string, partition int, end_offset long",
    )
    offsets = [1_000_000_000 + i for i in range(0, 20, 3)]
    msgs = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    got = {r["offset"]: r["batch_id"] for r in batches.assign_batches(msgs, log).collect()}
    assert got == {o: (1 if o < 1_000_000_005 else 2 if o < 1_000_000_010 else 3) for o in offsets}


def test_batches_are_found_across_jumps_in_the_offsets(spark):
    jump = 10**13
    log = spark.createDataFrame(
        [(b, "t", 0, end) for b, end in enumerate([3, 5, 5, jump + 2, jump + 4])], "batch_id long, topic string, partition int, end_offset long"
    )
    offsets = [0, 2, 3, 4, 5, 900, jump, jump + 1, jump + 2, jump + 3, jump + 4, 2 * jump]
    msgs = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    got = {r["offset"]: r["batch_id"] for r in batches.assign_batches(msgs, log).collect()}
    assert got == dict(zip(offsets, [0, 0, 1, 1, 3, 3, 3, 3, 4, 4, None, None], strict=True))


def test_copies_of_messages_are_dropped_after_they_are_dealt_out(spark, sf001):
    plan = Inputs(spark, sf001).order_messages()._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Sort" not in plan.rsplit("Exchange", 1)[1]


def _decodes(df) -> bool:
    return "from_json" in df._jdf.queryExecution().executedPlan().toString()


def test_category_moves_decodes_messages_once(spark, sf001):
    assert not _decodes(feed.category_moves(spark, sf001))


def test_export_merges_the_table_once(spark, sf001):
    assert not _decodes(table.export_orders_json(spark, sf001))


def test_resends_are_found_with_one_pass_over_whole_messages(spark, sf001):
    plan = feed.drop_resent_messages(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<key:binary,value:binary") == 1


def test_hourly_updates_decode_messages_once(spark, sf001):
    assert not _decodes(table.hourly_updates_stream(spark, sf001))


def _across_a_jump(spark):
    """A made-up topic partition of two batches whose offsets jump far ahead between them, with log and commits."""
    jump = 10**13
    at = dt.datetime(2025, 1, 1)
    rows = [(None, b"{}", "t", 0, o, at + dt.timedelta(seconds=i), 0) for i, o in enumerate([0, 1, jump, jump + 1, jump + 2])]
    log = [(b, at + dt.timedelta(minutes=b + 1), "t", 0, end) for b, end in enumerate([2, jump + 2])]
    commits = [(b, at + dt.timedelta(minutes=b + 2)) for b in (0, 1)]
    return (
        spark.createDataFrame(rows, ENVELOPE_SCHEMA),
        spark.createDataFrame(log, "batch_id long, batch_time timestamp, topic string, partition int, end_offset long"),
        spark.createDataFrame(commits, "batch_id long, committed_at timestamp"),
    )


def test_batch_latency_across_a_jump_in_the_offsets(spark):
    got = {r["batch_id"]: (r["messages"], r["end_to_end_seconds"]) for r in batches.batch_latency(*_across_a_jump(spark)).collect()}
    assert got == {0: (2, 119.0), 1: (2, 177.0)}


def test_batch_sizes_across_a_jump_in_the_offsets(spark):
    got = {r["batch_id"]: (r["messages"], r["partitions"], r["committed"]) for r in batches.batch_sizes(*_across_a_jump(spark)).collect()}
    assert got == {0: (2, 1, True), 1: (2, 1, True)}
