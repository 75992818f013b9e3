"""Builders of small made-up order messages for tests."""

from __future__ import annotations

import datetime as dt
import json

from ordertide.schema import ENVELOPE_SCHEMA, ORDER_TOPIC

BROKER_T0 = dt.datetime(2023, 3, 2, 6, 0, 0)


def order(order_id, category="X", time=None, **fields) -> dict:
    """A made-up order object in the wire format; ``time`` is an hour number or None."""
    d = {
        "order_id": order_id,
        "user_id": "buyer-1",
        "product_id": "lamp-7",
        "product_name": "Desk lamp",
        "category": category,
        "price": 18.5,
        "quantity": 3,
        "order_date": "2023-03-01",
        "order_status": "Paid",
        "delivery_date": "2023-03-09",
        "updated_time": None if time is None else f"2023-03-02 {int(time):02d}:00:00",
    }
    d.update(fields)
    return d


def envelope(payloads, start_offset=0, partition=0, topic=ORDER_TOPIC, keys=None):
    """Envelope rows for payloads (dicts are JSON-encoded, str/None kept as is)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            p = json.dumps(p)
        value = None if p is None else p.encode("utf-8")
        key = None if keys is None else (None if keys[i] is None else keys[i].encode("utf-8"))
        off = start_offset + i
        rows.append((key, value, topic, partition, off, BROKER_T0 + dt.timedelta(seconds=off), 0))
    return rows


def messages_df(spark, payloads, **kw):
    return spark.createDataFrame(envelope(payloads, **kw), ENVELOPE_SCHEMA)


def triples(rows) -> list[tuple]:
    """(order_id, category, hour) of order rows, sorted for comparison."""
    out = []
    for r in rows:
        t = r["updated_time"]
        out.append((r["order_id"], r["category"], None if t is None else t.hour))
    return sorted(out, key=lambda x: tuple((v is None, v) for v in x))
