"""Replaying a quarantine of rejected messages into the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.merge import MESSAGE_TIES
from ..operators.repair import repair_orders
from ..schema import MESSAGE_ID
from ..session import materialize
from ..sources import versioned
from ..sources.order_table import OrderTable


def repair_quarantine(table: OrderTable, quarantine: str) -> DataFrame:
    """Upsert the messages that can be repaired and leave the others in the quarantine; returns the repaired ones.

    The quarantine is a versioned table. It shrinks only after the upsert is committed, and an upsert that is repeated
    changes nothing, so a run may be interrupted anywhere and started again.
    """
    rejects = versioned.read_latest(table.spark, quarantine)
    repaired = materialize(repair_orders(rejects), "repaired-orders")
    table.upsert(repaired, MESSAGE_TIES)
    versioned.publish(rejects.join(repaired.select(*MESSAGE_ID), MESSAGE_ID, "left_anti"), quarantine)
    return repaired
