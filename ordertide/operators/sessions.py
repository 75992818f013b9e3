"""Time-based grouping: user activity sessions and resend suppression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import MESSAGE_ID, ORDER_KEY, VERSION_COL
from ..session import materialize
from .ordered import ordered_scan

SESSION_GAP_SECONDS = 30 * 60
RESEND_WINDOW_SECONDS = 48 * 3600


def user_sessions(decoded: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's updates grouped into sessions separated by more than ``gap_seconds`` of silence.

    Two ordered scans per user: the first marks updates that start a session
    (no previous update, or a gap above the limit), the second carries the
    latest session start forward to every update. Both split very active users
    over many tasks; the sessions are then plain aggregates.
    """
    rows = decoded.where(F.col("user_id").isNotNull() & F.col(VERSION_COL).isNotNull()).select(
        "user_id", ORDER_KEY, "partition", "offset", VERSION_COL
    )
    order = [F.col(VERSION_COL).asc(), F.col("partition").asc(), F.col("offset").asc()]
    first = ordered_scan(rows, ["user_id"], order, carry=[VERSION_COL])
    gap = F.unix_micros(F.col(VERSION_COL)) - F.unix_micros(F.col(f"_prev_{VERSION_COL}"))
    is_start = ~F.col("_has_prev") | (gap > F.lit(gap_seconds * 1_000_000))
    starts = first.select(*rows.columns, F.when(is_start, F.col(VERSION_COL)).alias("_start"))
    # Cutting rows into ranges reads them twice.
    second = ordered_scan(materialize(starts, "session-starts"), ["user_id"], order, running_max="_start", inclusive=True)
    agg = second.groupBy("user_id", F.col("_run_max").alias("session_start")).agg(
        F.max(VERSION_COL).alias("_last"), F.count("*").alias("updates"), F.count_distinct(ORDER_KEY).alias("orders")
    )
    return agg.select(
        "user_id",
        "session_start",
        (F.col("_last") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")).alias("session_end"),
        "updates",
        "orders",
    )


def _resend_orbits(rows: DataFrame, window_us: int) -> DataFrame:
    """Kept (gid, partition, offset) of long-span groups under the sequential resend rule.

    Within a group (``_gid``) in arrival order, copy 1 is kept and after a kept
    copy the next kept one is g(i): the first copy arriving more than the window
    after copy i. The kept copies are the orbit 1, g(1), g(g(1)), ... of that
    function. g comes from one ordered scan over the copies and "probe" rows
    placed one window after each copy; the orbit is then collected by pointer
    doubling, so each round is a join and the number of rounds grows with the
    logarithm of the orbit length. Hot groups are split by the ordered scans.
    """
    order = [F.col("_t").asc(), F.col("partition").asc(), F.col("offset").asc()]
    numbered = materialize(ordered_scan(rows, ["_gid"], order).select("_gid", "_t", "partition", "offset", "_pos"), "resend-copies")
    copies = numbered.select(
        "_gid", F.col("_t").alias("_at"), F.lit(0).alias("_kind"), F.col("_pos").alias("_mpos"), F.lit(None).cast("long").alias("_src")
    )
    probes = numbered.select(
        "_gid",
        (F.col("_t") + F.lit(window_us)).alias("_at"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_mpos"),
        F.col("_pos").cast("long").alias("_src"),
    )
    both = copies.unionByName(probes)
    # Copies at exactly one window after a copy are still within it: they sort before the probe.
    scanned = ordered_scan(
        both, ["_gid"], [F.col("_at").asc(), F.col("_kind").asc(), F.col("_mpos").asc(), F.col("_src").asc()], running_max="_mpos"
    )
    sizes = numbered.groupBy("_gid").agg(F.max("_pos").alias("_size"))
    nxt = F.coalesce(F.col("_run_max"), F.lit(0)) + 1
    step = materialize(
        scanned.where(F.col("_kind") == 1)
        .join(sizes, "_gid")
        .select("_gid", F.col("_src").alias("_from"), F.when(nxt <= F.col("_size"), nxt).cast("long").alias("_to")),
        "resend-steps",
    )
    orbit = materialize(sizes.select("_gid", F.lit(1).cast("long").alias("_at_pos")), "resend-orbit-0")
    jump = step
    rounds = 0
    while True:
        rounds += 1
        reached = orbit.join(jump, (orbit["_gid"] == jump["_gid"]) & (orbit["_at_pos"] == jump["_from"])).select(
            orbit["_gid"], F.col("_to").alias("_at_pos")
        ).where(F.col("_at_pos").isNotNull())
        grown = materialize(orbit.unionByName(reached).distinct(), f"resend-orbit-{rounds}")
        if grown.count() == orbit.count():
            break
        orbit = grown
        j2 = jump.select(F.col("_gid").alias("_g2"), F.col("_from").alias("_f2"), F.col("_to").alias("_t2"))
        jump = materialize(
            jump.join(j2, (jump["_gid"] == j2["_g2"]) & (jump["_to"] == j2["_f2"]), "left").select(
                "_gid", "_from", F.col("_t2").alias("_to")
            ),
            f"resend-jump-{rounds}",
        )
    return numbered.join(
        orbit, (numbered["_gid"] == orbit["_gid"]) & (numbered["_pos"] == orbit["_at_pos"]), "left_semi"
    ).select("_gid", "partition", "offset")


def payload_digest(column: str) -> Column:
    """SHA-256 of a binary column under its own name; NULL stays NULL."""
    return F.unhex(F.sha2(column, 256)).alias(column)


def delivery_digest() -> Column:
    """SHA-256 of a message's key and payload together; NULL differs from empty."""
    key_size = F.coalesce(F.octet_length("key").cast("string"), F.lit("-"))
    has_value = F.when(F.col("value").isNull(), "-").otherwise("+")
    parts = (F.encode(F.concat(key_size, has_value), "UTF-8"), *(F.coalesce(c, F.lit(b"")) for c in ("key", "value")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def drop_resends(messages: DataFrame, window_seconds: int = RESEND_WINDOW_SECONDS) -> DataFrame:
    """Drop messages repeating the key and payload of one kept at most ``window_seconds`` earlier.

    ``messages`` are distinct messages of one topic; arrival order is broker
    time, then partition, then offset. One aggregate per (key, payload) group
    settles most cases with map-side combine: a group seen once keeps its
    message, and a group whose copies all arrive within the window of its
    first keeps just that first one. Groups spanning longer follow the
    sequential rule (keep, skip copies for the window, keep the next), which
    :func:`_resend_orbits` evaluates with joins rather than one pass per group.
    """
    window_us = int(window_seconds) * 1_000_000
    # Digests stand for keys and payloads, so that whole messages only move for the last join.
    copies = materialize(messages.select(*MESSAGE_ID, F.unix_micros("timestamp").alias("_t"), delivery_digest().alias("_gid")), "resend-digests")
    groups = copies.groupBy("_gid").agg(
        F.count("*").alias("_n"),
        F.min(F.struct("_t", "partition", "offset")).alias("_first"),
        F.max("_t").alias("_last"),
    )
    is_long = F.col("_last") - F.col("_first._t") > F.lit(window_us)
    repeated = materialize(copies.join(groups.where(F.col("_n") >= 2).select("_gid", "_first", is_long.alias("_long")), "_gid"), "resend-repeated")
    # Short groups: every copy but the first is dropped.
    is_first = (F.col("partition") == F.col("_first.partition")) & (F.col("offset") == F.col("_first.offset"))
    dropped_short = repeated.where(~F.col("_long") & ~is_first).select(*MESSAGE_ID)
    # Long groups: the sequential rule by joins.
    in_long = repeated.where("_long")
    kept_long = _resend_orbits(in_long.select("_gid", "_t", "partition", "offset"), window_us)
    dropped_long = in_long.join(kept_long, ["_gid", "partition", "offset"], "left_anti").select(*MESSAGE_ID)
    # Distinct messages are dealt out by their whole identity, so joining on all of it need not move them again.
    return messages.join(dropped_short.unionByName(dropped_long), MESSAGE_ID, "left_anti")
