"""Table write semantics as DataFrame transformations.

* **upsert**: one row per order, the newest
  version wins against the stored row; equal times go to the incoming row,
  then to the later message; among stored rows alone to the greater category.
* **replace partitions**: keep each order's
  newest row within the batch, then replace every category partition the batch
  touches, without looking at what the table holds.

These functions compute the resulting rows; :mod:`ordertide.streaming.ingest`
applies them to a table micro-batch by micro-batch. Upsert results do not
depend on where batches are cut, so a backlog can also be merged in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import ORDER_FIELDS, ORDER_KEY, PARTITION_COL, VERSION_COL
from .ordered import ordered_scan, prefix_sums
from .versions import newest_first, newest_per_key, normalized_status

MESSAGE_TIES = ("partition", "offset")


def candidates(stored: DataFrame, changes: DataFrame, ties: Sequence[str] = MESSAGE_TIES) -> DataFrame:
    """Stored rows and incoming rows with non-NULL keys, tagged for ranking.

    ``_src`` is 1 for incoming rows and 0 for stored ones; ``ties`` are the
    incoming rows' tie-break columns (NULL on stored rows).
    """
    inc = changes.where(F.col(ORDER_KEY).isNotNull()).select(
        *ORDER_FIELDS, F.lit(1).alias("_src"), *[F.col(t).alias(f"_tie{i}") for i, t in enumerate(ties)]
    )
    types = dict(inc.dtypes)
    old = stored.where(F.col(ORDER_KEY).isNotNull()).select(
        *ORDER_FIELDS,
        F.lit(0).alias("_src"),
        *[F.lit(None).cast(types[f"_tie{i}"]).alias(f"_tie{i}") for i in range(len(ties))],
    )
    return old.unionByName(inc)


def winner_order(n_ties: int = len(MESSAGE_TIES)) -> list[Column]:
    """Newest first; incoming over stored; later incoming; greater stored category."""
    return (
        [F.col(VERSION_COL).desc_nulls_last(), F.col("_src").desc()]
        + [F.col(f"_tie{i}").desc_nulls_last() for i in range(n_ties)]
        + [F.col(PARTITION_COL).desc_nulls_last()]
    )


def upsert_winners(stored: DataFrame, changes: DataFrame, ties: Sequence[str] = MESSAGE_TIES) -> DataFrame:
    """Winning candidate per order_id, keeping ``_src`` to tell where it came from."""
    return newest_per_key(candidates(stored, changes, ties), [ORDER_KEY], winner_order(len(ties)))


def merge_upsert(stored: DataFrame, changes: DataFrame, ties: Sequence[str] = MESSAGE_TIES) -> DataFrame:
    """The table after upserting ``changes`` into ``stored``: one row per non-NULL order_id."""
    return upsert_winners(stored, changes, ties).select(*ORDER_FIELDS)


def one_row_per_order(stored: DataFrame) -> DataFrame:
    """A table reduced to one row per non-NULL order_id under the upsert rules."""
    old = stored.where(F.col(ORDER_KEY).isNotNull()).select(
        *ORDER_FIELDS, F.lit(0).alias("_src"), F.lit(None).cast("int").alias("_tie0"), F.lit(None).cast("long").alias("_tie1")
    )
    return newest_per_key(old, [ORDER_KEY], winner_order()).select(*ORDER_FIELDS)


def null_safe_in(df: DataFrame, keys: DataFrame, col: str, how: str) -> DataFrame:
    """Semi or anti join of ``df`` with the values of ``keys[col]``, NULL matching NULL."""
    k = keys.select(F.col(col).alias("_k")).distinct()
    return df.join(k, df[col].eqNullSafe(k["_k"]), how)


def overwrite_partitions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows of categories absent from ``incoming``, plus all incoming rows."""
    kept = null_safe_in(stored.select(*ORDER_FIELDS), incoming, PARTITION_COL, "left_anti")
    return kept.unionByName(incoming.select(*ORDER_FIELDS))


def reduce_batch(batch: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Newest row per order_id (NULL is one key) within each batch."""
    keys = ([batch_col] if batch_col else []) + [ORDER_KEY]
    return newest_per_key(batch, keys, newest_first())


def replace_partitions_rows(batch: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Rows a sequence of partition-replacing batches leaves in the categories they touch.

    With ``batch_col`` the input holds several batches applied in order of that
    column: each category ends up with the reduced rows of the last batch that
    wrote to it. This closed form equals applying the batches one by one.
    """
    reduced = reduce_batch(batch, batch_col)
    if not batch_col:
        return reduced.select(*ORDER_FIELDS)
    last = reduced.groupBy(F.col(PARTITION_COL).alias("_lc")).agg(F.max(batch_col).alias("_last"))
    joined = reduced.join(
        last, reduced[PARTITION_COL].eqNullSafe(last["_lc"]) & (reduced[batch_col] == last["_last"]), "inner"
    )
    return joined.select(*[reduced[c] for c in ORDER_FIELDS])


def merge_replace_partitions(stored: DataFrame, batch: DataFrame, batch_col: str | None = None) -> DataFrame:
    """The table after partition-replacing writes of ``batch`` onto ``stored``.

    An empty batch leaves ``stored`` as it is (no category is touched).
    """
    return overwrite_partitions(stored, replace_partitions_rows(batch, batch_col))


def upsert_outcomes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Per order of the upsert result: inserted, updated, stale_ignored or untouched."""
    cands = candidates(stored, changes)
    winners = newest_per_key(cands, [ORDER_KEY], winner_order()).select(ORDER_KEY, F.col("_src").alias("_win"))
    sources = cands.groupBy(ORDER_KEY).agg(
        F.max(F.when(F.col("_src") == 0, 1).otherwise(0)).alias("_has_stored"),
        F.max(F.when(F.col("_src") == 1, 1).otherwise(0)).alias("_has_msg"),
    )
    both = winners.join(sources, ORDER_KEY)
    outcome = (
        F.when(F.col("_has_stored") == 0, "inserted")
        .when(F.col("_win") == 1, "updated")
        .when(F.col("_has_msg") == 1, "stale_ignored")
        .otherwise("untouched")
    )
    return both.select(ORDER_KEY, outcome.alias("outcome"))


def _rank_key() -> Column:
    """Comparable struct: greater means newer under the upsert rules."""
    return F.struct(
        F.col(VERSION_COL).isNotNull().alias("k0"),
        F.coalesce(F.col(VERSION_COL), F.lit(0).cast("timestamp")).alias("k1"),
        F.col("_src").alias("k2"),
        F.coalesce(F.col("_tie0"), F.lit(-1)).alias("k3"),
        F.coalesce(F.col("_tie1"), F.lit(-1).cast("long")).alias("k4"),
        F.col(PARTITION_COL).isNotNull().alias("k5"),
        F.coalesce(F.col(PARTITION_COL), F.lit("")).alias("k6"),
    )


def table_changes(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Change feed of an upserted table: per batch, the orders it inserted or updated.

    ``batches`` holds decoded messages with ``batch_id``. Each batch is first
    reduced to its best row per order; the table state before a batch is the
    best of the stored rows and all earlier batches' rows, a running maximum
    over the batches that touched the order (split over tasks for hot orders).
    """
    cands = candidates(stored, batches.where(F.col("batch_id").isNotNull()), ("partition", "offset", "batch_id"))
    # Only what decides and describes a change goes through the scan.
    cands = cands.select(ORDER_KEY, PARTITION_COL, VERSION_COL, "_src", "_tie0", "_tie1", F.col("_tie2").alias("batch_id"))
    best = newest_per_key(cands, ["batch_id", ORDER_KEY], winner_order(2))
    row = F.struct(_rank_key().alias("_key"), F.col(PARTITION_COL).alias("cat"), F.col(VERSION_COL).alias("time"))
    best = best.select("batch_id", ORDER_KEY, row.alias("_row"))
    scanned = ordered_scan(best, [ORDER_KEY], [F.col("batch_id").asc_nulls_first()], running_max="_row")
    with_prev = scanned.withColumn("_prev", F.col("_run_max"))
    changed = with_prev.where(
        F.col("batch_id").isNotNull() & (F.col("_prev").isNull() | (F.col("_row._key") > F.col("_prev._key")))
    )
    return changed.select(
        "batch_id",
        ORDER_KEY,
        F.when(F.col("_prev").isNull(), "insert").otherwise("update").alias("change"),
        F.col("_prev.cat").alias("old_category"),
        F.col("_row.cat").alias("new_category"),
        F.col("_row.time").alias("updated_time"),
    )


def status_as_of(stored: DataFrame, decoded: DataFrame, as_of) -> DataFrame:
    """Each order's status at ``as_of``: the newest candidate not after it."""
    t = F.lit(as_of).cast("timestamp")
    ok = F.col(VERSION_COL).isNotNull() & (F.col(VERSION_COL) <= t)
    winners = upsert_winners(stored.where(ok), decoded.where(ok))
    return winners.select(ORDER_KEY, "order_status", VERSION_COL)


def replace_vs_upsert(replaced: DataFrame, upserted: DataFrame) -> DataFrame:
    """Orders the partition-replacing table loses, duplicates or keeps stale against the upsert."""
    r = replaced.where(F.col(ORDER_KEY).isNotNull())
    r_agg = r.groupBy(ORDER_KEY).agg(
        F.count("*").alias("r_rows"),
        F.first(F.struct(*[F.col(c).alias(c) for c in ORDER_FIELDS])).alias("_r"),
    )
    j = upserted.join(r_agg, ORDER_KEY, "left")
    same = F.lit(True)
    for c in ORDER_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"_r.{c}"))
    rows = F.coalesce(F.col("r_rows"), F.lit(0)).cast("long")
    kind = F.when(rows == 0, "lost").when(rows >= 2, "duplicated").when(~same, "stale")
    return j.select(ORDER_KEY, kind.alias("kind"), rows.alias("r_rows")).where(F.col("kind").isNotNull())


def table_growth(seed: DataFrame, versions: DataFrame, slices: DataFrame) -> DataFrame:
    """What readers of an upserted table see after each slice of its messages: batch_id, orders, units, completed.

    ``versions`` holds the rows that the table's commits wrote, with the ``batch_id`` of their slice and a text ``_tie``
    that grows with the message. Each order adds what changes when a slice brings it a newer version;
    the changes of all slices are then added up. ``slices`` lists every ``batch_id``.
    """
    rows = seed.select(*ORDER_FIELDS, F.lit(None).cast("string").alias("_tie"), F.lit(None).cast("long").alias("batch_id"))
    rows = rows.unionByName(versions.select(*ORDER_FIELDS, "_tie", "batch_id")).where(F.col(ORDER_KEY).isNotNull())
    newer = F.struct(
        *(c for name in (VERSION_COL, "_tie", PARTITION_COL) for c in (F.col(name).isNotNull().alias(f"has{name}"), F.col(name).alias(name)))
    )
    done = F.coalesce(normalized_status() == "completed", F.lit(False)).cast("long")
    rows = rows.select(
        ORDER_KEY, "batch_id", F.struct(newer.alias("key"), F.coalesce("quantity", F.lit(0)).cast("long").alias("units"), done.alias("completed")).alias("state")
    )
    best = rows.groupBy(ORDER_KEY, "batch_id").agg(F.max("state").alias("state"))
    scanned = ordered_scan(best, [ORDER_KEY], [F.col("batch_id").asc_nulls_first()], running_max="state")
    changed = scanned.where(F.col("_run_max").isNull() | (F.col("state.key") > F.col("_run_max.key")))
    steps = changed.groupBy("batch_id").agg(
        F.sum(F.col("_run_max").isNull().cast("long")).alias("orders"),
        *(F.sum(F.col(f"state.{c}") - F.coalesce(F.col(f"_run_max.{c}"), F.lit(0))).alias(c) for c in ("units", "completed")),
    )
    sums = ["orders", "units", "completed"]
    every = slices.select("batch_id").distinct().select("batch_id", *(F.lit(0).cast("long").alias(c) for c in sums))
    whole = steps.unionByName(every).groupBy("batch_id").agg(*(F.sum(c).alias(c) for c in sums))
    return prefix_sums(whole, "batch_id", sums).where(F.col("batch_id").isNotNull())


def replace_snapshots(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Snapshots of a table whose batches replace the categories they touch.

    Per batch: added_records, deleted_records, changed_partitions and total_records. A batch takes the place of the rows that
    the last batch before it left in a category, or the stored ones.
    """
    reduced = reduce_batch(batches.where(F.col("batch_id").isNotNull()), "batch_id")
    written = reduced.groupBy("batch_id", PARTITION_COL).agg(F.count("*").alias("rows"))
    held = stored.groupBy(PARTITION_COL).agg(F.count("*").alias("rows")).withColumn("batch_id", F.lit(None).cast("long"))
    scanned = ordered_scan(written.unionByName(held), [PARTITION_COL], [F.col("batch_id").asc_nulls_first()], carry=["rows"])
    steps = scanned.groupBy("batch_id").agg(
        F.sum("rows").alias("added_records"),
        F.sum(F.coalesce("_prev_rows", F.lit(0))).alias("deleted_records"),
        F.count("*").alias("changed_partitions"),
    )
    steps = steps.withColumn("total_records", F.col("added_records") - F.col("deleted_records"))
    return prefix_sums(steps, "batch_id", ["total_records"]).where(F.col("batch_id").isNotNull())
