"""Mixing of sources to target weights by proportionate-fair scheduling.

The text of each source is cut into blocks of equal size. Were all sources read at once, each at
its weight, block ``j`` of a source of weight ``w`` would run from ``j / w`` to ``(j + 1) / w``. One
slot takes one block: of those that would have begun, the one that would end first. So at any
point every source that has text left is less than one block away from its exact share.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Characters in a block, and how many blocks all text has at most: blocks grow with very large texts.
BLOCK_CHARS = 65_536
MAX_BLOCKS = 2**20
#: Documents that one task numbers at a time, on average.
BUCKET_DOCS = 5_000
#: Weight of a source in a mix is its share of the text to this power.
FLATTENING = 0.5
#: Blocks whose slots make up one row of the schedule.
RUN_BLOCKS = 4_096
#: Allowance for rounding errors, in slots.
TINY = 1e-6


def block_slots(weights: Sequence[float], blocks: Sequence[int]) -> list[np.ndarray]:
    """The slot of each block of each source, for weights that add up to 1.

    Slots are those of an endless schedule: the ones of sources that have run out stay free.
    """
    weight, size = np.array(weights, dtype=float), np.array(blocks, dtype=np.int64)
    # While sources run out, the blocks taken grow ever more slowly than the slots passed.
    ends = np.argsort(size / weight, kind="stable")
    passed = np.append(0.0, (size / weight)[ends])
    taken = np.append(0.0, np.cumsum(np.diff(passed) * np.cumsum(weight[ends][::-1])[::-1]))

    source = np.repeat(np.arange(len(size)), size)
    block = np.arange(len(source)) - np.repeat(np.cumsum(size) - size, size)
    begin = np.floor(np.interp(block / weight[source], passed, taken) - TINY)
    by_end = np.lexsort((source, (block + 1) / weight[source]))
    begin = begin[by_end]
    coming = np.argsort(begin, kind="stable")
    turns, ready, at = np.empty(len(source), dtype=np.int64), [], 0
    for turn in range(len(source)):
        while at < len(coming) and (not ready or begin[coming[at]] <= turn):
            heapq.heappush(ready, int(coming[at]))
            at += 1
        turns[by_end[heapq.heappop(ready)]] = turn
    slots = np.ceil(np.interp(turns + 1, taken, passed) - TINY).astype(np.int64) - 1
    return np.split(slots, np.cumsum(size)[:-1])


def _schedule(spark: SparkSession, weights: Mapping[str, float], blocks: Mapping[str, int]) -> DataFrame:
    """Slots by source and run of blocks, with the source's share."""
    total = sum(weights.values())
    shares = [w / total for w in weights.values()]
    rows = [
        (source, share, at // RUN_BLOCKS, slots[at : at + RUN_BLOCKS])
        for source, share, slots in zip(weights, shares, block_slots(shares, [blocks[s] for s in weights]))
        for at in range(0, len(slots), RUN_BLOCKS)
    ]
    return spark.createDataFrame(pa.table([list(c) for c in zip(*rows)], ["source", "share", "run", "slots"]))


def mix_schedule(docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with their places in the mix.

    Adds ``mix_slot`` (the place of the document's block among those of all sources), ``mix_block`` (its
    number within the source), ``mix_start`` (characters of the source before the document) and
    ``mix_weight`` (the source's target share); columns of these names are replaced. Within a source,
    documents come in a fixed shuffled order. Without ``weights`` the target of a source is its share of
    the text to the power 0.5, scaled to 1 in all. A source that runs out leaves its slots to the others.
    No row is dropped: null is a source of its own, and sources without a weight get the smallest one
    given. Null texts take no room. An empty table gives an empty table. The driver reads the sizes
    of the sources and works out one slot for each block: about a million at most, since ``block_chars`` grows with more text.
    """
    added = ("mix_slot", "mix_block", "mix_start", "mix_weight")
    names = [c for c in docs.columns if c not in added]
    # Positions instead of names, so that no column of the caller can clash with the working ones.
    rows = docs.select(
        *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null")).alias("source"),
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("chars"),
        F.xxhash64(F.lit(17), "doc_id", "text").alias("order"),
    )
    sizes = rows.groupBy("source").agg(F.sum("chars").alias("chars"), F.count("source").alias("docs")).collect()
    if not sizes:
        return docs.select(*(f"`{c}`" for c in names), *(F.lit(0).cast("long").alias(c) for c in added[:3]), F.lit(0.0).alias(added[3]))
    given = {"null" if s is None else f"={s}": w for s, w in (weights or {}).items() if w > 0}
    least = min(given.values(), default=0)
    targets = {r["source"]: given.get(r["source"], least) if given else max(r["chars"], 1) ** FLATTENING for r in sizes}
    block_chars = max(block_chars, -(-sum(r["chars"] for r in sizes) // MAX_BLOCKS))
    # Empty texts at the end of a source start where it ends.
    schedule = _schedule(docs.sparkSession, targets, {r["source"]: r["chars"] // block_chars + 1 for r in sizes})

    # A running total over many tasks: the sums of hash buckets first, then the order within each.
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(1 + sum(r["docs"] for r in sizes) // BUCKET_DOCS)))
    earlier = F.sum("total").over(Window.partitionBy("source").orderBy("bucket")) - F.col("total")
    offsets = rows.groupBy("source", "bucket").agg(F.sum("chars").alias("total")).select("source", "bucket", earlier.alias("earlier"))
    inside = Window.partitionBy("source", "bucket").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("inside", F.sum("chars").over(inside) - F.col("chars"))
        .join(offsets, ["source", "bucket"])
        .withColumn("start", F.col("earlier") + F.col("inside"))
        .withColumn("block", F.floor(F.col("start") / block_chars))
        .withColumn("run", F.floor(F.col("block") / RUN_BLOCKS))
        .join(F.broadcast(schedule), ["source", "run"])
        .select(
            *(F.col(f"c{i}").alias(c) for i, c in enumerate(names)),
            F.get("slots", (F.col("block") % RUN_BLOCKS).cast("int")).alias("mix_slot"),
            F.col("block").alias("mix_block"),
            F.col("start").alias("mix_start"),
            F.col("share").alias("mix_weight"),
        )
    )


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows of ``docs``, in the order of the mix. Rules as for :func:`mix_schedule`."""
    names = {f"c{i}": c for i, c in enumerate(docs.columns)}
    rows = docs.select(*(F.col(f"`{c}`").alias(n) for n, c in names.items()), "doc_id", "text", "source")
    placed = mix_schedule(rows, weights, block_chars).select(*names, "mix_slot", "mix_start")
    ordered = placed.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", "mix_start")
    return ordered.select(*(F.col(n).alias(c) for n, c in names.items()))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_schedule(docs).select("doc_id", "source", "mix_slot", "mix_block", "mix_start", "mix_weight")
