"""Exact de-duplication of documents by Grace hashing.

Every distinct text is held once in an open-addressing hash table that compares
complete contents. Each map task first folds the copies it reads, so a text that a
third of all rows repeat is sent at most once per map task. The folded rows are then
dealt out by hash. A task whose share outgrows its memory budget writes it to spill
files by further hash bits and treats each file alone, again and again until a file
fits. The spill files are private to one task attempt, lie in the executor's Spark
scratch folder and go when they are read, so a lost executor costs only a rerun.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of rows that one hash table holds before its share is partitioned further.
TABLE_BYTES = 64 << 20
#: Spill files that one level of partitioning writes; 4 bits of the hash each level.
FANOUT_BITS = 4
LEVELS = 64 // FANOUT_BITS

DIGEST, CONTENT, RANK, COPIES = "_digest", "_content", "_rank", "_copies"


class ContentTable:
    """Open-addressing table of distinct contents, each with its winning row and its copies.

    The winner of equal contents is the row with the largest rank; a null rank is the smallest.
    """

    def __init__(self) -> None:
        self.slots = np.full(1024, -1, dtype=np.int64)
        self.batches: list[pa.RecordBatch] = []
        self.hashes: list[int] = []
        self.where: list[tuple[int, int]] = []
        self.ranks: list[int | None] = []
        self.copies: list[int] = []
        self.bytes = 0

    def __len__(self) -> int:
        return len(self.where)

    def _grow(self) -> None:
        self.slots = np.full(len(self.slots) * 2, -1, dtype=np.int64)
        mask = len(self.slots) - 1
        for entry, h in enumerate(self.hashes):
            at = h & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = entry

    def add(self, batch: pa.RecordBatch) -> None:
        """Fold a batch in; rows that are neither new nor winners are not kept."""
        digests, contents = batch.column(DIGEST), batch.column(CONTENT)
        ranks, copies = batch.column(RANK).to_pylist(), batch.column(COPIES).to_pylist()
        kept: list[int] = []
        place = len(self.batches)
        for row, h in enumerate(first_bits(digests).tolist()):
            mask = len(self.slots) - 1
            at = h & mask
            while (entry := int(self.slots[at])) >= 0:
                if self.hashes[entry] == h and self._content(entry, batch, kept) == contents[row].as_py():
                    break
                at = (at + 1) & mask
            if entry < 0:
                self.slots[at] = len(self.where)
                self.hashes.append(h)
                self.where.append((place, len(kept)))
                self.ranks.append(ranks[row])
                self.copies.append(copies[row])
                kept.append(row)
                if len(self.where) * 2 > len(self.slots):
                    self._grow()
                continue
            self.copies[entry] += copies[row]
            if ranks[row] is not None and (self.ranks[entry] is None or ranks[row] > self.ranks[entry]):
                self.ranks[entry] = ranks[row]
                self.where[entry] = (place, len(kept))
                kept.append(row)
        if kept:
            self.batches.append(batch.take(pa.array(kept)))
            self.bytes += self.batches[-1].nbytes

    def _content(self, entry: int, current: pa.RecordBatch, kept: list[int]) -> bytes:
        place, row = self.where[entry]
        if place == len(self.batches):
            return current.column(CONTENT)[kept[row]].as_py()
        return self.batches[place].column(CONTENT)[row].as_py()

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The winning rows with the number of copies folded into each."""
        by_batch: list[list[tuple[int, int]]] = [[] for _ in self.batches]
        for entry, (place, row) in enumerate(self.where):
            by_batch[place].append((row, self.copies[entry]))
        for batch, winners in zip(self.batches, by_batch):
            if winners:
                out = batch.take(pa.array([row for row, _ in winners]))
                at = out.schema.get_field_index(COPIES)
                yield out.set_column(at, out.schema.field(at), pa.array([n for _, n in winners], pa.int64()))


def first_bits(digests: pa.Array) -> np.ndarray:
    """The first 63 bits of each digest as integers."""
    if not len(digests):
        return np.empty(0, dtype=np.int64)
    joined = np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint8).reshape(len(digests), -1)
    return (joined[:, :8].copy().view(">u8").ravel() >> np.uint64(1)).astype(np.int64)


def scratch_folder() -> str:
    """A new private folder in the scratch space that Spark gives the executor."""
    roots = os.environ.get("SPARK_LOCAL_DIRS") or os.environ.get("LOCAL_DIRS") or tempfile.gettempdir()
    return tempfile.mkdtemp(prefix="text-buckets-", dir=roots.split(",")[0])


def fold_copies(batches: Iterable[pa.RecordBatch], table_bytes: int, level: int = 0) -> Iterator[pa.RecordBatch]:
    """Grace hashing: one row per distinct content, within ``table_bytes`` of memory at any input size."""
    table, source = ContentTable(), iter(batches)
    for batch in source:
        table.add(batch)
        if table.bytes <= table_bytes:
            continue
        packed = ContentTable()  # drops rows that have lost to a later copy
        for rows in table.rows():
            packed.add(rows)
        table = packed
        if table.bytes > table_bytes // 2 and len(table) > 1 and level < LEVELS:
            yield from _fold_by_bucket(table, source, table_bytes, level)
            return
    yield from table.rows()


def _fold_by_bucket(
    table: ContentTable, rest: Iterator[pa.RecordBatch], table_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    folder = scratch_folder()
    try:
        writers: dict[int, pa.RecordBatchStreamWriter] = {}
        shift = 63 - FANOUT_BITS * (level + 1)
        for rows in (batch for part in (table.rows(), rest) for batch in part):
            buckets = (first_bits(rows.column(DIGEST)) >> max(shift, 0)) & ((1 << FANOUT_BITS) - 1)
            for bucket in np.unique(buckets).tolist():
                if bucket not in writers:
                    writers[bucket] = pa.ipc.new_stream(f"{folder}/{bucket}", rows.schema)
                writers[bucket].write_batch(rows.filter(pa.array(buckets == bucket)))
        del table
        for writer in writers.values():
            writer.close()
        for bucket in writers:
            with pa.ipc.open_stream(f"{folder}/{bucket}") as spilled:
                yield from fold_copies(spilled, table_bytes, level + 1)
            os.remove(f"{folder}/{bucket}")
    finally:
        shutil.rmtree(folder)


def _folded(docs: DataFrame, table_bytes: int) -> DataFrame:
    """The winning row of each text: columns c0, c1 ... in the order of ``docs``, digest, content and copies."""
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(
        F.unhex(F.sha2(content, 256)).alias(DIGEST),
        content.cast("binary").alias(CONTENT),
        F.col("doc_id").cast("long").alias(RANK),
        F.lit(1).cast("long").alias(COPIES),
        # The text is not sent twice: its own column only tells whether it was null.
        *(F.col(f"`{c}`").isNull().alias(f"c{i}") if c == "text" else F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)),
    )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fold_copies(batches, table_bytes)

    schema = StructType([StructField(f.name, f.dataType, True) for f in keyed.schema])
    return keyed.mapInArrow(fold, schema).repartition(DIGEST).mapInArrow(fold, schema)


def distinct_texts(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One whole row of ``docs`` per distinct ``text``: the one with the largest ``doc_id``.

    Texts are equal when identical character by character; a null text equals an empty one. A null
    ``doc_id`` loses to any other, and of repeated rows one stays. An empty table gives an empty table.
    Further columns, whatever their names, are carried along.
    """
    return _folded(docs, table_bytes).select(
        *(
            (F.when(~F.col(f"c{i}"), F.col(CONTENT).cast("string")) if c == "text" else F.col(f"c{i}")).alias(c)
            for i, c in enumerate(docs.columns)
        )
    )


def copy_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every row of ``docs`` with the copy that stays for it.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (lowercase hex). Exactly one
    row of each group has ``kept``, also when rows repeat with the same doc_id. The rules
    are those of :func:`distinct_texts`. Only digests and ids are sent for this step.
    """
    winners = _folded(docs.select("doc_id", "text"), table_bytes).select(
        F.col(DIGEST).alias("text_sha256"), F.col("c0").alias("keep_id"), F.col(COPIES).alias("group_size")
    )
    rows = (
        docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_sha256"))
        .groupBy("doc_id", "text_sha256")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    return (
        rows.join(winners, "text_sha256")
        .withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("turn") == 1)).alias("kept"),
            F.lower(F.hex("text_sha256")).alias("text_sha256"),
        )
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy groups of all documents."""
    return copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
