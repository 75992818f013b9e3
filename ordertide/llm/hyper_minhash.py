"""Groups of near copies by HyperMinHash sketches of word shingles.

1. The shingles of a text are dealt to buckets by hash. Each bucket keeps its least hash in 16 bits: the number of
   leading zeros and the bits that follow. These registers are cut into bands.
2. Texts with equal sets of shingles form one class. Classes that agree in a band meet in a bucket.
3. Every member is compared with its bucket's leader, the one with the smallest id. That joins most near copies
   in linear time, however many there are.
4. Where a bucket still holds members of several groups, these are compared across the groups, in blocks.

A comparison first estimates the Jaccard similarity from the registers, corrected for registers that agree by chance. Pairs
that may reach the threshold are then checked on their full sets. Tasks return links between groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.components import connected_components
from ordertide.llm.near_dup import word_ngrams
from ordertide.session import materialize

SHINGLE_WORDS = 3
#: Least similarity of linked documents, in hundredths.
NEAR_PERCENT = 85
REGISTERS = 128
#: Registers in a band. The 21 bands find 99.99 % of the pairs at the threshold, and closer ones more surely.
BAND_ROWS = 6
BANDS = REGISTERS // BAND_ROWS
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
#: Standard errors by which an estimate may fall short of the threshold.
TOLERANCE = 5
BLOCK_ROWS = 256

_BUCKET_BITS = REGISTERS.bit_length() - 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Where a bucket looks for a value: first in itself, then in the others in an order of its own.
_SOURCES = np.array([[b, *np.random.default_rng(b).permutation(np.delete(np.arange(REGISTERS), b))] for b in range(REGISTERS)])


def shingles(text: str | None) -> np.ndarray:
    """The sorted set of 64-bit hashes of a text's three-word shingles, A-Z read as a-z."""
    lower = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return word_ngrams(lower, SHINGLE_WORDS)


def registers(grams: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the least hash in each bucket, ``EMPTY`` for a bucket without any."""
    mixed = (grams ^ (grams >> np.uint64(32))) * _MIX
    mixed = np.sort(mixed ^ (mixed >> np.uint64(32)))
    edges = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
    first = np.searchsorted(mixed, edges)
    filled = np.diff(first, append=len(mixed)) > 0
    # 53 bits after those of the bucket, so that the numbers are exact in floating point.
    least = (mixed[first[filled]] << np.uint64(_BUCKET_BITS)) >> np.uint64(11)
    mantissa, exponent = np.frexp(least.astype(np.float64))
    bits = np.maximum(0, (2 * mantissa - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    out = np.full(REGISTERS, EMPTY)
    out[filled] = ((53 - exponent).astype(np.uint16) << MANTISSA_BITS) | bits
    return out


def band_hashes(found: np.ndarray) -> np.ndarray:
    """A 64-bit hash per band; empty buckets borrow the value of another one, so that short texts meet too."""
    source = _SOURCES[np.arange(REGISTERS), (found != EMPTY)[_SOURCES].argmax(axis=1)]
    values = (source.astype(np.uint64) << np.uint64(16) | found[source])[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX
    for k in range(BAND_ROWS):
        out = (out ^ values[:, k]) * _MIX
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def chance_matches(sizes: np.ndarray, size: int) -> np.ndarray:
    """Probability that a register of two disjoint sets agrees by chance.

    The least of ``n`` hashes in a bucket is spread like ``n exp(-n x)``. Two agree if they fall into the same of
    the cells that a register tells apart, 2**10 for each number of leading zeros.
    """
    one, two = (np.maximum(np.asarray(s, dtype=float) / REGISTERS, 1.0) for s in (sizes, size))
    both = (one + two)[..., None]
    upper = 0.5 ** np.arange(54)
    mass = np.exp(-both * upper / 2) - np.exp(-both * upper)
    return (one * two)[...] / (one + two) * (mass * upper / 2).sum(axis=-1) / 2**MANTISSA_BITS


def may_be_near(found: np.ndarray, sizes: np.ndarray, own: np.ndarray, size: int, percent: int = NEAR_PERCENT) -> np.ndarray:
    """Which sets, given by registers and sizes, may reach the similarity with one set."""
    used = (found != EMPTY) | (own != EMPTY)
    count = used.sum(axis=1)
    agree = ((found == own) & used).sum(axis=1) / count
    chance = chance_matches(sizes, size)
    estimate = (agree - chance) / (1 - chance)
    wanted = percent / 100
    fits = 100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)
    return fits & (estimate >= wanted - TOLERANCE * np.sqrt(wanted * (1 - wanted) / count))


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes, bands = [], [], []
        for text in batch.column("text"):
            grams = shingles(text.as_py())
            sizes.append(len(grams))
            classes.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
            bands.append(band_hashes(registers(grams)) if len(grams) else None)
        columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.record_batch(columns, ["id", "n_shingles", "class", "bands"])


def _add_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            sets = [shingles(text.as_py()) for text in part.column("text")]
            columns = [part.column("id"), pa.array([registers(s).tobytes() for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.record_batch([*columns, part.column("places")], ["id", "registers", "grams", "places"])


def link_groups(table: pa.Table, percent: int = NEAR_PERCENT) -> pa.Table:
    """Links (a, b) between the groups of one task's rows.

    Rows marked ``asks`` are compared with those marked ``answers``, unless their groups are linked already.
    """
    ids, groups = table["id"].to_numpy(), table["part"].to_numpy()
    asks, answers = (table[c].to_numpy(zero_copy_only=False) for c in ("asks", "answers"))
    sets = [np.frombuffer(x, dtype=np.uint64) for x in table["grams"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    found = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
    roots, links = groups.copy(), []
    for i in np.flatnonzero(asks & (sizes > 0)):
        others = np.flatnonzero(answers & (roots != roots[i]) & (sizes > 0) & ~(asks & (ids < ids[i])))
        others = others[may_be_near(found[others], sizes[others], found[i], sizes[i], percent)] if len(others) else others
        for j in others:
            if roots[i] == roots[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((groups[i], groups[j]))
                roots[roots == roots[j]] = roots[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(texts: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Links between the groups of the rows of ``placed``: id, bucket, x, y, part, asks, answers."""

    def link(table: pa.Table) -> pa.Table:
        return link_groups(table, percent)

    places = placed.groupBy("id").agg(F.collect_list(F.struct("bucket", "x", "y", "part", "asks", "answers")).alias("places"))
    kind = "array<struct<bucket: long, x: int, y: int, part: long, asks: boolean, answers: boolean>>"
    return (
        texts.join(places, "id")
        .mapInArrow(_add_sets, f"id long, registers binary, grams binary, places {kind}")
        .select("id", "registers", "grams", F.inline("places"))
        .groupBy("bucket", "x", "y")
        .applyInArrow(link, "a long, b long")
    )


def _with_leaders(classes: DataFrame) -> DataFrame:
    """Every class beside the leaders of its buckets, in blocks of bounded size."""
    keyed = classes.select("rep", F.explode("bands").alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("rep").alias("leader"), F.max("rep").alias("last")).where("leader <> last")
    pairs = keyed.join(leaders, "key").where("rep <> leader").select("rep", "leader").distinct()
    blocks = pairs.groupBy("leader").agg(F.ceil(F.count("rep") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = pairs.join(blocks, "leader").select(
        F.col("rep").alias("id"), F.col("leader").alias("bucket"), F.pmod(F.xxhash64("rep"), "blocks").cast("int").alias("y"), F.lit(False).alias("asks")
    )
    heads = blocks.select(F.col("leader").alias("id"), F.col("leader").alias("bucket"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("y"), F.lit(True).alias("asks"))
    rows = members.unionByName(heads)
    return rows.select("id", "bucket", F.lit(0).alias("x"), "y", F.col("id").alias("part"), "asks", (~F.col("asks")).alias("answers"))


def _across_groups(classes: DataFrame) -> DataFrame:
    """The members of buckets that still hold several groups, in blocks to compare.

    All but those of a bucket's largest group ask every other member. Buckets with equal members count once.
    """
    keyed = classes.select("rep", "part", F.explode("bands").alias("key"))
    groups = keyed.groupBy("key", "part").agg(F.count("rep").alias("rows"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("members"))
    buckets = (
        groups.groupBy("key")
        .agg(F.sum("rows").alias("size"), F.max(F.struct("rows", "part")).alias("main"), F.count("part").alias("groups"), F.sum("members").alias("members"))
        .where("groups > 1 and size > 2")  # of two members, one is the leader
        .groupBy("size", "members", "main")
        .agg(F.min("key").alias("key"))
        .select(
            "key",
            F.col("main.part").alias("main"),
            F.ceil((F.col("size") - F.col("main.rows")) / BLOCK_ROWS).cast("int").alias("across"),
            F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("down"),
        )
    )
    rows = keyed.join(buckets, "key").withColumn("x", F.pmod(F.xxhash64("rep"), "across").cast("int")).withColumn("y", F.pmod(F.xxhash64("rep", "key"), "down").cast("int"))
    every_x, every_y = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("across", "down"))
    asks = rows.where("part <> main").select("rep", "key", "part", "x", F.explode(every_y).alias("y"), F.lit(True).alias("asks"), F.lit(False).alias("answers"))
    answers = rows.select("rep", "key", "part", F.explode(every_x).alias("x"), "y", F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    both = asks.unionByName(answers).groupBy("rep", "key", "part", "x", "y").agg(F.max("asks").alias("asks"), F.max("answers").alias("answers"))
    return both.withColumnsRenamed({"rep": "id", "key": "bucket"})


def near_copy_groups(docs: DataFrame, percent: int = NEAR_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of three-word shingles share ``percent`` hundredths of their union. ``component_id`` is
    the smallest doc_id that links lead to, and that document is kept. A text of fewer words is one shingle. A null or blank one has none,
    is linked to nothing and kept. Rows that share a doc_id count as one document. A row without a doc_id belongs to its
    group, but is kept only if no row of the group has one; then ``component_id`` is null. Other columns are not read, and an empty
    table gives an empty table.
    """
    # Beyond all doc_ids, so that a group is named after one if it can be.
    hidden = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), hidden).alias("id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(texts.mapInArrow(_sketch, "id long, n_shingles long, class binary, bands array<long>"), "registers")
    classes = materialize(
        sketches.where("class is not null").groupBy("class").agg(F.min("id").alias("rep"), F.first("bands").alias("bands")), "shingle-classes"
    )
    first = connected_components(materialize(_links(texts, _with_leaders(classes), percent), "leader-links")).toDF("rep", "part")
    grouped = materialize(
        classes.join(first, "rep", "left").select("class", "rep", F.coalesce("part", "rep").alias("part"), "bands"), "leader-groups"
    )
    second = connected_components(materialize(_links(texts, _across_groups(grouped), percent), "group-links")).toDF("part", "whole")
    named = grouped.join(second, "part", "left").select("class", "rep", F.coalesce("whole", "part").alias("component"))
    # One document may have several texts, each in a class of its own.
    found = sketches.join(named, "class", "left").withColumn("component", F.coalesce("component", "id"))
    real = F.col("id") < 2**62
    return found.select(
        F.when(real, F.col("id")).alias("doc_id"),
        "n_shingles",
        F.when(F.col("component") < 2**62, F.col("component")).alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def document_near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
