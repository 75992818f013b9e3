"""Jaccard join of documents on word n-grams, by MinHash banding.

1. Each text becomes its set of five-word n-grams and a MinHash signature, cut into bands.
   Band and row counts follow from the wanted recall at the similarity threshold.
2. Documents with equal n-gram sets form one class, and only one of each goes on.
3. Classes are shuffled on their band hashes. Those that meet in a bucket are candidates.
4. Candidates are compared on their full n-gram sets, each pair once, in the first bucket
   that it shares. Large buckets are cut into blocks that are compared two by two in tasks
   of bounded size, and a task returns counts and a spanning forest instead of pairs.
5. Links are joined up into groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.components import connected_components
from ordertide.session import materialize

NGRAM_WORDS = 5
SIMILARITY = 0.8
#: Share of the pairs at the threshold that must meet in a bucket; closer pairs meet more surely.
RECALL = 0.9995
#: Documents in one block of a large bucket; a task compares two blocks.
BLOCK_DOCS = 128

_MIX = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, rows: int = 5) -> int:
    """The fewest bands of ``rows`` hashes that find a pair of this similarity with this probability."""
    return int(np.ceil(np.log1p(-recall) / np.log1p(-(similarity**rows))))


def word_ngrams(text: str | None, n: int = NGRAM_WORDS) -> np.ndarray:
    """The sorted set of 64-bit hashes of a text's word n-grams.

    Words are runs without ASCII white space. A text of fewer than ``n`` words has a single
    n-gram of all its words; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        grams = (grams ^ hashes[k : len(words) - n + 1 + k]) * _MIX
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def minhash(grams: np.ndarray, hashes: int) -> np.ndarray:
    """MinHash signature under ``hashes`` fixed random functions."""
    rng = np.random.default_rng(20_011)
    factors = rng.integers(0, 2**31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 2**32, hashes, dtype=np.uint32)
    low = (grams ^ (grams >> np.uint64(29))).astype(np.uint32)
    least = np.full(hashes, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        part = (low[None, at : at + 4096] ^ masks[:, None]) * factors[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def band_hashes(grams: np.ndarray, bands: int, rows: int = 5) -> np.ndarray:
    """One 64-bit hash per band of the signature; equal hashes of different bands differ."""
    signature = minhash(grams, bands * rows).reshape(bands, rows).astype(np.uint64)
    out = np.arange(1, bands + 1, dtype=np.uint64) * _MIX
    for k in range(rows):
        out = (out ^ signature[:, k]) * _MIX
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def _sketch(bands: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, keys = [], []
            for text in batch.column("text"):
                grams = word_ngrams(text.as_py())
                classes.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                keys.append(band_hashes(grams, bands) if len(grams) else None)
            yield pa.record_batch(
                [
                    batch.column("id"),
                    batch.column("unnamed"),
                    pa.array(classes, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "unnamed", "class", "bands"],
            )

    return sketch


def _add_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            sets = [word_ngrams(text.as_py()).tobytes() for text in part.column("text")]
            yield pa.record_batch(
                [*(part.column(c) for c in ("id", "copies", "bands")), pa.array(sets, pa.binary()), part.column("blocks")],
                ["id", "copies", "bands", "grams", "blocks"],
            )


def _roots(n: int, links: Iterable[tuple[int, int]]) -> list[int]:
    parent = list(range(n))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def compare_block(table: pa.Table, similarity: float) -> pa.Table:
    """Links among the documents of one bucket, or of two blocks of a large one.

    A pair is compared if it shares no earlier band; in a task of two blocks, only pairs
    across them. Returns per linked document its links here, those weighted by copies, and the
    smallest document that it is joined to here.
    """
    once = {(i, grams): row for row, (i, grams) in enumerate(zip(table["id"].to_pylist(), table["grams"].to_pylist()))}
    table = table.take([once[k] for k in sorted(once)])  # a repeated row comes once
    ids, copies, sides = (table[c].to_numpy() for c in ("id", "copies", "side"))
    band, two_blocks = table["band"][0].as_py(), table["lo"][0] != table["hi"][0]
    sets = [np.frombuffer(x, dtype=np.uint64) for x in table["grams"].to_pylist()]
    bands = np.array(table["bands"].to_pylist(), dtype=np.int64).reshape(len(ids), -1)[:, :band]
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marked = np.zeros(codes.max() + 1, dtype=np.int64)
    links, weights, pairs = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        fits = np.minimum(sizes[rest], sizes[i]) >= similarity * np.maximum(sizes[rest], sizes[i])
        fits &= ~(bands[rest] == bands[i]).any(axis=1) & (ids[rest] != ids[i])
        if two_blocks:
            fits &= sides[rest] != sides[i]
        if not fits.any():
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes[starts[i + 1] :]], starts[rest] - starts[i + 1])
        marked[own] = 0
        # Integers, so that a pair at the very threshold is not lost to rounding.
        near = np.flatnonzero(fits & (common * 10_000 >= round(similarity * 10_000) * (sizes[rest] + sizes[i] - common))) + i + 1
        links[i] += len(near)
        weights[i] += copies[near].sum()
        links[near] += 1
        weights[near] += copies[i]
        pairs += [(i, int(j)) for j in near]
    linked = np.flatnonzero(links)
    roots = np.array(_roots(len(ids), pairs), dtype=np.int64)
    return pa.table({"id": ids[linked], "root": ids[roots[linked]], "links": links[linked], "weight": weights[linked]})


def _candidate_blocks(classes: DataFrame) -> DataFrame:
    """(id, copies, bands, blocks): per document that meets another, the blocks to compare it in.

    Buckets with the same members as one of an earlier band are left out. A bucket of more than
    ``BLOCK_DOCS`` documents is cut into blocks, and each document goes to the tasks of all pairs of
    blocks that its own belongs to.
    """
    keyed = classes.select("rep", F.posexplode("bands").alias("band", "key"))
    buckets = (
        keyed.groupBy("key")
        .agg(
            F.count("rep").alias("size"),
            F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("members"),
            F.first("band").alias("band"),
        )
        .where("size > 1")
        .groupBy("size", "members")
        .agg(F.min_by("key", "band").alias("key"))
        .select("key", F.ceil(F.col("size") / BLOCK_DOCS).cast("int").alias("cuts"))
    )
    side = F.pmod(F.xxhash64("rep", "key"), F.col("cuts")).cast("int")
    placed = (
        keyed.join(buckets, "key")
        .select("rep", "key", "band", side.alias("side"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other"))
        .select("rep", F.struct("key", F.least("side", "other").alias("lo"), F.greatest("side", "other").alias("hi"), "band", "side").alias("block"))
        .groupBy("rep")
        .agg(F.collect_list("block").alias("blocks"))
    )
    per_id = classes.groupBy("rep").agg(F.sum("copies").alias("copies"), F.first("bands").alias("bands"))
    return placed.join(per_id, "rep").withColumnRenamed("rep", "id")


def _links(texts: DataFrame, placed: DataFrame, similarity: float) -> DataFrame:
    """Compare candidates block by block: (id, root, links, weight)."""

    def compare(table: pa.Table) -> pa.Table:
        return compare_block(table, similarity)

    return (
        texts.join(placed, "id")
        .mapInArrow(
            _add_ngrams,
            "id long, copies long, bands array<long>, grams binary,"
            " blocks array<struct<key: long, lo: int, hi: int, band: int, side: int>>",
        )
        .select("id", "copies", "bands", "grams", F.inline("blocks"))
        .groupBy("key", "lo", "hi")
        .applyInArrow(compare, "id long, root long, links long, weight long")
    )


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, n_text_links, ngram_class_id.

    Two documents are linked when the Jaccard similarity of their word n-gram sets reaches
    ``similarity``. ``class_id`` is the smallest doc_id that links lead to, ``n_links`` the number of
    other documents linked to this one, ``n_text_links`` the number of other n-gram sets linked to
    its own, and ``ngram_class_id`` the smallest doc_id with the same n-gram set. A null or blank
    text links to nothing and is a class of its own. Rows that share a doc_id count as one document
    with several texts. A row without a doc_id takes part under a hidden negative id. Other columns
    are not read, and an empty table gives an empty table.
    """
    bands = choose_bands(similarity, recall)
    hidden = F.xxhash64("text").bitwiseOR(F.lit(-(2**63)).cast("long"))
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), hidden).alias("id"),
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("text").cast("string").alias("text"),
    )
    sketches = materialize(
        rows.mapInArrow(_sketch(bands), "id long, unnamed boolean, class binary, bands array<long>"), "sketches"
    )
    classes = materialize(
        sketches.where("class is not null")
        .groupBy("class")
        .agg(F.min("id").alias("rep"), F.count("id").alias("copies"), F.first("bands").alias("bands")),
        "ngram-classes",
    )
    found = materialize(_links(rows.select("id", "text"), _candidate_blocks(classes), similarity), "near-links")
    groups = connected_components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"), F.sum("weight").alias("weight"))
    per_class = (
        classes.select("class", "rep", "copies")
        .join(counts.withColumnRenamed("id", "rep"), "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    )
    return (
        sketches.select("id", "unnamed", "class")
        .join(per_class, "class", "left")
        .select(
            F.when(~F.col("unnamed"), F.col("id")).alias("doc_id"),
            F.coalesce("component", "rep", "id").alias("class_id"),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("weight", F.lit(0))).cast("long").alias("n_links"),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_text_links"),
            F.coalesce("rep", "id").alias("ngram_class_id"),
        )
    )


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Rows without a doc_id stay. Rules as for :func:`near_copies`.
    """
    dropped = near_copies(docs, similarity, recall).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*(docs[f"`{c}`"] for c in docs.columns))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
