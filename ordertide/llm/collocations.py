"""Phrases whose words belong together, mined by SON partitioning.

A phrase found ``min_count`` times in all is found at least ``min_count / shards`` times in one of
the shards. So each shard is mined completely at that lower support, and the union of what is frequent
somewhere holds every frequent phrase. Only these candidates are then counted over all texts, exactly.

Mining works on hashes, in buckets of bounded size. The union is kept as a bit map of fixed size. Where
two phrases share a bit, one candidate too many is counted and dropped again by its exact count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertide.session import materialize

MIN_COUNT = 10
MAX_WORDS = 3
#: A phrase is dropped if a longer one holds it in this many of a hundred places.
COVERED_PERCENT = 50
TOP = 2_000
SHARDS = 3
#: Bits of the map of candidates (32 MB).
MAP_BITS = 2**28
#: Phrases of one bucket, about, and words that a task holds at a time.
BUCKET_PHRASES = 2**23
CHUNK_WORDS = 2**21

#: Characters that end a piece of text become a byte that UTF-8 does not use.
CUT = b"\xff"
_CUTS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", CUT * 10)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str) -> list[bytes]:
    """The words of a text, with A-Z in lower case, and a ``CUT`` wherever a piece ends."""
    return text.encode("utf-8", "surrogatepass").translate(_CUTS).lower().replace(CUT, b" \xff ").split()


class Words:
    """Texts as numbers of their words; 0 stands for a cut."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {CUT: 0}
        self.parts: dict[tuple, list[np.ndarray]] = {}
        self.size = 0

    def add(self, group: tuple, text: str) -> None:
        numbers = self.numbers
        found = [numbers.setdefault(w, len(numbers)) for w in split_words(text)]
        self.parts.setdefault(group, []).append(np.array([*found, 0], dtype=np.int64))
        self.size += len(found) + 1

    def groups(self) -> Iterator[tuple[tuple, np.ndarray]]:
        for group, parts in self.parts.items():
            yield group, np.concatenate(parts)

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), dtype=np.uint64, count=len(self.numbers))


def _chunks(batches: Iterable[pa.RecordBatch], by: tuple[str, ...]) -> Iterator[Words]:
    """The texts of a task, up to ``CHUNK_WORDS`` words at a time, grouped by the columns ``by``."""
    words = Words()
    for batch in batches:
        for text, *group in zip(*(batch.column(c) for c in ("text", *by))):
            words.add(tuple(g.as_py() for g in group), text.as_py())
            if words.size >= CHUNK_WORDS:
                yield words
                words = Words()
    yield words


def phrase_hashes(words: np.ndarray, hashes: np.ndarray, size: int, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words start, and a 64-bit hash of each."""
    inside = words != 0
    count = max(0, len(words) - size + 1)
    at = np.flatnonzero(np.logical_and.reduce([inside[k : k + count] for k in range(size)]))
    mixed = np.full(len(at), xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass"), size), dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[words[at + k]]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return at, mixed


def repeated(keys: np.ndarray, times: int) -> np.ndarray:
    """The keys that a sorted array holds ``times`` times or more; some may come more than once."""
    last = keys[times - 1 :]
    return last[last == keys[: len(last)]]


def _candidate_map(texts: DataFrame, min_count: int, max_words: int, shards: int) -> tuple[bytes, int]:
    """Bit map of the phrases that are frequent in some shard, and the bits of a hash that name its bucket."""
    support = -(-min_count // shards)
    letters = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes two bytes at least, mostly six with its space.
    bits = min(20, max(4, int(letters * max_words / 6 / BUCKET_PHRASES).bit_length()))
    buckets, segment = 1 << bits, MAP_BITS >> bits

    def sort_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, buckets, dtype=np.uint64) << np.uint64(64 - bits)
        for words in _chunks(batches, ("lang", "shard")):
            hashes, rows = words.hashes(), {}
            for (lang, shard), numbers in words.groups():
                for size in range(1, max_words + 1):
                    keys = np.sort(phrase_hashes(numbers, hashes, size, lang)[1])
                    # More places than the support asks for say nothing new.
                    keys = np.delete(keys, np.flatnonzero(keys[support:] == keys[: len(keys[support:])]) + support)
                    for bucket, part in enumerate(np.split(keys, np.searchsorted(keys, edges))):
                        if len(part):
                            rows.setdefault((bucket, shard), []).append(part.astype(np.uint32).tobytes())
            if rows:
                columns = [[k[0] for k in rows], [k[1] for k in rows], [b"".join(parts) for parts in rows.values()]]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()))], ["bucket", "shard", "keys"])

    def mine(table: pa.Table) -> pa.Table:
        found = np.zeros(segment, dtype=bool)
        for shard in set(table["shard"].to_pylist()):
            parts = table.filter(pc.equal(table["shard"], shard))["keys"].to_pylist()
            keys = np.sort(np.frombuffer(b"".join(parts), dtype=np.uint32))
            found[repeated(keys, support) & np.uint32(segment - 1)] = True
        return pa.table({"bucket": table["bucket"][:1], "found": pa.array([np.packbits(found, bitorder="little").tobytes()], pa.binary())})

    sorted_out = texts.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int")).mapInArrow(
        sort_out, "bucket int, shard int, keys binary"
    )
    frequent = {r["bucket"]: r["found"] for r in sorted_out.groupBy("bucket").applyInArrow(mine, "bucket int, found binary").collect()}
    return b"".join(bytes(frequent.get(b, bytes(segment // 8))) for b in range(buckets)), bits


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS) -> DataFrame:
    """(lang, size, phrase, n) of every phrase of up to ``max_words`` words found ``min_count`` times or more.

    Phrases never go past the end of a piece. The row of size 0 has the number of all words of its language.
    """
    found, bits = _candidate_map(texts, min_count, max_words, shards)
    shared = texts.sparkSession.sparkContext.broadcast(found)
    segment = np.uint64((MAP_BITS >> bits) - 1)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(shared.value, dtype=np.uint8)
        for words in _chunks(batches, ("lang",)):
            hashes, names = words.hashes(), list(words.numbers)
            for (lang,), numbers in words.groups():
                rows = [(0, b"", int(np.count_nonzero(numbers)))]
                for size in range(1, max_words + 1):
                    at, keys = phrase_hashes(numbers, hashes, size, lang)
                    place = (keys >> np.uint64(64 - bits)) * (segment + np.uint64(1)) | (keys & segment)
                    at = at[(marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                    # Phrases are told apart by the numbers of their words, not by hashes.
                    codes = numbers[at]
                    for k in range(1, size):
                        codes = np.unique(codes * len(names) + numbers[at + k], return_inverse=True)[1]
                    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
                    spelled = zip(*(numbers[at[first] + k].tolist() for k in range(size)))
                    rows += [(size, b" ".join([names[w] for w in phrase]), n) for phrase, n in zip(spelled, counts.tolist())]
                sizes, phrases, counts = zip(*rows)
                yield pa.record_batch(
                    [pa.array([lang] * len(rows)), pa.array(sizes, pa.int32()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                    ["lang", "size", "phrase", "n"],
                )

    counted = texts.mapInArrow(count, "lang string, size int, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= min_count))


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
    covered_percent: int = COVERED_PERCENT,
    shards: int = SHARDS,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces and tabs; A-Z count
    as a-z. A phrase of 2 to ``max_words`` words found ``a`` times, ``min_count`` at least, is scored at its
    weakest cut: floor(1,000,000 a a / (l r)), where ``l`` and ``r`` count its two parts. ``n`` counts all words of the language.
    A phrase is left out if one longer phrase holds it in ``covered_percent`` of a hundred places or more. Ties go
    to the more frequent phrase, then to the first in byte order. A null lang is ``und``, null and empty texts have no words,
    repeated rows count each time, other columns are not read, and an empty table gives an empty table.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where("text <> ''")
    counts = materialize(phrase_counts(texts, min_count, max_words, shards), "phrase-counts")
    parts = counts.where("size > 0").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    halves = cut.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Up to a thousand million million places each, so that no product passes 38 digits.
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    halves = halves.withColumn("_over", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("_under", left * right)
    weakest = halves.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")),
    )
    longer = phrases.where("size > 2").select("lang", "a", F.explode(F.flatten(inner)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    own = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < covered_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
