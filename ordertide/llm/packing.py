"""Packing of tokenized documents into sequences of a fixed length.

Bounded-space online packing: a partition keeps a fixed number of open windows. The rest of
a document that is shorter than a window goes whole into the fullest window that can take it.
When none can, the head of the piece tops up the fullest window, which is emitted, and the
rest tries again. At the end of a partition its open windows are merged into full ones, so
that it leaves at most one that is part full. Those leftovers are merged across partitions
in the same way, some hundreds in a task, until one is left.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.session import materialize

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
#: Token id that ends each document.
END_OF_TEXT = 0
#: The one special token of the vocabulary; its id follows those of all others.
SPECIAL_TOKEN = "<|endoftext|>"
#: Leftover windows that are merged at a time, on average.
MERGE_WINDOWS = 512
#: How the byte-level vocabulary splits text before its merges apply.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space that is long for the fast tokenizer, which takes stack for each character of it.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, open_ids binary"
)


@dataclass
class Piece:
    """A run of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at]),
            Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[at:]),
        )


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece.ids)


def pack(pieces: Iterable[Piece], size: int, open_windows: int) -> Iterator[Window]:
    """Pack pieces into windows of ``size`` tokens; all but the last are full."""
    windows: list[Window] = []
    for piece in pieces:
        while len(piece.ids) >= size:
            head, piece = piece.cut(size)
            yield Window([head], size)
        while len(piece.ids):
            fits = [w for w in windows if w.used + len(piece.ids) <= size]
            if fits:
                best = max(fits, key=lambda w: w.used)
                best.add(piece)
                if best.used == size:
                    windows.remove(best)
                    yield best
                break
            if len(windows) < open_windows:
                windows.append(Window([piece], len(piece.ids)))
                break
            fullest = max(windows, key=lambda w: w.used)
            head, piece = piece.cut(size - fullest.used)
            fullest.add(head)
            windows.remove(fullest)
            yield fullest
    last = Window()
    for piece in (p for w in sorted(windows, key=lambda w: -w.used) for p in w.pieces):
        while last.used + len(piece.ids) >= size:
            head, piece = piece.cut(size - last.used)
            last.add(head)
            yield last
            last = Window()
        if len(piece.ids):
            last.add(piece)
    if last.used:
        yield last


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a rank file (a base64 token and its rank on each line)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {SPECIAL_TOKEN: len(ranks)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def load_full_tokenizer(path: str, special: bool):
    """The tokenizer of a JSON file, slower but without a limit to runs of white space."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    return tokenizer


def encode(text: str, vocabulary: str, special: bool = False) -> list[int]:
    """Token ids of a text by the rank file ``vocabulary`` or the JSON file of the same name.

    With ``special`` the string of the special token stands for its id; else it is ordinary text.
    """
    if LONG_SPACE.search(text):
        return load_full_tokenizer(f"{os.path.splitext(vocabulary)[0]}.json", special).encode(text, add_special_tokens=False).ids
    tokenizer = load_tokenizer(vocabulary)
    return tokenizer.encode(text, allowed_special="all") if special and SPECIAL_TOKEN in text else tokenizer.encode_ordinary(text)


def _rows(windows: Iterable[Window], size: int, first_id: int) -> Iterator[pa.RecordBatch]:
    """Result rows of packed windows; pieces of a window that is not full carry their ids."""
    columns: list[list] = [[] for _ in range(8)]

    def batch() -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.binary()]
        names = [part.split()[0] for part in PIECE_SCHEMA.split(",")]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for number, window in enumerate(windows):
        offset = 0
        for piece in window.pieces:
            raw = piece.ids.astype("<u4").tobytes()
            row = (piece.doc_id, piece.start, len(piece.ids), zlib.crc32(raw), piece.doc_tokens, first_id + number, offset)
            for column, value in zip(columns, (*row, raw if window.used < size else None)):
                column.append(value)
            offset += len(piece.ids)
        if len(columns[0]) >= 8192:
            yield batch()
            columns = [[] for _ in range(8)]
    if columns[0]:
        yield batch()


def _first_id(level: int, part: int) -> int:
    """Sequence ids are apart by level of merging, then by task, then by 2**32 windows."""
    return (level << 56) + (part << 32)


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    size: int = SEQUENCE_TOKENS,
    open_windows: int = OPEN_WINDOWS,
    special: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens; one row per piece of a document.

    Columns: doc_id, start (the document's ids before the piece), length, ids_crc32 (of the ids as
    little-endian 32-bit integers), doc_tokens, sequence_id, offset (in the sequence). Each document ends
    with id 0, so an empty or null text takes one token. Every sequence is full but one.
    ``vocabulary`` is the path of a rank file and defaults to the 50k byte-level one in
    ``$TOKENIZER_DIR``; the JSON file of the same name beside it serves texts with very long runs of white
    space. The string of the special token is ordinary text unless ``special`` is set. Repeated rows are packed each,
    a null doc_id stays null, and an empty table gives an empty table. Other columns are not read.
    """

    def tokenized(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py() or "", path, special), END_OF_TEXT], dtype=np.uint32)
                yield Piece(doc_id, 0, len(ids), ids)

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows(pack(tokenized(batches), size, open_windows), size, _first_id(0, TaskContext.get().partitionId()))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = materialize(rows.mapInArrow(first, PIECE_SCHEMA), "packed")
    done, level = packed.where("open_ids is null"), 0
    left = packed.where("open_ids is not null")
    while (windows := left.select("sequence_id").distinct().count()) > 1:
        level += 1
        left = materialize(_merge(left, -(-windows // MERGE_WINDOWS), size, open_windows, level), "packed-leftovers")
        done = done.unionByName(left.where("open_ids is null"))
        left = left.where("open_ids is not null")
    return done.unionByName(left).drop("open_ids")


def _merge(left: DataFrame, groups: int, size: int, open_windows: int, level: int) -> DataFrame:
    """Merge part-full windows in ``groups`` groups; each leaves one at most."""

    def merge(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        pieces = (
            Piece(row["doc_id"], row["start"], row["doc_tokens"], np.frombuffer(row["open_ids"], dtype="<u4"))
            for row in table.to_pylist()
        )
        return pa.Table.from_batches(_rows(pack(pieces, size, open_windows), size, _first_id(level, key[0].as_py())))

    return left.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("group")).applyInArrow(merge, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with the ids that the tokenizer gives by default."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), special=True)
